"""Read campaign data stored as Parquet."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rankgauge import schema
from rankgauge.functions.text import ASCII_SPACE, to_grade
from rankgauge.sources.filesystem import SharedPath, escape_glob
from rankgauge.sources.qrels_file import parse_qrels
from rankgauge.sources.run_files import RunFolder

TABLE_SCHEMAS = {
    "runs": schema.RUNS_SCHEMA,
    "qrels": schema.TIMESTAMPED_QRELS_SCHEMA,
    "assessments": schema.ASSESSMENTS_SCHEMA,
    "run_resubmissions": schema.RESUBMISSIONS_SCHEMA,
    "qrel_revisions": schema.REVISIONS_SCHEMA,
    "run_files": schema.RUN_FILES_SCHEMA,
    "run_lines": schema.RUN_LINES_SCHEMA,
    "qrel_lines": schema.QREL_LINES_SCHEMA,
    "run_replacements": schema.REPLACEMENTS_SCHEMA,
}


def conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Select and cast columns by name to match one of the schemas in the ``schema`` module.

    Numeric IDs become strings, so 401 and 401.0 are both ``401``. A string or fractional grade is
    truncated toward zero, and becomes 0 if it is unparseable or overflows 32 bits. Any other value
    that cannot be cast becomes null, and nulls are preserved.
    """
    target_schema = StructType.fromDDL(schema_ddl)
    source_schema = df.select(target_schema.names).schema
    return df.select(
        *[
            _cast_column(t, s.dataType).alias(t.name)
            for t, s in zip(target_schema, source_schema)
        ]
    )


def _cast_column(field: StructField, source_type: DataType) -> Column:
    value = F.col(field.name)
    if source_type == field.dataType:
        return value
    if field.name == "relevance":
        trimmed = F.btrim(value, F.lit(ASCII_SPACE))
        grade = (
            to_grade(trimmed)
            if isinstance(source_type, StringType)
            else value.try_cast("int")
        )
        return F.when(value.isNotNull(), F.coalesce(grade, F.lit(0)))
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, StringType
    ):
        as_long = value.try_cast("long")
        return F.when(as_long == value, as_long.cast("string")).otherwise(
            value.cast("string")
        )
    return value.try_cast(field.dataType)


def _infer_read_schema(spark: SparkSession, path: str, schema_ddl: str) -> StructType:
    """Return the target columns with the types found in the files.

    ``timestamp_ntz`` columns keep their target type, so they are read without time zone conversion.
    """
    target_schema = StructType.fromDDL(schema_ddl)
    try:
        read_types = {
            f.name.lower(): f.dataType for f in spark.read.parquet(path).schema
        }
    except AnalysisException:
        # There are no files yet, or an unused column has a type that Spark does not support.
        return target_schema
    read_types |= {
        f.name: f.dataType
        for f in target_schema
        if isinstance(f.dataType, TimestampNTZType)
    }
    return StructType(
        [StructField(f.name, read_types.get(f.name, f.dataType)) for f in target_schema]
    )


def read_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a Parquet table and conform it to a schema. Missing columns are filled with nulls."""
    SharedPath(spark, path).require()
    return conform_to_schema(
        spark.read.schema(_infer_read_schema(spark, path, schema_ddl)).parquet(path),
        schema_ddl,
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single Parquet file, as a stream."""
    SharedPath(spark, path).require()
    reader = spark.readStream.schema(_infer_read_schema(spark, path, schema_ddl))
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # The file source needs a directory or a glob, so use a glob that matches only this path.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    return conform_to_schema(reader.parquet(f"{parent}{slash}{{{name}}}"), schema_ddl)


@dataclass(frozen=True)
class CampaignTables:
    """A folder of campaign tables, each stored as a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        return read_table_stream(
            self.spark, self._path(name), TABLE_SCHEMAS[name], max_bytes_per_batch
        )

    @property
    def runs(self) -> DataFrame:
        return self.read("runs")

    @property
    def qrels(self) -> DataFrame:
        return self.read("qrels").drop("judged_at")

    @property
    def run_folder(self) -> RunFolder:
        """The run files stored in ``run_lines``. Without ``run_files``, empty files are omitted."""
        lines = self.read("run_lines")
        try:
            return RunFolder(self.read("run_files"), lines)
        except FileNotFoundError:
            return RunFolder(lines.select("file_name").distinct(), lines)

    @property
    def file_qrels(self) -> DataFrame:
        """The judgments parsed from the raw qrels file lines in ``qrel_lines``."""
        return parse_qrels(self.read("qrel_lines"))
