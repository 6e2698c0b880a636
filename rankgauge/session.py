"""SparkSession builder with defaults tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many similar stages; a larger codegen cache avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_CLUSTER_CONF = {
    # Allows entire rankings to be shuffled only once, by topic; see ``operators.colocation``.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

_LOCAL_CONF = {
    # Runs compress to a few bytes per row, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` local cores, or on the ``spark-submit`` master.

    ``settings`` override the library's defaults.
    """
    builder = SparkSession.builder.appName("rankgauge").config(map=_COMMON_CONF)
    if local_cores is None:
        builder = builder.config(map=_CLUSTER_CONF)
    else:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=_LOCAL_CONF)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
