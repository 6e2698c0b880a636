"""File system operations that Spark's readers and writers do not provide."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)


class SharedPath:
    """A path on any Hadoop file system available to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"There is no file or folder {self}")

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string to avoid several Py4J calls per entry.
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        if len(paths) == 0:
            return []
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:])

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: str) -> None:
        if not self._system.rename(
            self._path, self._jvm.org.apache.hadoop.fs.Path(target)
        ):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete the path recursively. For scratch tables, never inputs or published outputs."""
        self._system.delete(self._path, True)
