"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream skips files more than a week older than the newest one, and moved files
# keep their modification time.
UNLIMITED_FILE_AGE = "3650000d"


class Folder:
    """A folder on shared cluster storage. File and folder names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of an entry in the folder."""
        return f"{self.path}/{name}"

    def _location(self, name: str):
        return self._path_class(self.path_of(name))

    def new_folder(self, prefix: str, *, until_exit: bool = False) -> str:
        """Create an empty subfolder with a unique name and return that name."""
        name = f"{prefix}{uuid.uuid4().hex}"
        if not self._fs.mkdirs(self._location(name)):
            raise OSError(f"cannot create {self.path_of(name)}")
        self._made.add(name)
        if until_exit:
            self._fs.deleteOnExit(self._location(name))
        return name

    def remove_if_made_here(self, name: str) -> None:
        """Delete a subfolder if this instance created it with `new_folder`; otherwise do nothing."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._location(name), True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        matches = self._fs.globStatus(self._location(pattern)) or []
        return [match.getPath().toString()[len(self.path) + 1 :] for match in matches]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file matching a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._location(pattern))
        if not matches:
            return None
        with closing(self._fs.open(matches[-1].getPath())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, name: str, text: str) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._location(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        destination = self._location(new_name)
        if self._fs.exists(destination):
            raise FileExistsError(self.path_of(new_name))
        if not self._fs.rename(self._location(name), destination):
            raise OSError(
                f"cannot rename {self.path_of(name)} to {self.path_of(new_name)}"
            )


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of a scan, including empty files."""
    spark = scan_df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    urls_dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.Encoders.STRING()
    )
    path_expr = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]+):///', '$1:/') AS path"
    return DataFrame(urls_dataset.toDF(), spark).selectExpr(path_expr)
