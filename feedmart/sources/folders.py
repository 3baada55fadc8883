"""Folder operations on any Hadoop-compatible file system, such as HDFS or an object store."""

from secrets import randbelow

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Folder:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._files.createNewFile(self._path.suffix(f"/{name}"))

    def last_match(self, pattern: str) -> str | None:
        """Return the folder's last glob match in sort order, or None if nothing matches."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return statuses[-1].getPath().toString() if statuses else None

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()


class NewFolder(Folder):
    """A folder created on instantiation. Only folders created this way can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with an isolated staging directory.

    By default all jobs share one staging directory, so a commit would also publish files left
    behind by a killed job. A random application attempt id gives each job its own directory.
    """
    attempt_id = 1 + randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
