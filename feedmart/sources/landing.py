"""Landing zones that store responses and polls exactly as received."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.cleaning import drop_extra_columns
from feedmart.schemas import RESPONSE_SCHEMA, Schema, to_ddl
from feedmart.sources.folders import Folder, create_append_writer
from feedmart.sources.journal import Journal

# Spark's JSON writer truncates timestamps to milliseconds by default.
_WRITE_OPTIONS = {"json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}}


@dataclass(frozen=True)
class Landing:
    """An append-only folder of JSON Lines or Parquet files with a declared schema.

    The schema's first column is the row sequence number. Assumes a single writer at a time.
    """

    spark: SparkSession
    folder: str
    schema: Schema = field(default_factory=RESPONSE_SCHEMA.copy)
    file_format: str = "json"

    @property
    def downloads(self) -> Journal:
        """The journal that tracks downloads into this landing zone."""
        return Journal(self.spark, f"{self.folder}/_downloads")

    def reserve(self, count: int) -> int:
        """Permanently reserve the next ``count`` sequence numbers and return the first.

        The high-water mark is stored as the name of an empty marker file. The data is scanned
        only for the first reservation, in case another writer has already populated the folder.
        """
        marker_folder = Folder(self.spark, f"{self.folder}/_numbers")
        if latest_marker := marker_folder.last_match("[0-9]*"):
            last_seq = int(latest_marker.rpartition("/")[2])
        else:
            last_seq = max(
                self.read().agg(F.max(next(iter(self.schema)))).first()[0] or 0, 0
            )
        marker_folder.touch(f"{last_seq + count:020}")
        return last_seq + 1

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the landing zone as new files."""
        writer = create_append_writer(drop_extra_columns(df, self.schema)).format(
            self.file_format
        )
        writer.options(**_WRITE_OPTIONS.get(self.file_format, {})).save(self.folder)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all landed files, or only those modified after ``since`` (UTC)."""
        Folder(self.spark, self.folder).create()
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.schema))
        if since is not None:
            reader = reader.options(
                modifiedAfter=f"{since:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
            )
        return reader.load(self.folder)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the files, oldest first, with at most ``max_files`` per micro-batch."""
        Folder(self.spark, self.folder).create()
        reader = self.spark.readStream.format(self.file_format).schema(
            to_ddl(self.schema)
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.load(self.folder)
