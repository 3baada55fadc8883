"""In-progress markers that let a later run detect interrupted operations."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedmart.sources.folders import Folder, NewFolder

_RESOLVED_SUFFIX = ".settled"


@dataclass(frozen=True)
class Journal:
    """A folder of markers, each pending until its operation succeeds or another run resolves it."""

    spark: SparkSession
    folder: str

    @contextmanager
    def working_on(self, name: str) -> Iterator[None]:
        """Create a marker on entry and remove it only if the block succeeds."""
        marker = NewFolder(self.spark, f"{self.folder}/{name}")
        yield
        marker.remove()

    def unfinished(self) -> list[str]:
        """List operations that started but have neither succeeded nor been resolved."""
        names = set(Folder(self.spark, self.folder).names())
        started = (name for name in names if not name.endswith(_RESOLVED_SUFFIX))
        return sorted(name for name in started if name + _RESOLVED_SUFFIX not in names)

    def settle(self, names: Iterable[str]) -> None:
        """Mark interrupted operations as resolved."""
        for name in names:
            Folder(self.spark, self.folder).touch(name + _RESOLVED_SUFFIX)
