"""Reader for a corpus directory with one ``<table>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.decoding import rebalance_scan


@dataclass(frozen=True)
class Corpus:
    """Read-only input tables for the named queries."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents: ``doc_id``, ``text``, ``lang``, ``source``."""
        return self._read("documents")

    @property
    def texts(self) -> DataFrame:
        """Only ``doc_id`` and ``text``, repartitioned across all cores if files are too few."""
        return rebalance_scan(self.documents.select("doc_id", "text"))

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: ``doc_id``, ``quality`` (0/1), ``toxic`` (0/1)."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id``, ``embedding``."""
        return self._read("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """Chat messages: ``conv_id``, ``turn``, ``role``, ``text``."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
