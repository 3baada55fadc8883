"""Run pipeline stages over a corpus, checkpointing each so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm.corpus import Corpus
from feedmart.operators.decoding import rebalance_scan
from feedmart.sources.folders import Folder, NewFolder, create_append_writer

LOG = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_COMPLETION_MARKER = "_COMPLETE"


def run_stages(
    corpus: Corpus, stages: Sequence[tuple[str, Stage]], output_dir: str
) -> DataFrame:
    """Run the named stages in order, write each result under ``output_dir``, and return the last.

    Results completed by an earlier run are reused. The cache key covers only the input file names
    and the stage names up to that point, so use a new directory after any other change, such as to
    the labels or a stage's logic. Each attempt writes to its own directory, so partial output is
    never read and nothing is overwritten.
    """
    spark = corpus.spark
    docs = rebalance_scan(corpus.documents)
    lineage_hash = sha256(" ".join(sorted(docs.inputFiles())).encode())
    for name, stage in stages:
        lineage_hash.update(f" {name}".encode())
        stage_dir = Folder(
            spark, f"{output_dir}/{name}-{lineage_hash.hexdigest()[:16]}"
        )
        if marker := stage_dir.last_match(f"*/{_COMPLETION_MARKER}"):
            result_uri = marker.removesuffix(f"/{_COMPLETION_MARKER}")
        else:
            stage_output = stage(spark, docs, corpus.folder)
            attempt_dir = NewFolder(spark, f"{stage_dir.uri}/{uuid4().hex}")
            create_append_writer(stage_output).parquet(attempt_dir.uri)
            attempt_dir.touch(_COMPLETION_MARKER)
            result_uri = attempt_dir.uri
        LOG.info("stage %s %s at %s", name, "found" if marker else "stored", result_uri)
        docs = spark.read.parquet(result_uri)
    return docs
