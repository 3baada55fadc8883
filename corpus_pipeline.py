"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.corpus import Corpus
from feedmart.llm.exact_dedup import deduplicate_exact
from feedmart.llm.mixing import mix_sources
from feedmart.llm.near_dedup import deduplicate_near
from feedmart.llm.quality import fit_quality, quality_score
from feedmart.llm.queries import packing_layout
from feedmart.llm.stages import run_stages
from feedmart.sources.scratch import create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the corpus labels and filter out low-quality or empty documents."""
    model = fit_quality(docs, Corpus(spark, sf_dir).labels)
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the smallest id."""
    return deduplicate_exact(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 75% five-word shingle overlap and keep the smallest id per cluster."""
    return deduplicate_near(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, upweighting small sources. Repeated documents keep their ids."""
    nested_df = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mix_sources(nested_df).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each output to the shared scratch directory.

    The outputs last only for the lifetime of the application. To persist them and resume an
    interrupted run, call ``run_stages`` with your own directory.
    """
    return run_stages(Corpus(spark, sf_dir), STAGES, create_scratch_folder(spark))
