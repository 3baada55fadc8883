"""Source mixing to target weights using Poisson sampling.

A source's sampling rate is its target text size divided by its actual size. Each document is
replicated a Poisson-distributed number of times with that mean, which handles both downsampling
and upsampling. Random values are derived from hashes, so the result is stable across partitionings
and task retries. All processing runs in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import (
    wrap_rows,
    get_shuffle_partitions,
    text_or_empty,
    unwrap_rows,
    deterministic_uniform,
)
from feedmart.operators.joins import lookup_join
from feedmart.sources.scratch import checkpoint_eagerly

Weights = Mapping[str | None, float]


def mix_sources(
    documents: DataFrame,
    weights: Weights | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share of the text.

    Shares are proportional to ``weights``, and unlisted sources get zero weight. Without weights,
    shares are proportional to each source's size raised to ``1 / temperature``. The expected
    output text size is ``epochs`` times that of the input.

    Adds the source's ``target_share`` and ``rate``, a zero-based ``copy`` index, and
    ``shuffle_key``, by which the output is globally sorted in ascending order.

    Document size is the character count plus one for the end of the document, so null and empty
    texts have size 1. Null is treated as a separate source. Rows with the same id and source get
    the same number of copies, and rows with a null id are seeded by their text. The result is
    empty if the input is empty or no source has a positive weight.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, and epochs and weights not negative"
        )
    df = wrap_rows(documents).withColumn("source_key", _source_key(F.col("row.source")))
    with_rates_df = lookup_join(
        df, _compute_sampling_rates(df, weights, temperature, epochs), "source_key"
    )

    doc_id = F.col("row.doc_id")
    row_seed = F.xxhash64(
        F.lit(seed), doc_id, F.when(doc_id.isNull(), F.col("row.text"))
    )
    with_counts_df = with_rates_df.withColumn("identity", row_seed).withColumn(
        "copies", poisson_quantile(deterministic_uniform("identity"), F.col("rate"))
    )
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    replicated_df = with_counts_df.withColumn(
        "copy", F.explode(copy_indices)
    ).withColumn("shuffle_key", deterministic_uniform("identity", "copy"))

    # Keys are uniform, so partition bounds are known without the sampling pass of a global sort.
    num_partitions = get_shuffle_partitions(documents)
    shuffled_df = replicated_df.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")
    new_columns = ("target_share", "rate", "copy", "shuffle_key")
    return unwrap_rows(shuffled_df, **{name: F.col(name) for name in new_columns})


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated ten
    standard deviations above the mean, where the remaining tail mass is below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cumulative = acc["cumulative"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / (count + 1))).alias("log_term"),
            cumulative.alias("cumulative"),
            (acc["quantile"] + (cumulative <= probability).cast("int")).alias(
                "quantile"
            ),
        )

    counts = F.sequence(F.lit(0), (mean + 10 * F.sqrt(mean) + 12).cast("int"))
    initial = F.struct(
        (-mean).alias("log_term"),
        F.lit(0.0).alias("cumulative"),
        F.lit(0).alias("quantile"),
    )
    return F.when(
        mean > 0, F.aggregate(counts, initial, add_term)["quantile"]
    ).otherwise(0)


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _compute_sampling_rates(
    df: DataFrame, weights: Weights | None, temperature: float, epochs: float
) -> DataFrame:
    """Return one row per source with its target share and sampling rate."""
    size = F.sum(F.length(text_or_empty("row.text")) + 1).alias("size")
    sources_df = checkpoint_eagerly(df.groupBy("source_key").agg(size))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            F.when(F.col("source_key") == _source_key(F.lit(source)), float(value))
            for source, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources_df.select(
        "source_key", share.alias("target_share"), rate.alias("rate")
    )
