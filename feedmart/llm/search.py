"""Exact top-k search by integer inner product.

Candidates are range-partitioned by id into shards, and queries are split into batches. Each task
searches one shard for one batch with a ``BlockIndex``, so neither side is broadcast and task size
is fixed. Only each shard's top k matches are passed to the final merge.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from feedmart.llm.block_index import BlockIndex, max_abs_component
from feedmart.llm.splitters import range_partition_id, sample_splitters
from feedmart.sources.scratch import checkpoint_eagerly

_MATCH_COLUMNS = ("query_id", "vec_id", "score")


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each component x of ``embedding`` to ``floor(scale * x)``.

    Returns a checkpointed DataFrame of ``vec_id`` and ``vector``. Rows with a null id, a null
    embedding, or a null or non-finite component are dropped. Ids are deduplicated by keeping the
    greatest vector. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(scale * x))
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    by_id = valid_embeddings.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return checkpoint_eagerly(by_id.agg(F.max(vector).alias("vector")))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8,
    shard_rows: int = 8192,
    batch_queries: int = 8192,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of ``quantize`` and are read more than once. A query never
    matches the candidate with its own id. Ties go to the smaller id. If there are fewer than ``k``
    candidates, all are returned. If either input is empty, the result is empty. Shorter vectors
    are zero-padded, and scores are clamped to the int64 range.
    """
    splitters = sample_splitters(
        candidates, F.col("vec_id"), _count_partitions(candidates, shard_rows)
    )
    num_batches = _count_partitions(queries, batch_queries)
    shards = candidates.withColumn(
        "shard", range_partition_id(F.col("vec_id"), splitters)
    )
    batched = queries.withColumn("batch", F.pmod(F.hash("vec_id"), F.lit(num_batches)))

    def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_batch) or not len(shard):
            return pa.table([pa.array([], pa.int64())] * 3, names=_MATCH_COLUMNS)
        matrix = _to_padded_matrix(
            pa.concat_arrays([*query_batch["vector"].chunks, *shard["vector"].chunks])
        )
        query_vectors = matrix[: len(query_batch)]
        vectors = matrix[len(query_batch) :]
        index = BlockIndex(
            shard["vec_id"].to_numpy(),
            vectors,
            block_rows,
            max_abs_component(query_vectors),
        )
        query_ids, ids, scores = index.search(
            query_batch["vec_id"].to_numpy(), query_vectors, k
        )
        clamped_scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        return pa.table([query_ids, ids, clamped_scores], names=_MATCH_COLUMNS)

    matches = (
        _group_by_tile(batched.withColumn("shard", _explode_range(len(splitters) + 1)))
        .cogroup(
            _group_by_tile(shards.withColumn("batch", _explode_range(num_batches)))
        )
        .applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _count_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(-(-df.count() // rows_per_partition), 1)


def _explode_range(end: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(end - 1)))


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by shard and batch, re-aliasing columns as queries and candidates may share lineage."""
    names = ("shard", "batch", "vec_id", "vector")
    return df.select(*(F.col(name).alias(name) for name in names)).groupBy(
        "shard", "batch"
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
