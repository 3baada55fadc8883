"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Compute a signature for each text and pick one representative per distinct shingle set.
2. Index each representative by its (coordinate, value) pairs. Two documents with enough collisions
   to be candidates must share a posting list in both their prefixes, i.e. their rarest shared
   lists. This prefix filter drops long lists caused by boilerplate for every document with enough
   unique text.
3. Merge prefix lists with the same leader (their most typical document) into a candidate group.
   Each text is then shuffled once or twice instead of once per list, and candidate pairs are never
   materialised as rows.
4. Within each block of a candidate group, count collisions, verify pairs above the match threshold
   against their full shingle sets, and return only a spanning forest of the edges.
5. Replicate the leader to every block of a large group, which connects a cluster of close
   duplicates in linear time. Only documents outside the leader's component (the core) then need
   cross-block comparison, which is exhaustive so that no edge is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedmart.llm.batches import iter_text_bytes
from feedmart.llm.components import connected_components
from feedmart.llm.frames import filter_by_ids, text_or_empty
from feedmart.llm.minhash import SimilarityConfig, label_components
from feedmart.operators.joins import lookup_join
from feedmart.sources.scratch import checkpoint_eagerly

# Target number of shingles per block. Each document adds a fixed overhead of 0.1% of a block,
# which also limits the number of documents per block.
BLOCK_SHINGLES = 1_000_000

_TILE_COLUMNS = ("doc_id", "text", "core", "side")


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. Texts are never truncated. Null texts and texts without words match nothing.
    Rows with a null id also match nothing, and are kept with a null component. Rows that share an
    id are treated as one document with the edges of all their texts. Other columns are ignored,
    and empty input returns an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    signatures = checkpoint_eagerly(_compute_signatures(texts, config))
    representatives = checkpoint_eagerly(
        signatures.dropna(subset=["doc_id", "fingerprint"])
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    duplicate_roots = representatives.filter("copies > 1").selectExpr(
        "fingerprint", "doc_id AS root"
    )
    exact_edges = lookup_join(signatures, duplicate_roots, "fingerprint").select(
        "doc_id", "root"
    )
    members = checkpoint_eagerly(
        _build_candidate_groups(representatives, config, block_shingles)
    )
    near_edges = _find_duplicate_edges(filter_by_ids(texts, members), members, config)

    roots = connected_components(exact_edges.union(near_edges).toDF("node", "other"))
    return signatures.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def deduplicate_near(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all input columns unchanged."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, config)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    deduplicated = filter_by_ids(
        documents, checkpoint_eagerly(duplicate_ids), "left_anti"
    )
    return deduplicated.select(documents["*"])


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count and, if nonzero, its 128-bit fingerprint and signature."""
    fields = {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.binary(),
    }

    def compute_sketch(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = config.shingles(text)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            config.signature(shingles).tobytes(),
        )

    @F.arrow_udf("n_shingles bigint, fingerprint binary, signature binary")
    def sketch_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute_sketch, iter_text_bytes(batch))), pa.struct(fields)
        )

    return texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _build_candidate_groups(
    representatives: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``load``, the fraction of a block the document occupies.

    Even a posting list containing every document holds only one coordinate's share of the postings.
    It is partially aggregated and joined only with checkpointed tables, so adaptive query execution
    can split the skewed partition.
    """
    value = F.substr("signature", 8 * F.col("coordinate") + 1, F.lit(8))
    postings = representatives.withColumn(
        "coordinate", F.explode(F.lit(list(range(config.coordinates))))
    ).select("doc_id", "n_shingles", F.xxhash64("coordinate", value).alias("list"))
    shared_lists = checkpoint_eagerly(
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )

    rank_window = Window.partitionBy("doc_id").orderBy(F.desc("length"), "list")
    doc_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefixes = checkpoint_eagerly(
        postings.join(shared_lists, "list")
        .withColumn("typicality", F.sum(F.log2("length")).over(doc_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") >= config.least_collisions)
        .select("list", "doc_id", "n_shingles", "typicality")
    )
    leader = F.max(F.struct("typicality", "doc_id"))["doc_id"]
    leaders = checkpoint_eagerly(
        prefixes.groupBy("list")
        .agg(leader.alias("leader"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    load = F.col("n_shingles") / block_shingles + 0.001
    return (
        prefixes.join(leaders, "list")
        .groupBy("leader", "doc_id")
        .agg(F.max(load).alias("load"))
    )


def _find_duplicate_edges(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (``doc_id``, ``root``) edges connecting the near duplicates in each candidate group."""
    with_block_counts = lookup_join(members, _count_blocks(members, "blocks"), "leader")
    assigned = checkpoint_eagerly(
        with_block_counts.withColumn("block", _assign_block("blocks")).join(
            texts, "doc_id"
        )
    )
    is_leader = F.col("doc_id") == F.col("leader")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    target_blocks = F.when(is_leader, all_blocks).otherwise(F.array("block"))
    blocks = assigned.withColumn("tile", F.explode(target_blocks)).withColumns(
        {"core": is_leader, "side": F.col("doc_id")}
    )
    intra_block_edges = checkpoint_eagerly(_connect_tiles(blocks, config))
    multi_block_members = assigned.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return intra_block_edges.select("doc_id", "root")

    core_members = (
        intra_block_edges.filter("core").select("leader", "doc_id", "core").distinct()
    )
    flagged = multi_block_members.join(
        core_members, ["leader", "doc_id"], "left"
    ).fillna({"core": False})
    cross_block_edges = _connect_tiles(
        _build_block_pairs(checkpoint_eagerly(flagged)), config
    )
    return intra_block_edges.union(cross_block_edges).select("doc_id", "root")


def _count_blocks(members: DataFrame, output_col: str) -> DataFrame:
    """Count the blocks needed for each leader's candidate group."""
    return checkpoint_eagerly(
        members.groupBy("leader").agg(F.ceil(F.sum("load")).alias(output_col))
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core document with every other member of its group.

    Non-core documents get separate blocks, numbered downwards from -1. Each is paired with itself,
    the other non-core blocks and all core blocks. Core blocks are not paired with each other.
    """
    block_counts = _count_blocks(members.filter(~F.col("core")), "outer_blocks")
    block_id = F.when(F.col("core"), F.col("block")).otherwise(
        -1 - _assign_block("outer_blocks")
    )
    last_partner = F.when(F.col("core"), -1).otherwise(F.col("blocks") - 1)
    return (
        lookup_join(members, block_counts, "leader")
        .withColumn(
            "partner", F.explode(F.sequence(-F.col("outer_blocks"), last_partner))
        )
        .withColumn("tile", F.sort_array(F.array(block_id, "partner")))
        # Documents that shared a block in the first pass have already been compared.
        .withColumn("side", F.col("block"))
    )


def _connect_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the smallest connected id and a core flag for each linked document in each tile."""

    def connect_tile(tile: pa.Table) -> pa.Table:
        ids, core, sides = (
            tile[name].to_numpy() for name in ("doc_id", "core", "side")
        )
        texts = tile["text"].cast(pa.large_binary()).to_pylist()
        labels = label_components(texts, core, sides, config)
        min_ids = np.full(len(ids) + 1, ids.max())
        np.minimum.at(min_ids, labels, ids)
        output_mask = (labels == -1) | (min_ids[labels] != ids)
        columns = [tile["leader"].to_numpy(), ids, min_ids[labels], labels == -1]
        names = ["leader", "doc_id", "root", "core"]
        return pa.table([column[output_mask] for column in columns], names=names)

    # Group by a struct: with two separate keys, Spark could skip the shuffle and leave all of a
    # leader's tiles in the task that ran the join.
    return (
        tiles.select(F.struct("leader", "tile").alias("task"), "leader", *_TILE_COLUMNS)
        .groupBy("task")
        .applyInArrow(
            connect_tile, "leader bigint, doc_id bigint, root bigint, core boolean"
        )
    )
