"""Pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the whole corpus is planned from a length histogram
with at most ``capacity`` entries. Pieces are then indexed within each length, and that index
determines each piece's slot in the plan.

The plan is ordered by descending length, and copies of a repeated document get consecutive indices.
Sequence ids are permuted across the epoch so that neither biases the training order.
"""

from collections.abc import Sequence
from itertools import count
from math import gcd

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.frames import wrap_rows, get_shuffle_partitions, unwrap_rows
from feedmart.llm.packing_plan import PackingPattern, plan_sequences
from feedmart.sources.scratch import checkpoint_eagerly

_SLOT_FIELDS = (
    "slot_length",
    "first_number",
    "end_number",
    "first_sequence",
    "sequences",
    "offset",
)
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the pieces produced by ``tokens.tokenize``.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Every
    row is assigned, including duplicates and rows with a null id. Pieces of equal length are
    distributed by a hash of ``doc_id`` and ``piece``. Both columns are null if ``length`` is null
    or not between 1 and ``capacity``. Empty input returns an empty result.

    Sequence ids are consecutive from 0, and every id range contains a mix of piece lengths.
    """
    salt = F.pmod(
        F.xxhash64("row.doc_id", "row.piece"), F.lit(get_shuffle_partitions(pieces))
    )
    length = F.coalesce(F.col("row.length").cast("bigint"), F.lit(0))
    salted = checkpoint_eagerly(
        wrap_rows(pieces).withColumns({"length": length, "salt": salt})
    )
    counts = (
        salted.filter(F.col("length").between(1, capacity)).groupBy("length").count()
    )
    patterns = plan_sequences(dict(counts.collect()), capacity)
    slots = _build_slots(pieces.sparkSession, patterns)

    piece_index = F.col("number")
    join_condition = [
        F.col("length") == F.col("slot_length"),
        (piece_index >= F.col("first_number")) & (piece_index < F.col("end_number")),
    ]
    index_in_slot = piece_index - F.col("first_number")
    sequence_index = F.col("first_sequence") + index_in_slot % F.col("sequences")
    same_length_rank = F.call_function("div", index_in_slot, F.col("sequences"))
    return unwrap_rows(
        _number_pieces(salted).join(F.broadcast(slots), join_condition, "left"),
        sequence_id=_permute_index(
            sequence_index, sum(pattern.sequences for pattern in patterns)
        ),
        offset=F.col("offset") + same_length_rank * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _number_pieces(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, using the salt to avoid skew on common lengths."""
    preceding_salts_window = (
        Window.partitionBy("length")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    salt_offsets = (
        pieces.groupBy("length", "salt")
        .count()
        .select(
            "length",
            "salt",
            F.zeroifnull(F.sum("count").over(preceding_salts_window)).alias("before"),
        )
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    return pieces.join(salt_offsets, ["length", "salt"]).withColumn(
        "number", F.col("before") + F.row_number().over(salt_window) - 1
    )


def _permute_index(index: Column, total: int) -> Column:
    """Permute indices in ``[0, total)`` so that consecutive ones spread across the whole range.

    A golden-ratio step gives the most even spread. The product can exceed 64 bits, hence the
    decimal cast.
    """
    step = next(
        n for n in count(int(total * _INVERSE_GOLDEN_RATIO)) if gcd(n, total) == 1
    )
    return (index.cast("decimal(19, 0)") * step % max(total, 1)).cast("bigint")


def _build_slots(spark: SparkSession, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup table mapping piece index ranges to sequences, per pattern and length.

    Each pattern nearly exhausts one length, so the table size is bounded by the capacity alone.
    """
    slots, next_index, first_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            start = next_index.get(length, 0)
            next_index[length] = start + per_sequence * pattern.sequences
            slots.append(
                (
                    length,
                    start,
                    next_index[length],
                    first_sequence,
                    pattern.sequences,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += pattern.sequences
    rows = pa.array(slots, pa.struct(dict.fromkeys(_SLOT_FIELDS, pa.int64())))
    return spark.createDataFrame(pa.Table.from_struct_array(rows))
