"""Bitmap-based exact distinct counts of numbered events that may be delivered more than once.

Each event sets one bit: its sequence number determines a 64-bit ``word`` and an offset within it.
Bitmaps merge with bitwise OR, so duplicates, replays and ordering do not affect the result.
Consecutive sequence numbers need 1/64 of the rows it would take to store them individually.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(sequence_col: str) -> Column:
    """Return the index of the word holding a sequence number's bit, for use as a grouping key."""
    return F.shiftright(sequence_col, 6)


def bitmap_agg(sequence_col: str, condition: Column | None = None) -> Column:
    """Aggregate the events of one word into a bitmap, optionally filtered by ``condition``."""
    bit_offset = F.col(sequence_col).bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    return F.bit_or(mask if condition is None else F.when(condition, mask).otherwise(0))


def bitmap_cardinality(bitmap_col: str) -> Column:
    """Aggregate the bitmaps of one word into a count of distinct events."""
    return F.bit_count(F.bit_or(bitmap_col))
