"""Tests for parity with the reference tokenizer, and for packing invariants and efficiency."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.packing import assemble_sequences, pack_sequences
from feedmart.llm.packing_plan import plan_sequences
from feedmart.llm.queries import packed_sequences, get_tokenizer_path
from feedmart.llm.tokens import CachingEncoder, tokenize
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = (
    *"aZé中😀 \n\t\r.,!?'’1-<|ΣİJ",
    "\u0301",
    "\u030c",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
    "<next word>",
    "<next",
    "word>",
    "the",
)


def sequence_sizes(rows, capacity):
    """Return each sequence's token count, asserting its chunks are contiguous and fit."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_word_cache_preserves_token_ids(name, by_word):
    tokenizer_json = get_tokenizer_path().with_stem(name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json, max_words=3000)
    reference = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    rng = random.Random(1)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=n % 25)) for n in range(1000)]
        for _ in range(4)
    ]
    for texts in [*batches, [""], [" "], ["a"]]:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 9) | st.integers(0, 10**12)))
def test_plan_assigns_every_chunk_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, num_sequences in plan_sequences(counts, 50):
        assert num_sequences > 0 and 0 < sum(pattern.elements()) <= 50
        assigned_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert assigned_counts == Counter(counts)


def test_exact_fit_outperforms_best_fit_decreasing():
    # Best-fit decreasing packs 5 + 4 first and needs three sequences.
    patterns = plan_sequences(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert sorted(sorted(pattern.elements()) for pattern, _ in patterns) == [
        [2, 3, 5],
        [2, 4, 4],
    ]
    assert plan_sequences({40: 7, 27: 7, 19: 7, 14: 7}, 100) == [
        (Counter([40, 27, 19, 14]), 7)
    ]


def test_query_matches_tokenizer_and_packs_near_optimally(spark, corpus_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(corpus_folder, "documents")
    ]
    packed_rows = packed_sequences(spark, corpus_folder).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        brute_force.pieces(rows, get_tokenizer_path(), 4096),
    )
    sizes = sequence_sizes(packed_rows, 4096)
    assert len(sizes) <= sum(sizes) / 4096 + 2


def test_packing_preserves_tokens_of_edge_case_documents(
    spark, many_partitions, no_broadcasts
):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, prose(20_000, 1)),
    ]
    rows += [(6, "the same row again")] * 50 + [
        (n, "as long as others") for n in range(10, 400)
    ]
    chunks_df = tokenize(
        with_conflicting_columns(documents(spark, rows)), get_tokenizer_path(), 1, 16
    )
    packed_df = pack_sequences(with_conflicting_columns(chunks_df), 16)
    checksums_df = packed_df.select(
        "doc_id", "piece", "start", "length", F.crc32("ids")
    )
    assert_same_rows(
        checksums_df.collect(), brute_force.pieces(rows, get_tokenizer_path(), 16)
    )

    packed_rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        sequence_sizes(packed_rows, 16)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_chunk_lengths_and_duplicates_are_spread_across_sequences(spark):
    rows = [(n, 0, 8) for n in range(300)] + [(n, 0, 4) for n in range(1000, 1200)] * 3
    packed_rows = pack_sequences(
        spark.createDataFrame(rows, "doc_id bigint, piece int, length int"), 8
    ).collect()
    assert sequence_sizes(packed_rows, 8) == [8] * 600
    assert {row.sequence_id for row in packed_rows} == set(range(600))

    long_chunks_per_decile = Counter(
        row.sequence_id // 60 for row in packed_rows if row.length == 8
    )
    assert all(25 <= long_chunks_per_decile[decile] <= 35 for decile in range(10))
    assignments = sorted((row.doc_id, row.sequence_id) for row in packed_rows)
    assert min(b[1] - a[1] for a, b in pairwise(assignments) if a[0] == b[0]) > 100


def test_packing_handles_invalid_lengths_and_empty_input(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]
    packed_df = pack_sequences(
        spark.createDataFrame(rows, "doc_id bigint, piece int, length int"), 8
    )
    assert collect_sorted(packed_df, "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    ]
    assert (
        pack_sequences(
            tokenize(documents(spark, []), get_tokenizer_path(), 1, 8), 8
        ).collect()
        == []
    )
