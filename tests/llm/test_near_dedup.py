"""Tests for near-duplicate detection against brute-force pairwise shingle comparison."""

import random

import numpy as np
import pytest

from feedmart.llm.components import connected_components
from feedmart.llm.minhash import InvertedIndex, SimilarityConfig
from feedmart.llm.near_dedup import deduplicate_near, find_near_duplicate_groups
from feedmart.llm.queries import near_duplicates
from tests.comparing import collect_sorted
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    read_table_rows,
    with_conflicting_columns,
    random_words,
)


def mutate_words(original: list[str], num_changes: int, seed: int) -> list[str]:
    mutated = list(original)
    positions = random.Random(seed).sample(range(len(mutated)), num_changes)
    for position, word in zip(positions, random_words(num_changes, -seed)):
        mutated[position] = word.upper() + "x"
    return mutated


def assign_doc_ids(word_lists):
    ids = random.Random(0).sample(range(-500, 5000), len(word_lists))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, word_lists)]


def test_query_matches_brute_force(spark, corpus_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(corpus_folder, "documents")
    ]
    assert collect_sorted(
        near_duplicates(spark, corpus_folder)
    ) == brute_force.near_copy_groups(rows)


def test_edge_case_texts_and_similarity_threshold_boundary(spark):
    base = random_words(104, 1)
    long_doc = random_words(150_000, 2)
    texts = [
        *(None, "", " \t\n", "", "one", "ONE", "one two", "two one", "É a", "é a"),
        *("a\xa0b", "a\x0bb", "a b", "x " * 50, "x " * 5, "x " * 4),
        *(
            " ".join(words)
            for words in (
                base,
                base[:79],
                base[26:],
                long_doc,
                long_doc[9:],
                long_doc[:100_000],
            )
        ),
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == brute_force.near_copy_groups(rows)
    assert [row[1:3] for row in actual[16:19]] == [(100, 16), (75, 16), (74, 18)]


def test_finds_near_duplicates_across_blocks(spark, many_partitions, no_broadcasts):
    original = random_words(120, 1)
    shared_prefix = random_words(80, 2)
    window_source = random_words(600, 3)
    outliers = [mutate_words(original, 5, seed) for seed in range(200, 230)]
    rows = assign_doc_ids(
        [
            *(mutate_words(original, seed % 5, seed) for seed in range(150)),
            *outliers,
            *(
                mutate_words(outlier, 1, seed)
                for seed, outlier in enumerate(outliers, 300)
            ),
            *(
                shared_prefix + random_words(6 + seed % 30, seed)
                for seed in range(400, 520)
            ),
            *(window_source[start : start + 100] for start in range(0, 500, 10)),
        ]
    )
    groups_df = find_near_duplicate_groups(documents(spark, rows), block_shingles=2500)
    assert collect_sorted(groups_df) == brute_force.near_copy_groups(rows)


def test_deduplication_handles_duplicate_and_null_ids_and_preserves_schema(spark):
    text_a = " ".join(random_words(50, 1))
    text_b = " ".join(random_words(50, 2))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} z"),
        (2, text_b),
        (3, f"{text_b} z"),
    ]
    rows += [(2, None), (2, " "), (None, text_a), (4, None)]
    docs_df = with_conflicting_columns(documents(spark, rows)).select(
        "kept", "text", "doc_id", "root"
    )
    deduped_df = deduplicate_near(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 1, 1, 4)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("least", [1, 5, 8, 12])
def test_prefix_and_skip_merging_counts_every_collision(least):
    signatures = (
        np.random.default_rng(least).integers(2, size=(200, 12)).astype(np.uint64)
    )
    index = InvertedIndex(signatures)
    eligible = np.arange(200) % 7 > 0
    for doc_idx, signature in enumerate(signatures):
        expected = np.flatnonzero(
            ((signatures == signature).sum(axis=1) >= least) & eligible
        )
        assert index.colliding(doc_idx, least, eligible).tolist() == expected.tolist()


def test_collisions_at_similarity_threshold_are_binomial_and_meet_minimum():
    config = SimilarityConfig()

    def compute_signature(words):
        return config.signature(config.shingles(" ".join(words).encode()))

    word_lists = (random_words(104, seed) for seed in range(2000))
    collisions = np.array(
        [
            (compute_signature(words) == compute_signature(words[:79])).sum()
            for words in word_lists
        ]
    )
    assert collisions.mean() == pytest.approx(64 * 0.75, abs=0.3)
    assert collisions.var() == pytest.approx(64 * 0.75 * 0.25, rel=0.15)
    assert collisions.min() >= config.least_collisions == 32


def test_connected_components_on_paths_stars_and_cycles(spark, many_partitions):
    rng = random.Random(3)
    path = rng.sample(range(100, 200), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(300, 340)),
        (5, 5),
        (7, 6),
        (6, 7),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    expected = (
        dict.fromkeys(path, min(path))
        | dict.fromkeys([999, *range(301, 340)], 300)
        | {7: 6}
    )
    del expected[min(path)]
    assert collect_sorted(roots_df) == sorted(expected.items())
