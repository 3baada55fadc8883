"""Tests for top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from feedmart.llm.block_index import BlockIndex, max_abs_component
from feedmart.llm.queries import nearest_vectors
from feedmart.llm.search import quantize, top_k
from feedmart.statements import load_statement
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.building import query_table, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def assert_matches_brute_force(index, vectors, query_ids, k):
    actual = zip(
        *(column.tolist() for column in index.search(query_ids, vectors[query_ids], k))
    )
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), k
    )
    assert sorted(actual) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_query_matches_reference_sql(spark, corpus_folder):
    expected = query_table(
        corpus_folder, "embeddings", load_statement("nearest_vectors")
    )
    assert_same_rows(nearest_vectors(spark, corpus_folder).collect(), expected)


@pytest.mark.parametrize("limit", [2, 200, 10**6, 10**15])
def test_scores_are_exact_at_any_magnitude(limit):
    vectors = np.random.default_rng(1).integers(-limit, limit, (301, 6))
    assert_matches_brute_force(
        BlockIndex(np.arange(301), vectors, 4, max_abs_component(vectors)),
        vectors,
        np.arange(301),
        5,
    )


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.integers(-99, 99, (100, 16)), 40, axis=0)
    vectors = centroids + rng.integers(9, size=centroids.shape)
    index = BlockIndex(np.arange(4000), vectors, 8, max_abs_component(vectors))
    query_ids = np.arange(0, 4000, 100)
    assert_matches_brute_force(index, vectors, query_ids, 5)
    assert index.blocks_scored < 0.05 * len(query_ids) * 500


def test_ties_and_edge_case_vectors_across_shards_and_batches(spark, many_partitions):
    rng = np.random.default_rng(3)
    valid_vectors = {
        3 * n - 100: (rng.integers(-4, 4, 3) / 4).tolist() for n in range(200)
    }
    valid_vectors |= {1000 + n: [0.5, 0.5, 0.5] for n in range(100)}
    valid_vectors |= {7000: [], 7001: [0.9], 7002: [0.1] * 5}
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [1.0, -math.inf]]
    rows = [
        *valid_vectors.items(),
        (1000, [0.5, 0.5, 0.5]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 8000),
    ]
    vectors_df = quantize(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), scale=2
    )
    expected = {
        vec_id: [math.floor(2 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    result_df = top_k(
        vectors_df, vectors_df, 4, block_rows=3, shard_rows=50, batch_queries=100
    )
    assert collect_sorted(result_df) == brute_force_top_k(expected, expected, 4)


def test_top_k_handles_overflow_few_candidates_and_empty_input(spark):
    pair_df = quantize(spark.createDataFrame([(1, [1e30]), (2, [-1e30])], SCHEMA), 256)
    assert collect_sorted(top_k(pair_df, pair_df, 5)) == [
        (1, 1, 2, -(2**63)),
        (2, 1, 1, -(2**63)),
    ]
    single_df = pair_df.filter("vec_id = 1")
    empty_df = quantize(spark.createDataFrame([], SCHEMA), 256)
    for queries_df, candidates_df in (
        (single_df, single_df),
        (empty_df, pair_df),
        (pair_df, empty_df),
    ):
        assert top_k(queries_df, candidates_df, 5).collect() == []
