"""Exact top-k inner product search within a shard using block-max pruning (Mallia et al., 2024)."""

import numpy as np

# Number of blocks scored per query between pruning checks, and number of queries per batch.
_BLOCKS_PER_ROUND = 8
_QUERY_BATCH_SIZE = 256


class BlockIndex:
    """Index of integer vectors, sorted by id and split into fixed-size blocks.

    Each dimension is treated as a term. A block stores its maximum per term, plus its minimum for
    negative query weights; together they give an upper bound on every score in the block. The
    forward index stores the vectors themselves.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int, max_abs_weight: int
    ):
        """Index one or more vectors. Query component magnitudes must be <= ``max_abs_weight``."""
        order = np.argsort(ids)
        self.ids = ids[order]
        self.blocks_scored = 0
        # Pad the last block by repeating its last row, which leaves its bounds unchanged.
        padded = np.pad(order, (0, -len(ids) % block_rows), mode="edge")
        self._places = np.arange(len(padded)).reshape(-1, block_rows)

        # Use the fastest dtypes that represent every score and sort key exactly.
        max_abs_score = (
            max(max_abs_component(vectors), 1)
            * max(max_abs_weight, 1)
            * vectors.shape[1]
        )
        self._no_key = -(max_abs_score + 1) * len(padded)
        self._key_type = np.int64 if -self._no_key < 2**63 else object
        dtype = np.float32 if max_abs_score < 2**24 else self._key_type
        self._forward = (
            vectors[padded].astype(dtype).reshape(*self._places.shape, vectors.shape[1])
        )
        self._greatest, self._least = self._forward.max(axis=1), self._forward.min(
            axis=1
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and scores of the top ``k``, excluding self-matches."""
        batch_starts = range(0, len(queries), _QUERY_BATCH_SIZE)
        batches = [slice(start, start + _QUERY_BATCH_SIZE) for start in batch_starts]
        keys = np.concatenate(
            [self._best_keys(query_ids[batch], queries[batch], k) for batch in batches]
        )
        query_idx, key_idx = np.nonzero(keys != self._no_key)
        valid_keys = keys[query_idx, key_idx]
        size = self._places.size
        return (
            query_ids[query_idx],
            self.ids[size - 1 - (valid_keys % size).astype(int)],
            valid_keys // size,
        )

    def _best_keys(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return top-k keys, scanning blocks by descending bound until none can beat the k-th."""
        weights = queries.astype(self._forward.dtype)
        bounds = (
            np.maximum(weights, 0) @ self._greatest.T
            + np.minimum(weights, 0) @ self._least.T
        )
        bounds = self._keys(bounds, self._places[:, 0])
        order = np.argsort(-bounds, axis=1)
        self_positions = np.searchsorted(self.ids, query_ids).clip(
            max=len(self.ids) - 1
        )
        self_positions[self.ids[self_positions] != query_ids] = -1

        top_keys = np.full((len(queries), k), self._no_key, self._key_type)
        active = np.arange(len(queries))
        for start in range(0, order.shape[1], _BLOCKS_PER_ROUND):
            active = active[bounds[active, order[active, start]] > top_keys[active, 0]]
            if not len(active):
                break
            blocks = order[active, start : start + _BLOCKS_PER_ROUND]
            positions = self._places.take(blocks, axis=0).reshape(len(active), -1)
            vectors = self._forward.take(blocks, axis=0).reshape(
                *positions.shape, queries.shape[1]
            )
            keys = self._keys((vectors @ weights[active, :, None])[:, :, 0], positions)
            keys[
                (positions >= len(self.ids))
                | (positions == self_positions[active, None])
            ] = self._no_key
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
            self.blocks_scored += blocks.size
        return top_keys

    def _keys(self, scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Encode sort keys that increase with score, breaking ties in favour of the smaller id."""
        size = self._places.size
        return scores.astype(self._key_type) * size + (size - 1 - positions).astype(
            self._key_type
        )


def max_abs_component(vectors: np.ndarray) -> int:
    """Return the maximum absolute value of any component."""
    return max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
