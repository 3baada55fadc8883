"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.batches import concat_ranges, slice_by_bytes, get_utf8_buffer
from feedmart.llm.frames import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_LETTER = _byte_mask(ascii_letters)
_STOP = _byte_mask(".,;:!?")
_BLANK = _byte_mask(" \n")

# Delimits words within one tokenizer call. Its inner space means no word can contain it.
_SEPARATOR = "<next word>"
# Covers every case where tokenization might depend on context across a word boundary.
_PROBE_TEXT = "It's  a\n\n test... Éa, b.c!? 1.5 x\xa0 \xa0y \u0301z\t \tΣΑΣ. \n"


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and adds no special tokens.

    A tokenizer spends most of its time normalising and splitting text it has already seen. To
    avoid this, texts are split before spaces, newlines and punctuation that follows a letter, and
    the ids of the first ``max_words`` distinct words are cached. Falls back to encoding whole
    texts if splitting changes the tokenizer's output on a probe text.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 250_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._max_words = max_words
        words, _ = _split_words(pa.array([_PROBE_TEXT]))
        expected_ids = self._encode([_PROBE_TEXT.encode()])[0]
        self.by_word = expected_ids == list(
            chain.from_iterable(self._encode(words.to_pylist()))
        )
        if self.by_word:
            self._tokenizer.add_special_tokens([_SEPARATOR])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids with per-text offsets."""
        if not self.by_word:
            ids = self._encode(texts.cast(pa.large_binary()).to_pylist())
            return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.cumsum(
                [0, *map(len, ids)]
            )
        words, first_word_indices = _split_words(texts)
        dict_array = words.dictionary_encode()
        word_ids = self._ids_of(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, offsets, ids = (
            pa.array(word_ids, pa.large_binary()).take(dict_array.indices).buffers()
        )
        text_offsets = (
            np.frombuffer(offsets, np.int64)[first_word_indices]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.frombuffer(ids or b"", TOKEN_ID_DTYPE, text_offsets[-1]), text_offsets

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each distinct word, encoding only cache misses."""
        cached_ids = list(map(self._known.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_entries = dict(
            zip(cache_misses, self._encode_words(cache_misses), strict=True)
        )
        if len(self._known) < self._max_words:
            self._known.update(new_entries)
        return [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        separator = _SEPARATOR.encode()
        encoded = self._encode(
            [separator.join((*batch, b"")) for batch in batched(words, 64)]
        )
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        ends = (
            np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
            * TOKEN_ID_DTYPE.itemsize
        )
        starts = [0, *(ends + TOKEN_ID_DTYPE.itemsize).tolist()]
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip(starts, ends.tolist())]

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        """Encode one text per call, as larger batches spawn threads that compete with Spark's."""
        encode = self._tokenizer.encode_batch_fast
        strings = (text.decode(errors="replace") for text in texts)
        return [encode([string], add_special_tokens=False)[0].ids for string in strings]


def tokenize(
    documents: DataFrame, tokenizer_path: str | Path, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks of ``max_length`` tokens.

    The last chunk may be shorter. Output columns are ``doc_id``, ``piece`` (0-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit
    integers). ``tokenizer_path`` is a ``tokenizers`` JSON file and is read only on the driver.

    Null or empty text yields just the EOS token. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored; empty input gives empty output.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            row_offset = 0
            for texts in slice_by_bytes(batch["text"], 1 << 19):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                row_offset += len(texts)
                yield _build_piece_batch(
                    doc_ids, *encoder.encode(texts), eos_id, max_length
                )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Losslessly split the text bytes into words; return the words and per-text word offsets."""
    data, offsets = get_utf8_buffer(texts)
    is_boundary = np.append(_BLANK.take(data), True)
    is_boundary[1:-1] |= _LETTER.take(data[:-1]) & _STOP.take(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    eos_id: int,
    max_length: int,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = chunk_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    chunks = np.split(
        np.insert(token_ids, offsets[1:], eos_id), np.cumsum(lengths)[:-1]
    )
    packed = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        starts,
        lengths,
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
