"""Document quality scoring with a line-level conditional random field (CRF).

Each non-blank line is labelled good or bad from its own shape features and those of the adjacent
lines. The CRF's forward-backward marginals, weighted by line length, give the fraction of a
document that is good. All features are language-independent.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import slice_by_bytes, get_utf8_buffer
from feedmart.llm.crf import ChainField, ChainLayout
from feedmart.llm.frames import text_or_empty
from feedmart.llm.training import sample_labelled_examples

_SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _EMPHASIS, _PAUSE = _KINDS = range(8)


def _build_byte_classes() -> np.ndarray:
    """Map each byte value to a character class, treating non-ASCII bytes as lowercase letters."""
    classes = np.where(np.arange(256) < 128, _SYMBOL, _LOWER)
    chars_by_class = {
        _LOWER: ascii_lowercase,
        _UPPER: ascii_uppercase,
        _DIGIT: digits,
        _SPACE: whitespace,
        _STOP: ".",
        _EMPHASIS: "!?",
        _PAUSE: ",;:'\"()-",
    }
    for char_class, characters in chars_by_class.items():
        classes[list(characters.encode())] = char_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Lines:
    """Per-text counts, byte lengths and shape features of the non-blank lines in a batch."""

    per_text: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract line features from ``texts``, which must not contain nulls."""
        split = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim_whitespace(split.flatten())
        is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
        text_indices = pc.list_parent_indices(split).to_numpy()[is_non_blank]
        lines = trimmed.filter(is_non_blank)

        data, offsets = get_utf8_buffer(lines)
        lengths = np.diff(offsets)
        classes = _BYTE_CLASSES.take(data)
        bins = np.repeat(np.arange(len(lines)) * len(_KINDS), lengths) + classes
        counts = np.bincount(bins, minlength=len(lines) * len(_KINDS)).reshape(
            -1, len(_KINDS)
        )
        shapes = np.column_stack(
            [
                np.sqrt(counts / lengths[:, None]),
                np.log(lengths) / 8,
                classes[offsets[:-1]] == _UPPER,
                classes[offsets[1:] - 1] == _STOP,
                *_repetition_ratios(lines),
            ]
        )
        return cls(np.bincount(text_indices, minlength=len(texts)), lengths, shapes)

    def features(self, chains: ChainLayout) -> np.ndarray:
        """Stack the shape features of each line and its two neighbours, plus a bias term.

        At a chain boundary, the line's own features replace those of the missing neighbour.
        """
        indices = np.arange(len(self.shapes))
        prev_shapes = self.shapes[indices - ~chains.is_first]
        next_shapes = self.shapes[indices + ~chains.is_last]
        return np.column_stack(
            [self.shapes, prev_shapes, next_shapes, np.ones(len(indices))]
        )


@dataclass(frozen=True)
class QualityModel:
    """A line-quality CRF in which label 1 marks a good line."""

    field: ChainField

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the expected fraction of each text's bytes in good lines, or 0 if it is blank."""
        lines = Lines.of(texts)
        chains = ChainLayout(lines.per_text)
        good_probs, _ = self.field.posterior(lines.features(chains), chains)
        good_bytes = np.bincount(chains.owner, good_probs * lines.lengths, len(texts))
        return good_bytes / np.maximum(
            np.bincount(chains.owner, lines.lengths, len(texts)), 1
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_chars: int = 4000,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality`` of 0 or 1); lines inherit the document label.

    Uses at most ``max_examples`` documents, each truncated to ``max_chars``. Documents are chained
    in pairs so that the CRF also sees transitions between good and bad lines. Null labels are
    ignored. With no training examples, every non-blank text scores 0.5.
    """
    sample = sample_labelled_examples(documents, labels, "quality", max_examples)
    excerpts = sample.select(
        F.substring("text", 1, max_chars).alias("text"),
        (F.col("label").cast("int") == 1).cast("int").alias("good"),
        F.xxhash64("doc_id", "label").alias("order"),
    )
    examples = excerpts.toArrow().sort_by("order")
    lines = Lines.of(examples["text"].combine_chunks())
    chains = ChainLayout(
        np.bincount(np.repeat(np.arange(len(examples)) // 2, lines.per_text))
    )
    line_labels = np.repeat(examples["good"].to_numpy(), lines.per_text)
    return QualityModel(ChainField.fit(lines.features(chains), line_labels, chains))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score the quality of the full text from 0 to 1. Null, empty and blank texts score 0.

    The score depends only on the text column, so duplicate rows get the same score.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(batch) for batch in slice_by_bytes(texts)])
        )

    return score_udf(text_or_empty(text))


def _repetition_ratios(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-line fractions of words that repeat the previous word and any earlier word."""
    words = pc.ascii_split_whitespace(lines)
    line_indices = pc.list_parent_indices(words).to_numpy()
    keys = line_indices << 32 | words.flatten().dictionary_encode().indices.to_numpy()
    word_counts = np.bincount(line_indices, minlength=len(lines))

    def compute_repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(line_indices[1:][keys[1:] == keys[:-1]], minlength=len(lines))
            / word_counts
        )

    return compute_repeat_ratio(keys), compute_repeat_ratio(np.sort(keys))
