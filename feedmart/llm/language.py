"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-length windows so that texts of any length can be batched
together. The network predicts language probabilities for each byte, which are then mean-pooled
over the whole document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import concat_ranges, slice_by_bytes, get_utf8_buffer
from feedmart.llm.frames import deterministic_uniform
from feedmart.llm.gru import PADDING, ByteTagger
from feedmart.llm.training import minimise_with_adam, sample_labelled_examples

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER = r"\p{L}"
_TRAINING_BATCH_SIZE = 64
# Small enough for the arrays of one time step to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A byte tagger and the language label for each of its output classes."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes (0 if empty)."""
        windows, text_idx = split_into_windows(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.add.at(
                pooled,
                text_idx[batch],
                self.tagger.probabilities(windows[batch]).sum(0).T,
            )
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``language`` and its probability as ``score``."""
        probs = (
            self.probabilities(texts) if self.languages else np.zeros((len(texts), 0))
        )
        scores = np.column_stack([np.zeros(len(texts)), probs])
        language = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [language, scores.max(axis=1)], ["language", "score"]
        )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return byte windows and their source text indices, padding each text's last window."""
    data, offsets = get_utf8_buffer(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    padded = np.full(counts.sum() * WINDOW_BYTES, PADDING, np.int16)
    padded[concat_ranges((np.cumsum(counts) - counts) * WINDOW_BYTES, lengths)] = data
    return padded.reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), counts)


def fit_language(
    documents: DataFrame,
    max_examples: int = 4000,
    example_chars: int = 1000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter of text.

    Samples at most ``max_examples`` documents, balanced across languages, and takes an excerpt of
    ``example_chars`` characters from each at a random offset. The defaults for ``hidden_size``
    (units per direction) and ``steps`` suit a few languages; increase both for more. With no
    training examples, the model predicts ``und`` for every text.
    """
    sample_df = sample_labelled_examples(documents, documents, "lang", max_examples)
    max_offset = F.greatest(F.length("text") - example_chars, F.lit(0))
    start = (deterministic_uniform("doc_id", F.lit(seed)) * max_offset).cast("int") + 1
    excerpts_df = sample_df.withColumn(
        "text", F.substr("text", start, F.lit(example_chars))
    )
    examples = excerpts_df.filter(F.col("text").rlike(_LETTER)).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])

    languages, labels = np.unique(examples["label"].to_pylist(), return_inverse=True)
    windows, text_idx = split_into_windows(examples["text"].combine_chunks())
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.untrained(hidden_size, len(languages), rng)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        return tagger.gradients(windows[batch], labels[text_idx[batch]])

    if len(windows):
        minimise_with_adam(tagger.parameters, compute_gradients, steps, rate=0.05)
    return LanguageModel(tuple(map(str, languages)), tagger)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the full text's ``language`` and its probability as ``score``.

    Text that is null, empty or has no letters returns ``und`` with score 0. Ties are broken
    alphabetically. The prediction depends only on the text, so duplicate rows get the same
    result.
    """

    @F.arrow_udf("language string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(batch) for batch in slice_by_bytes(texts)]
        )

    return identify(F.when(text.rlike(_LETTER), text).otherwise(""))
