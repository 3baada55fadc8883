"""Toxicity scoring based on the density of terms from a weighted lexicon.

Text is normalised and matched with a single automaton, ignoring terms inside exception phrases.
The matched weights are summed, divided by the text length and mapped to a score. The lexicon can
be written by hand or learned from labelled documents with ``fit_toxicity``.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import iter_text_bytes
from feedmart.llm.frames import text_or_empty
from feedmart.llm.lexicon import TermMatcher, normalise_words
from feedmart.llm.training import sample_labelled_examples
from feedmart.sources.scratch import checkpoint_eagerly

# Model assumptions: the fraction of a toxic term's occurrences that are in documents labelled
# toxic, and the prior log-odds that a word is a toxic term.
_TOXIC_USE_SHARE = 0.95
_PRIOR_LOG_ODDS = log(1 / 2000)
_MIN_WEIGHT = 0.02
_MIN_EXCEPTION_DOCUMENTS = 3


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic terms and the exception phrases in which they are ignored.

    A text whose weight per word equals ``threshold`` scores 0.5. ``extra_words`` is added to every
    word count as smoothing, so that a single low-weight term does not flag a short text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.002
    extra_words: int = 100


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score the full text's toxicity from 0 to 1; null, empty or unmatched text scores 0.

    The score depends only on the text column, so duplicate rows get the same score.
    """
    odds = F.pow(term_density(text, lexicon) / lexicon.threshold, 2)
    return 1 - 1 / (1 + odds)


def term_density(text: Column, lexicon: Lexicon) -> Column:
    """Return the total weight of matched lexicon terms divided by the smoothed word count."""

    @F.arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

        def compute_density(words: list[str]) -> float:
            weight = sum(lexicon.weights[match.term] for match in matcher.hits(words))
            return weight / max(len(words) + lexicon.extra_words, 1)

        for texts in batches:
            yield pa.array(
                map(compute_density, _iter_normalised_words(texts)), pa.float64()
            )

    return density(text_or_empty(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Learn a lexicon from ``labels`` (``doc_id``, ``toxic`` of 0 or 1).

    Trains on at most ``max_examples`` full documents, which stay on the executors. The result has
    at most ``max_terms`` terms and ``max_terms`` exception phrases.

    A word's weight is the posterior probability that it is toxic rather than neutral. Occurrences
    with the same neighbouring words count once; otherwise every rare word in a heavily duplicated
    toxic document would look toxic. A bigram containing a term becomes an exception if it appears
    in several clean documents and no toxic ones. The threshold minimises classification error on
    the sample. Null labels are ignored, and the lexicon is empty unless both classes are present.
    """
    sample = sample_labelled_examples(documents, labels, "toxic", max_examples)
    examples = checkpoint_eagerly(
        sample.select(
            "doc_id", (F.col("label").cast("int") == 1).alias("toxic"), "text"
        )
    )
    class_bytes = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(class_bytes) < 2:
        return Lexicon({})
    log_odds = _log_odds(
        neutral_share=class_bytes[True] / (class_bytes[True] + class_bytes[False])
    )

    counts = examples.mapInArrow(
        _count_words, "term string, toxic bigint, clean bigint"
    )
    doc_freqs = counts.groupBy("term").agg(
        *(F.sum(label).alias(label) for label in ("toxic", "clean"))
    )
    matches = checkpoint_eagerly(
        _find_term_matches(
            examples, _compute_term_weights(doc_freqs, log_odds, max_terms)
        )
    )
    lexicon = Lexicon(
        _compute_term_weights(_count_independent_uses(matches), log_odds, max_terms),
        _find_exception_phrases(matches, max_terms),
    )
    # Low-weight terms mostly fit noise in the sample and would bias the threshold downwards.
    confident_weights = {
        term: weight for term, weight in lexicon.weights.items() if weight >= 0.5
    }
    density = term_density(F.col("text"), replace(lexicon, weights=confident_weights))
    density_table = examples.select(density, "toxic").toArrow()
    densities, is_toxic = (column.to_numpy() for column in density_table.columns)
    return replace(
        lexicon, threshold=_best_threshold(densities, is_toxic) or lexicon.threshold
    )


def _iter_normalised_words(texts: pa.Array) -> Iterator[list[str]]:
    return (
        normalise_words(text.decode(errors="replace"))
        for text in iter_text_bytes(texts)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies per batch."""
    for batch in batches:
        toxic_doc_freqs, doc_freqs = Counter(), Counter()
        for words, is_toxic in zip(
            _iter_normalised_words(batch["text"]), batch["toxic"].to_pylist()
        ):
            distinct_words = set(words)
            doc_freqs.update(distinct_words)
            if is_toxic:
                toxic_doc_freqs.update(distinct_words)
        toxic_counts = np.array(
            [toxic_doc_freqs.get(word, 0) for word in doc_freqs], np.int64
        )
        clean_counts = np.array(list(doc_freqs.values()), np.int64) - toxic_counts
        terms = pa.array(list(doc_freqs), pa.string())
        yield pa.record_batch(
            [terms, toxic_counts, clean_counts], ["term", "toxic", "clean"]
        )


def _log_odds(neutral_share: float) -> Column:
    """Return the posterior log-odds that a word is toxic.

    ``neutral_share`` is the fraction of a neutral word's occurrences expected in toxic text.
    """
    toxic_share = 1 - (1 - _TOXIC_USE_SHARE) * (1 - neutral_share)
    return (
        _PRIOR_LOG_ODDS
        + F.col("toxic") * log(toxic_share / neutral_share)
        + F.col("clean") * log((1 - toxic_share) / (1 - neutral_share))
    )


def _compute_term_weights(
    counts: DataFrame, log_odds: Column, max_terms: int
) -> dict[str, float]:
    """Return the top toxic terms and their probabilities from ``toxic`` and ``clean`` counts."""
    weight = 1 / (1 + F.exp(-log_odds))
    ranked_terms = counts.filter(weight >= _MIN_WEIGHT).orderBy(log_odds.desc(), "term")
    return dict(ranked_terms.limit(max_terms).select("term", weight).collect())


def _find_term_matches(examples: DataFrame, terms: Mapping[str, float]) -> DataFrame:
    """Return one row per document and distinct ``(term, before, after)`` match."""
    match_type = pa.struct(dict.fromkeys(("term", "before", "after"), pa.string()))

    @F.arrow_udf("array<struct<term: string, before: string, after: string>>")
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms)
        for texts in batches:
            matches = [
                list(set(matcher.hits(words)))
                for words in _iter_normalised_words(texts)
            ]
            yield pa.array(matches, pa.list_(match_type))

    return examples.select("doc_id", "toxic", F.inline(find_matches("text")))


def _count_independent_uses(matches: DataFrame) -> DataFrame:
    """Count occurrences per term and label, discounting repeated documents and neighbours."""
    occurrences = F.least(*map(F.count_distinct, ("doc_id", "before", "after")))
    return _sum_uses_by_label(
        matches.groupBy("term", "toxic").agg(occurrences.alias("uses")), "term"
    )


def _find_exception_phrases(matches: DataFrame, max_phrases: int) -> tuple[str, ...]:
    bigrams = F.array(
        F.concat_ws(" ", "before", "term"), F.concat_ws(" ", "term", "after")
    )
    phrases = matches.withColumn("phrase", F.explode(bigrams)).filter(
        F.trim("phrase") == F.col("phrase")
    )
    doc_freqs = phrases.groupBy("phrase", "toxic").agg(
        F.count_distinct("doc_id").alias("uses")
    )
    clean_phrases = _sum_uses_by_label(doc_freqs, "phrase").filter(
        (F.col("toxic") == 0) & (F.col("clean") >= _MIN_EXCEPTION_DOCUMENTS)
    )
    top_phrases = clean_phrases.orderBy(F.desc("clean"), "phrase").limit(max_phrases)
    return tuple(row.phrase for row in top_phrases.collect())


def _sum_uses_by_label(counts: DataFrame, key: str) -> DataFrame:
    toxic_count = F.sum(F.when(F.col("toxic"), F.col("uses")).otherwise(0))
    return counts.groupBy(key).agg(
        toxic_count.alias("toxic"), (F.sum("uses") - toxic_count).alias("clean")
    )


def _best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the lowest midpoint between adjacent densities that minimises classification error.

    Returns None if there are fewer than two distinct densities.
    """
    unique_densities, inverse_indices = np.unique(densities, return_inverse=True)
    if len(unique_densities) < 2:
        return None
    split_index = np.cumsum(np.bincount(inverse_indices, np.where(is_toxic, 1, -1)))[
        :-1
    ].argmin()
    return float(unique_densities[split_index : split_index + 2].mean())
