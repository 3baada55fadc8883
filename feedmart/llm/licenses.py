"""Sentence-based detection of licence notices.

Text is split into normalised sentences, and each is mapped to the identifier of the pattern it
matches, if any. Rules are then applied in order to the identifier sequence, and each rule consumes
the sentences it matches. This prevents a three-clause licence from also matching its two-clause
variant, or its "All rights reserved" from being reported as a separate notice.

The scan runs as a single projection in the JVM, without a shuffle.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import wrap_rows, text_or_empty, unwrap_rows
from feedmart.llm.license_rules import COMMON_LICENSES, LicenseRule, LicenseRuleSet

# Split on terminal punctuation before whitespace (except in "v. 2.0" or an SPDX tag), or on a line
# without words. A single line break is not a boundary, because notices are often hard-wrapped.
# Fragments without a word, such as clause numbers, are dropped after splitting.
_SENTENCE_END = r"[.!?:](?=\s)(?<!\bv\.|identifier:)|\n[ \t\r#*/;-]*\n"
_UNKNOWN = "?"


def scan_licenses(
    documents: DataFrame, rule_set: LicenseRuleSet = COMMON_LICENSES
) -> DataFrame:
    """Annotate each document with the licences declared anywhere in its text.

    ``licenses`` lists the distinct licences in rule order. ``license`` is the first of them and
    ``license_category`` is its category. ``license_sentences`` lists the identifiers of the
    matched sentences in text order, as supporting evidence.

    Text that is null, empty or has no notice yields empty arrays and nulls. Rows are scanned
    independently, so duplicate rows and null ids pass through. Empty input returns an empty result.
    """
    categories = {rule.license: rule.category for rule in rule_set.rules}
    names = F.lit(list(categories))
    matched = _match_rules(F.col("identifiers"), rule_set.rules)
    scanned_df = (
        wrap_rows(documents)
        .withColumn(
            "identifiers", classify_sentences(text_or_empty("row.text"), rule_set)
        )
        .withColumn("licenses", F.array_intersect(names, matched))
    )
    first_license = F.get("licenses", 0)
    return unwrap_rows(
        scanned_df,
        license=first_license,
        license_category=F.map_from_arrays(names, F.lit(list(categories.values())))[
            first_license
        ],
        licenses=F.col("licenses"),
        license_sentences=F.array_remove("identifiers", _UNKNOWN),
    )


def classify_sentences(text: Column, rule_set: LicenseRuleSet) -> Column:
    """Return one identifier per sentence, using ``?`` for unmatched sentences."""

    def normalise_if_candidate(sentence: Column) -> Column:
        words = F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")
        has_keyword = reduce(or_, map(sentence.contains, rule_set.cues))
        return F.when(has_keyword, F.replace(words, F.lit("licenc"), F.lit("licens")))

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(rf"\b(?:{pattern})\b"), identifier)
            for identifier, pattern in rule_set.sentences.items()
        )
        return F.coalesce(
            F.when(sentence.isNotNull(), F.coalesce(*matches)), F.lit(_UNKNOWN)
        )

    fragments = F.split(F.lower(text), _SENTENCE_END)
    sentences = F.filter(fragments, lambda fragment: fragment.rlike(r"\p{L}{2}"))
    return F.transform(
        F.transform(sentences, normalise_if_candidate), classify_sentence
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace rule matches in ``<One><Two>...`` with ``[licence]`` tags and extract the names."""
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    sequence = F.regexp_replace(sequence, f"(?:<{re.escape(_UNKNOWN)}>)++", " ")
    for rule in rules:
        pattern = re.sub(
            r"[\w.-]+", lambda match: f"(?:<{re.escape(match[0])}>)", rule.sequence
        )
        sequence = F.regexp_replace(
            sequence, pattern.replace(" ", ""), f"[{rule.license}]"
        )
    return F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"))
