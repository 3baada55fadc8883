"""Lexicon matching for potentially obfuscated text."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak substitutions: digits and symbols used in place of letters.
_DIGIT_TO_LETTER = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_SYMBOL_TO_LETTER = str.maketrans("@$", "as")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_IN_WORD_SYMBOL_PATTERN = re.compile(f"[@$](?=[@$]?[{ascii_letters}{digits}])")


class _NormalisationTable(dict):
    """A translation table that lazily computes and caches each code point's normalised form."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._fold, unicodedata.normalize("NFKC", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _fold(char: str) -> str:
        category = unicodedata.category(char)
        if category == "Cf":
            return ""
        if category[0] not in "LMN":
            return " "
        return (
            _HOMOGLYPH_TO_LATIN.get(char)
            or _DIGIT_TO_LETTER.get(char)
            or char.casefold()
        )


_NORMALISATION_TABLE = _NormalisationTable()


def normalise_words(text: str) -> list[str]:
    """Normalise common obfuscations and split the text into words.

    Normalises case, styled and full-width forms, homoglyphs, leetspeak digits, and ``@`` or ``$``
    before a letter, and removes invisible characters. Accents are preserved because they
    distinguish words.
    """
    if "@" in text or "$" in text:
        text = _IN_WORD_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_SYMBOL_TO_LETTER), text
        )
    return unicodedata.normalize("NFC", text).translate(_NORMALISATION_TABLE).split()


class TermMatch(NamedTuple):
    """A matched term and its adjacent words, which are empty at the text boundaries."""

    term: str
    before: str
    after: str


class TermMatcher:
    """An Aho-Corasick automaton over terms and exception phrases, each of one or more words."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        entries = {_pad_with_spaces(normalise_words(term)): term for term in terms}
        entries |= {
            _pad_with_spaces(normalise_words(phrase)): None for phrase in exceptions
        }
        # The digit 1 normalises to "i" but is used for "l" just as often, so index both variants.
        entries = {
            key.replace("l", "i"): term for key, term in entries.items()
        } | entries
        self._automaton = ahocorasick.Automaton()
        for key, term in entries.items():
            if key.strip():
                self._automaton.add_word(key, (term, len(key)))
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> Iterator[TermMatch]:
        """Yield term matches in normalised words, skipping those inside an exception phrase."""
        if not len(self._automaton):
            return
        text = _pad_with_spaces(words)
        matches = [
            (end + 1 - size, end, term)
            for end, (term, size) in self._automaton.iter(text)
        ]
        exception_end = -1
        for start, end, term in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                prev_word = text[text.rfind(" ", 0, start) + 1 : start]
                yield TermMatch(
                    term, prev_word, text[end + 1 : text.find(" ", end + 1)]
                )


def _pad_with_spaces(words: list[str]) -> str:
    """Join words with a space on both sides of each, so that only whole words match."""
    return f" {' '.join(words)} "
