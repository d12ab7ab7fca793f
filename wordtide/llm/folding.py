"""Normalize obfuscated spellings used to evade word filters."""

import re
import unicodedata
from collections.abc import Callable

# Lowercase Cyrillic, Greek and rare Latin letters, keyed by the ASCII letter they or their uppercase forms resemble.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "пν",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Map leetspeak digits and symbols to the letters they represent within a word.
_LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, translate_char: Callable[[str], str]):
        self._translation = translate_char

    def __missing__(self, codepoint: int) -> str:
        self[codepoint] = self._translation(chr(codepoint))
        return self[codepoint]


def _fold_character(character: str) -> str:
    normalized = ""
    for char in character.casefold():
        category = unicodedata.category(char)
        if category not in ("Mn", "Me", "Cf"):
            normalized += (
                _HOMOGLYPH_TO_LETTER.get(char, char)
                if category[0] in "LMN" or char in "@$!"
                else " "
            )
    return normalized


def _base_letter(character: str) -> str:
    base, *marks = unicodedata.normalize("NFD", character)
    return (
        _HOMOGLYPH_TO_LETTER.get(base, base)
        if all(map(unicodedata.combining, marks))
        else character
    )


_FOLDED = _LazyTranslationTable(_fold_character)
_BASE_LETTERS = _LazyTranslationTable(_base_letter)


def fold_words(text: str) -> list[str]:
    """Split text into case-folded words, removing invisible characters and normalizing homoglyphs and leetspeak.

    Accents are preserved because they distinguish words in many languages.
    """
    return _LEET_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text).translate(_FOLDED)
    ).split()


def strip_accents(folded_text: str) -> str:
    """Replace each character with its base letter, preserving the string length."""
    return (
        folded_text if folded_text.isascii() else folded_text.translate(_BASE_LETTERS)
    )


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits adjacent to a letter and symbols that precede a letter.

    Standalone numbers are left unchanged, and trailing symbols are treated as punctuation.
    """
    chars, text = match[0], match.string
    follows_letter = text[match.start() - 1 : match.start()].isalpha()
    precedes_letter = text[match.end() : match.end() + 1].isalpha()
    if precedes_letter and "!!" not in chars:
        return (chars if follows_letter else chars.lstrip("!")).translate(
            _LEET_SUBSTITUTIONS
        )
    digits, separator, rest = chars.translate(_SYMBOLS_TO_SPACES).partition(" ")
    return (
        (digits.translate(_LEET_SUBSTITUTIONS) if follows_letter else digits)
        + separator
        + rest
    )
