"""Text cleaning and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# These two character classes list their characters explicitly. Java uses a lookup table for such a list, but
# tests a union of ranges through a chain of calls that makes the cleaning functions about five times slower.
_ASCII_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
# Unicode whitespace and the separators U+001C to U+001F. Java's \s matches only six of these 29 characters.
_WHITE_SPACE = r"\p{Z}\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85"

# Matches each run of letters, numbers and underscores once, capturing it only if it has no decimal digit.
# Java tests one named class much faster than a union, so letter-only runs get their own alternative.
_WORD_RUN = r"(\p{L}++(?![\p{N}_])|[\p{L}_\p{Nl}\p{No}]++(?!\p{Nd}))|[\p{L}\p{N}_]++"

# Java's POSIX classes cover ASCII only.
_ASCII_WORD_RUN = r"(\p{Alpha}++)(?!\p{Digit})|\p{Alnum}++"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_commas(text: Column | str) -> Column:
    """Remove commas."""
    return F.replace(text, F.lit(","), F.lit(""))


def collapse_white_space(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{_WHITE_SPACE}]++", " "))


def keep_ascii(text: Column | str) -> Column:
    """Remove everything except ASCII letters, ASCII digits and whitespace."""
    return F.regexp_replace(text, f"[^{_WHITE_SPACE}{_ASCII_LETTERS_AND_DIGITS}]+", "")


def flatten_breaks(text: Column | str) -> Column:
    """Replace each literal backslash-n, line feed and remaining backslash with a space."""
    return F.regexp_replace(text, r"\\n?|\n", " ")


def sanitize(text: Column | str) -> Column:
    """Reduce text to ASCII letters, digits and spaces, so that it never needs quoting in CSV.

    Equivalent to applying the four cleaning functions above in order, treating null as empty. Whitespace is
    collapsed before punctuation is removed, so ``a - b`` keeps two spaces. ``flatten_breaks`` would be a no-op.
    """
    collapsed = collapse_white_space(strip_commas(or_empty(text)))
    return F.regexp_replace(collapsed, f"[^{_ASCII_LETTERS_AND_DIGITS} ]+", "")


def concat_lowercase(*texts: Column | str) -> Column:
    """Concatenate text columns with single spaces, treating null as empty, and lowercase the result."""
    return F.lower(F.concat_ws(" ", *map(or_empty, texts)))


def word_runs(*texts: Column | str) -> Column:
    """Tokenize like ``words``, but emit ``''`` for each token that contains a decimal digit."""
    return F.regexp_extract_all(concat_lowercase(*texts), F.lit(_WORD_RUN), 1)


def words(*texts: Column | str) -> Column:
    """Tokenize text columns into lowercase words, preserving order.

    A word is a maximal run of letters, numbers and underscores in any script. Tokens containing a decimal digit,
    such as ``python3``, are dropped entirely.
    """
    return F.array_remove(word_runs(*texts), "")


def sanitized_words(*texts: Column | str) -> Column:
    """Return the same tokens as ``sanitize`` followed by ``words``, skipping redundant passes."""
    cleaned = F.lower(keep_ascii(F.concat_ws(" ", *texts)))
    return F.array_remove(F.regexp_extract_all(cleaned, F.lit(_ASCII_WORD_RUN), 1), "")


def split_list(entries: Column | str) -> Column:
    """Split a comma-separated list without trimming its items. Null yields a single empty item."""
    return F.split(or_empty(entries), ",")


def title_key(title: Column | str) -> Column:
    """Normalize a title for matching across communities; return null if the result is empty."""
    return F.nullif(F.trim(F.lower(title)), F.lit(""))
