"""Strict, type-aware parsing of JSON objects with ``from_json``.

On its own, ``from_json`` parses ``7`` and ``"7"`` to the same string value and ignores any content after the
first value. Two preprocessing steps fix both problems while still requiring only one parse:

* Every string, whether key or value, is prefixed with ``STRING_MARKER``. Values are then read as text *tokens*
  whose first character identifies their JSON type.
* The input is wrapped in an array and followed by a sentinel object with an unmarked key. The sentinel is
  the second element only if the input was exactly one value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, StringType

STRING_MARKER = "~"

_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields for use with ``is_object`` and ``field_token``."""
    fields_ddl = ", ".join(f"`{STRING_MARKER}{name}` string" for name in field_names)
    return _parse(text, f"struct<{fields_ddl}, closed string>")


def parse_entries(text: Column) -> Column:
    """Parse all top-level entries for use with ``is_object`` and ``entry_tokens``."""
    return _parse(text, "map<string, string>")


def is_object(parsed: Column) -> Column:
    """Check whether the parsed text was exactly one JSON object."""
    return F.get(parsed, 0).isNotNull() & F.get(parsed, 1)["closed"].isNotNull()


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return F.get(_parse(text, "string"), 1).eqNullSafe('{"closed":1}')


def field_token(parsed: Column, field_name: str) -> Column:
    """Return a field's token, or null if the field is missing or null. Duplicate keys use the last value."""
    return F.get(parsed, 0)[STRING_MARKER + field_name]


def entry_tokens(parsed: Column) -> Column:
    """Return an object's ``(key, value)`` tokens, keeping only the last entry for duplicate keys."""
    entries = F.reverse(F.map_entries(F.get(parsed, 0)))
    keys = F.array_distinct(entries["key"])
    last_entries = F.transform(
        keys,
        lambda key: F.get(
            entries, F.array_position(entries["key"], key).cast("int") - 1
        ),
    )
    return F.when(F.size(keys) == F.size(entries), entries).otherwise(last_entries)


def token_type(token: Column) -> Column:
    """Return the name of a token's JSON type."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def token_text(token: Column) -> Column:
    """Return the text of a string token, or null for any other type."""
    return F.when(token.startswith(STRING_MARKER), F.substr(token, F.lit(2)))


def token_cell(token: Column) -> Column:
    """Convert a string, number or boolean token to CSV cell text; return null for arrays and objects."""
    return F.when(
        ~token_type(token).isin("array", "object"), F.coalesce(token_text(token), token)
    )


def token_value(
    token: Column, data_type: DataType, allow_non_finite: bool = False
) -> Column:
    """Cast a token to ``data_type``, returning null on a type mismatch. Integers are accepted as doubles.

    JSON has no NaN or infinity, so ``to_json`` writes them as strings. Set ``allow_non_finite`` to parse those.
    """
    if data_type == StringType():
        return token_text(token)
    if data_type == BooleanType():
        return F.when(token.isin("true", "false"), token == "true")
    if data_type == DoubleType():
        # A number that overflows a double is parsed as "Infinity", including the quotes.
        number = F.btrim(token, F.lit('"'))
        if allow_non_finite:
            number = F.when(
                token_text(token).isin(*_NON_FINITE), token_text(token)
            ).otherwise(number)
        return number.try_cast(data_type)
    return token.try_cast(data_type)


def _parse(text: Column, element_type: str) -> Column:
    marked = F.regexp_replace(text, _STRING, f'"{STRING_MARKER}$1')
    return F.from_json(
        F.concat(F.lit("["), marked, F.lit(',{"closed":1}]')),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )
