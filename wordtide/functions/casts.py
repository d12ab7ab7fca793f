"""Conversions between string cells and typed values. Unparseable cells become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Spark's casts also accept forms such as "1d", hexadecimal floats and tab padding, so validate cells first.
_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "double": rf"{_DECIMAL}|nan|[+-]?infinity",
    "boolean": "true|t|yes|y|1|false|f|no|n|0",
}


def _is_full_match(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"(?i)\A(?:{pattern})\z")


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a string cell to a SQL type, ignoring case and surrounding spaces. Casting to string is a no-op."""
    if data_type not in _TYPE_PATTERNS:
        return cell.try_cast(data_type)
    trimmed = F.trim(cell)
    return F.when(
        _is_full_match(trimmed, _TYPE_PATTERNS[data_type]), trimmed.try_cast(data_type)
    )


def is_integer(cell: Column) -> Column:
    """Check whether the untrimmed cell is an optionally signed integer that fits in 64 bits."""
    return _is_full_match(cell, _INTEGER) & cell.try_cast("bigint").isNotNull()


def is_decimal(cell: Column) -> Column:
    """Check whether the untrimmed cell is a number in decimal or scientific notation."""
    return _is_full_match(cell, _DECIMAL)


def parse_strict_boolean(cell: Column) -> Column:
    """Parse an unpadded, case-insensitive ``true`` or ``false``; return null for anything else."""
    return F.when(_is_full_match(cell, "true|false"), cell.try_cast("boolean"))


def type_inference_aggs(cell: Column) -> list[Column]:
    """Build aggregates checking if all non-empty cells match a type: ``all_bigint``, ``all_double``, ``all_boolean``."""
    type_checks = {
        "bigint": is_integer(cell),
        "double": is_decimal(cell),
        "boolean": parse_strict_boolean(cell).isNotNull(),
    }
    return [
        F.bool_and(F.when(cell != "", check)).alias(f"all_{name}")
        for name, check in type_checks.items()
    ]


def infer_narrowest_type(type_flags: Column) -> Column:
    """Return the first matching type in a ``type_inference_aggs`` struct, or string if there is no match or no data."""
    return F.coalesce(
        *(F.when(type_flags[f"all_{name}"], name) for name in _TYPE_PATTERNS),
        F.lit("string"),
    )


def parse_number(cell: Column) -> Column:
    """Parse a cell into a ``(kind, as_integer, as_float)`` struct, trying integer, then float, else kind ``none``."""
    int_value = cast_cell(cell, "bigint")
    float_value = cast_cell(cell, "double")
    kind = (
        F.when(int_value.isNotNull(), "integer")
        .when(float_value.isNotNull(), "float")
        .otherwise("none")
    )
    return F.struct(
        kind.alias("kind"),
        int_value.alias("as_integer"),
        F.when(int_value.isNull(), float_value).alias("as_float"),
    )


def format_decimal(number: Column) -> Column:
    """A double as text that reads back exactly: ``1712334626.0`` where a cast gives ``1.712334626E9``.

    Magnitudes below 1e-4 and from 1e16 on keep their exponent.
    """
    text = number.cast("string")
    expanded = F.regexp_replace(
        text.try_cast("decimal(38,22)").cast("string"), r"(?<!\.)0+\z", ""
    )
    return F.when(
        text.contains("E") & (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16), expanded
    ).otherwise(text)
