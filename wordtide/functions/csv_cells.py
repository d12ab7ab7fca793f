"""Strict validation of CSV records: comma-delimited and double-quoted, with embedded quotes escaped by doubling.

Spark's CSV reader requires the same column order in all files and silently repairs malformed quoting. External
files guarantee neither consistent order nor valid quoting, so their records are checked with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD_START = rf'(?:{_CELL},)*+"{_QUOTED_TEXT}'
_RECORD_CONTINUATION = rf'{_QUOTED_TEXT}(?:",{_RECORD_START})?'
_RECORD_END = rf'{_QUOTED_TEXT}"(?:,{_CELL})*+\r?'


def is_well_quoted(record: Column) -> Column:
    """Check whether quotes and line breaks occur only inside fully quoted cells."""
    return record.rlike(rf"\A{_CELL}(?:,{_CELL})*+\z")


def opens_record(line: Column) -> Column:
    """Check whether a line can start a multiline record."""
    return line.contains('"') & line.rlike(rf"\A{_RECORD_START}\z")


def continues_record(line: Column) -> Column:
    """Check whether a line can be in the middle of a multiline record. Such a line cannot start or end one."""
    return ~line.contains('"') | line.rlike(rf"\A{_RECORD_CONTINUATION}\z")


def closes_record(line: Column) -> Column:
    """Check whether a line can end a multiline record."""
    return line.contains('"') & line.rlike(rf"\A{_RECORD_END}\z")


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells; return null if it is empty or has malformed quoting."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    cells = F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )
    return F.when((record != "") & is_well_quoted(record), cells)


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
