"""Type inference for raw string cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.casts import parse_number
from wordtide.schema import NUMERIC_FIELDS


def parse_numeric_cells(
    df: DataFrame, id_col: str, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Unpivot ``fields`` to one row per cell, with its inferred numeric type (``kind``) and parsed value."""
    unpivoted = df.unpivot(id_col, list(fields), "field", "cell")
    return unpivoted.select(
        id_col, "field", parse_number(F.col("cell")).alias("number")
    ).select(id_col, "field", "number.*")
