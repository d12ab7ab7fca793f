"""Select, rename and cast columns using a declarative mapping."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wordtide.functions.casts import cast_cell
from wordtide.functions.common import join_matching_names
from wordtide.schema import POST_TYPES


class FieldMapping(NamedTuple):
    """Maps a source column and type to a target column and type. Types are SQL type names."""

    source: str
    source_type: str
    target: str
    target_type: str

    def value(self) -> Column:
        """Cast the source column to the target type, returning null where the cast fails."""
        source = F.col(self.source).try_cast(self.source_type)
        if self.source_type.lower() == "string":
            return cast_cell(source, DataType.fromDDL(self.target_type).simpleString())
        return source.try_cast(self.target_type)


POST_MAPPING = tuple(
    FieldMapping(name, "string", name, dtype.simpleString())
    for name, dtype in POST_TYPES.items()
)


def apply_mapping(
    df: DataFrame,
    mapping: Iterable[tuple[str, str, str, str]] = POST_MAPPING,
    keep: Iterable[str] = (),
    failures: str | None = None,
) -> DataFrame:
    """Select the ``keep`` columns followed by the mapped columns. Values that cannot be cast become null.

    ``failures`` names an extra column listing the targets whose cast failed: the result is null although the source
    contained something other than spaces.
    """
    values = {field: field.value() for field in map(FieldMapping._make, mapping)}
    columns = [value.alias(field.target) for field, value in values.items()]
    if failures:
        failed_casts = {
            field.target: value.isNull()
            & (F.trim(F.col(field.source).cast("string")) != "")
            for field, value in values.items()
        }
        columns.append(join_matching_names(failed_casts).alias(failures))
    return df.select(*keep, *columns)
