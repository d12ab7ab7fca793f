"""Sync an external table in the session catalog with a crawled schema."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

OWNER_PROPERTY = "wordtide.crawled"
DEPRECATED_PROPERTY = "deprecated"
DEPRECATED_COLUMNS_PROPERTY = "deprecated_columns"

Columns = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class CrawledTable:
    """A catalog table maintained by a crawler. Only metadata is updated; data files are never modified."""

    spark: SparkSession
    name: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._identifier}").collect())

    def deprecated_columns(self) -> list[str]:
        """Return the columns found by a previous crawl but missing from the latest one."""
        return json.loads(self.properties()[DEPRECATED_COLUMNS_PROPERTY])

    def follow(
        self, columns: Columns, location: str, previous_columns: Iterable[str] = ()
    ) -> bool:
        """Sync the table with a crawl's ``(name, type)`` columns and location; return whether the schema changed.

        Columns in the table or in ``previous_columns`` that are missing from this crawl are marked deprecated.
        A crawl with no columns leaves the schema unchanged and marks the whole table deprecated.
        """
        columns = normalize_catalog_columns(columns)
        if not self.exists():
            if columns:
                self._create(
                    columns,
                    location,
                    sorted(set(previous_columns) - set(dict(columns))),
                )
            return bool(columns)
        properties = self.properties()
        if OWNER_PROPERTY not in properties:
            raise ValueError(
                f"table {self.name} exists and was not registered by a crawl"
            )
        if properties[DEPRECATED_PROPERTY] != (
            is_deprecated := json.dumps(not columns)
        ):
            self._alter(
                f"SET TBLPROPERTIES ({_quote_literal(DEPRECATED_PROPERTY)} = {_quote_literal(is_deprecated)})"
            )
        if not columns:
            return False
        current_columns = self.spark.table(self.name).dtypes
        deprecated_columns = json.loads(properties[DEPRECATED_COLUMNS_PROPERTY])
        missing_columns = {
            *deprecated_columns,
            *previous_columns,
            *dict(current_columns),
        } - set(dict(columns))
        if columns == current_columns and missing_columns == set(deprecated_columns):
            self._alter(f"SET LOCATION {_quote_literal(location)}")
            self.spark.catalog.refreshTable(self._identifier)
            return False
        # The session catalog cannot change column types or order, so drop and recreate the table.
        self.spark.sql(f"DROP TABLE {self._identifier}")
        self._create(columns, location, sorted(missing_columns))
        return columns != current_columns

    @property
    def _identifier(self) -> str:
        return ".".join(map(_quote_identifier, self.name.split(".")))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._identifier} {clause}")

    def _create(
        self, columns: Columns, location: str, deprecated_columns: list[str]
    ) -> None:
        properties = {
            OWNER_PROPERTY: "true",
            DEPRECATED_PROPERTY: "false",
            DEPRECATED_COLUMNS_PROPERTY: json.dumps(deprecated_columns),
        }
        schema_ddl = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in columns
        )
        options = f"OPTIONS {_assignments(self.options)}" if self.options else ""
        self.spark.sql(
            f"""CREATE TABLE {self._identifier} ({schema_ddl}) USING {self.file_format} {options}
            LOCATION {_quote_literal(location)} TBLPROPERTIES {_assignments(properties)}"""
        )


def normalize_catalog_columns(columns: Columns) -> list[tuple[str, str]]:
    """Sanitize header names for the catalog, which is case-insensitive and would expand ``${...}`` as a variable."""
    used_names, normalized = {""}, []
    for name, dtype in columns:
        name = name.replace("${", "$_{")
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        normalized.append((name, dtype))
    return normalized


def _assignments(values: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in values.items()
        )
        + ")"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
