"""Access to file-based, catalog and JDBC tables owned by other systems."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

_INTEGERS = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or cannot be safely cast."""


class Location(Protocol):
    """A table that supports reads and appends."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows using the table's own schema."""

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""


@dataclass(frozen=True)
class Folder:
    """A directory of files in a self-describing format, such as Parquet or ORC."""

    path: str
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, format=self.format)

    def append(self, df: DataFrame) -> None:
        df.write.save(self.path, format=self.format, mode="append")


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="append")


@dataclass(frozen=True)
class RelationalTable:
    """A table accessed over JDBC.

    `options` are Spark's JDBC options: credentials, and `partitionColumn` with its bounds for a
    parallel read. The options and URL are excluded from `repr` to keep them out of logs.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(format="jdbc", **self._all_options())

    def append(self, df: DataFrame) -> None:
        df.write.save(format="jdbc", mode="append", **self._all_options())

    def _all_options(self) -> dict[str, str]:
        return dict(
            url=self.url, dbtable=self.table, preferTimestampNTZ="true", **self.options
        )


def parse_location(config: Mapping[str, Any]) -> Location:
    """Build a `Folder` if `path` is set, a `CatalogTable` if `name` is, else a `RelationalTable`."""
    location_cls = (
        Folder
        if "path" in config
        else CatalogTable if "name" in config else RelationalTable
    )
    try:
        return location_cls(**config)
    except TypeError:
        raise ValueError(f"no kind of table has the fields {sorted(config)}") from None


def scan_table(spark: SparkSession, location: Location, schema: str) -> DataFrame:
    """Read and cast the columns in `schema`. Fail if any is missing or cannot be safely cast."""
    df = location.read(spark)
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    expected_schema = StructType.fromDDL(schema)
    for column in expected_schema:
        if column.name not in actual_types:
            raise SchemaMismatch(f"{location} has no column {column.name}")
        if not _is_compatible_type(actual_types[column.name], column.dataType):
            raise SchemaMismatch(
                f"{location} holds {column.name} as {actual_types[column.name].simpleString()},"
                f" not {column.dataType.simpleString()}"
            )
    return df.select(
        *(F.col(c.name).cast(c.dataType).alias(c.name) for c in expected_schema)
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    if actual in _INTEGERS:
        # Relational databases commonly store booleans as 0 and 1.
        return expected in (*_INTEGERS[_INTEGERS.index(actual) :], BooleanType())
    return actual.simpleString() == expected.simpleString()
