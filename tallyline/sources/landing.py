"""Landing folders that store provider responses as JSON Lines files, one response per line."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import SCHEMAS

_CORRUPT_RECORD_COLUMN = "_damaged_line"
_SCHEMA = f"{SCHEMAS['feed_pages']}, {_CORRUPT_RECORD_COLUMN} string"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "recursiveFileLookup": "true",
}
_FILE_FIELDS = {"file": "file_path", "n_bytes": "file_size"}

# Spark's default format only has millisecond precision.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class LandingFolder:
    """An append-only directory of responses, which lets a run skip files it no longer needs."""

    path: str

    def files(self, spark: SparkSession) -> DataFrame:
        """List each file's path (`file`) and size (`n_bytes`) without opening it."""
        files_df = spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return files_df.select(*_file_columns())

    def read(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read responses from the given `files`, adding source file metadata columns."""
        escaped_paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(file)) for file in files
        ]
        raw_df = spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).json(escaped_paths)
        return _merge_corrupt_records(raw_df.select("*", *_file_columns()))


def land_pages(pages_df: DataFrame, path: str) -> None:
    """Append responses to a landing folder."""
    pages_df.write.options(**TIMESTAMP_FORMAT_OPTIONS).json(path, mode="append")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses in a landing folder."""
    return _merge_corrupt_records(
        spark.read.schema(_SCHEMA).options(**_READ_OPTIONS).json(path)
    )


def stream_pages(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream responses from a landing folder, passing `options` to the file source."""
    reader = spark.readStream.schema(_SCHEMA).options(**_READ_OPTIONS, **options)
    return _merge_corrupt_records(reader.json(path))


def _file_columns() -> list[Column]:
    return [
        F.col(f"_metadata.{field}").alias(name) for name, field in _FILE_FIELDS.items()
    ]


def _merge_corrupt_records(raw_df: DataFrame) -> DataFrame:
    # Move corrupt records into `body` so that their raw text is preserved in quarantine.
    return raw_df.withColumn("body", F.coalesce("body", _CORRUPT_RECORD_COLUMN)).drop(
        _CORRUPT_RECORD_COLUMN
    )
