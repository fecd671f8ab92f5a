"""Small helpers the text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null counts as an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
