"""Read the document tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Columns doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Columns item_id, text."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def source_of(docs: DataFrame) -> Column:
    """A hash of doc_id and text, as doc_id alone may be null or repeated."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
