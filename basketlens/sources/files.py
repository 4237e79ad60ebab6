"""Reading and writing invoice data as Parquet tables and CSV files.

CSV is read with a declared schema, built in the file's header order, so a file
whose columns come in another order still binds each column by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas

# CSV options used both ways: doubled quotes inside quoted cells, and no
# trimming, so that text such as a trailing blank survives a round trip.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Quoted empty cells ("") are read as this private-use character and turned back
# into empty text, so that an empty string and a missing value stay apart.
EMPTY_TEXT = "\ue000"

# Line breaks in text are written as two characters, so that every row stays one line and
# several tasks can share a file. The first of the two is coded as well, where text has it.
LINE_CODE = "\ue001"
CODED = {LINE_CODE: "e", "\n": "n", "\r": "r", EMPTY_TEXT: "0"}


def _map_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


def code_text(df: DataFrame) -> DataFrame:
    """Text cells without line breaks and markers, as ``restore_text`` takes them."""
    def coded(text: Column) -> Column:
        for character, letter in CODED.items():
            text = F.replace(text, F.lit(character), F.lit(LINE_CODE + letter))
        return text
    return _map_text(df, coded)


def restore_text(df: DataFrame) -> DataFrame:
    """Text cells as they were before ``code_text``; the empty-text marker becomes empty text."""
    def restored(text: Column) -> Column:
        plain = text
        for character, letter in reversed(CODED.items()):
            plain = F.replace(plain, F.lit(LINE_CODE + letter), F.lit(character))
        return F.when(text == EMPTY_TEXT, F.lit("")).when(text.contains(LINE_CODE), plain).otherwise(text)
    return _map_text(df, restored)


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with a declared schema where one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's invoice lines (all batches) with the declared schema."""
    return read_table(spark, folder, "invoice_lines", schemas.INVOICE_LINES)


def _header_schema(spark: SparkSession, path: str, declared: T.StructType) -> T.StructType:
    """The declared schema in the order of the file's header; unknown columns as text.

    A folder without any data file (an empty write) reads with the declared order.
    """
    try:
        header = spark.read.option("header", "true").option("inferSchema", "false") \
            .csv(path).schema.fieldNames()
    except AnalysisException:
        return declared
    by_name = {f.name.lower(): f for f in declared.fields}
    return T.StructType([
        T.StructField(name, by_name[name.lower()].dataType) if name.lower() in by_name
        else T.StructField(name, T.StringType())
        for name in header
    ])


def read_csv_strict(spark: SparkSession, path: str,
                    declared: T.StructType = schemas.LINE_FILE, multi_line: bool = False) -> DataFrame:
    """Read a CSV of invoice lines; any value that does not fit its type fails the read.

    Several tasks share a large file. ``multi_line`` allows plain line breaks inside
    quoted cells, as other programs write them, at the price of one task per file; so
    do the other readers. Files written by ``write_csv`` don't need it.
    """
    schema = _header_schema(spark, path, declared)
    df = (spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
          .option("mode", "FAILFAST").option("emptyValue", EMPTY_TEXT)
          .option("enforceSchema", "false").schema(schema).csv(path))
    return restore_text(df.toDF(*[c.lower() for c in df.columns]))


def read_csv_lenient(spark: SparkSession, path: str,
                     declared: T.StructType = schemas.EXPORT_LINES, multi_line: bool = False) -> DataFrame:
    """Read a CSV where a bad cell becomes null and its row stays."""
    schema = _header_schema(spark, path, declared)
    df = (spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
          .option("mode", "PERMISSIVE").option("emptyValue", EMPTY_TEXT)
          .option("enforceSchema", "false").schema(schema).csv(path))
    return restore_text(df.toDF(*[c.lower() for c in df.columns]))


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV with column types inferred from the text (one extra pass over the file)."""
    return restore_text(spark.read.options(**CSV_OPTIONS, multiLine=multi_line).option("inferSchema", "true").csv(path))


def write_csv(df: DataFrame, path: str, partition_by: str | None = None,
              mode: str = "errorifexists") -> None:
    """Write CSV with a header and doubled quotes, optionally one folder per value of a column.

    Line breaks in text are coded, and the readers here restore them.
    """
    writer = code_text(df).write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
