"""What Spark plans for partitioned writes."""

from pyspark.sql import DataFrameWriter


def record_partitioned_writes(monkeypatch) -> list:
    """A list that from now on gets every DataFrame written with ``partitionBy``."""
    written, partition_by = [], DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy",
                        lambda writer, *columns: written.append(writer._df) or partition_by(writer, *columns))
    return written


def write_plan(spark, df, column: str, folder: str) -> str:
    """The plan of a write of ``df`` partitioned by ``column``, its last one."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE partitioned ({fields}) USING parquet PARTITIONED BY ({column}) LOCATION '{folder}'")
    try:
        return spark.sql("EXPLAIN INSERT INTO partitioned SELECT * FROM {df}", df=df).first()[0]
    finally:
        spark.sql("DROP TABLE partitioned")
