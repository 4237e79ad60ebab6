"""Keep transactions and the RFM table current as invoice batches arrive.

Batches land as files in a folder, each in any number of files. A micro-batch takes
files up to a size, cleans their lines, adds them to their batches as one part, and
publishes a fresh RFM table, because a new anchor can change every customer's
recency. Only customers with new lines are summed up again. There is no watermark: late lines count like any other. Progress is
checkpointed; a part is named by stream and micro-batch, so one replayed after a
restart supersedes itself and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.operators import rfm
from basketlens.operators.cleaning import clean_lines
from basketlens.sources.files import CSV_OPTIONS, EMPTY_TEXT, restore_text
from basketlens.sources.loads import large_values
from basketlens.sources.warehouse import Warehouse
from basketlens.streaming.identity import stream_id


def invoice_stream(spark: SparkSession, landing: str, file_format: str = "parquet",
                   bytes_per_batch: int = 4 << 30) -> DataFrame:
    """Arriving invoice-line files as a stream, oldest file first."""
    reader = (spark.readStream.schema(schemas.INVOICE_LINES)
              .option("maxBytesPerTrigger", bytes_per_batch).option("latestFirst", "false"))
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS).option("emptyValue", EMPTY_TEXT)
        return restore_text(reader.csv(landing))
    return reader.format(file_format).load(landing)


def _ingest(warehouse: Warehouse, stream: str):
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        sizes = dict(batch.groupBy("batch_name").count().collect())
        if not sizes:
            return
        totals = warehouse.add_part(clean_lines(batch), list(sizes), f"{stream}-{epoch_id}", large=large_values(sizes))
        warehouse.publish("rfm_data", rfm.rfm_from_totals(totals))
    return each_batch


def start_ingest(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                 file_format: str = "parquet", available_now: bool = True,
                 bytes_per_batch: int = 4 << 30) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are done."""
    writer = (invoice_stream(spark, landing, file_format, bytes_per_batch).writeStream
              .foreachBatch(_ingest(warehouse, stream_id(spark, checkpoint))).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
               file_format: str = "parquet", bytes_per_batch: int = 4 << 30) -> DataFrame:
    """Process every landed file, then return the current RFM table."""
    query = start_ingest(spark, landing, warehouse, checkpoint, file_format, bytes_per_batch=bytes_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    current = warehouse.read_latest("rfm_data", schemas.RFM)
    return current if current is not None else spark.createDataFrame([], schemas.RFM)


__all__ = ["invoice_stream", "run_ingest", "start_ingest"]
