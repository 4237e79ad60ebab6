"""Score scoring requests as they arrive, without state.

Both models are loaded once, when the stream starts. Every micro-batch is
parsed, checked and scored row by row (no state between rows); responses and
rejects go to two separate append-only tables, one folder per day of arrival. A
micro-batch is a part of its days, named by stream and number. Replayed after a
restart, it supersedes itself, so a restart neither loses nor repeats a row. Parts
are merged now and then, so readers list few folders however long a stream runs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.operators.requests import score_requests
from basketlens.sources.loads import LoadLog
from basketlens.streaming.identity import stream_id

RESPONSES = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("predicted_future_spend", T.StringType()),
    T.StructField("day", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("recency", T.LongType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("day", T.StringType()),
])


def response_log(spark: SparkSession, path: str) -> LoadLog:
    """The append-only table of responses by day of arrival."""
    return LoadLog(spark, path, "day", RESPONSES)


def reject_log(spark: SparkSession, path: str) -> LoadLog:
    """The append-only table of rejected requests with their reason, by day of arrival."""
    return LoadLog(spark, path, "day", REJECTS)


def request_stream(spark: SparkSession, landing: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Arriving request-log files as a stream, oldest file first; a micro-batch takes files up to a size, however many."""
    return (spark.readStream.schema(schemas.SCORING_REQUESTS)
            .option("maxBytesPerTrigger", bytes_per_batch).option("latestFirst", "false")
            .parquet(landing))


def _score(segment_model: PipelineModel, spend_model: PipelineModel,
           responses: LoadLog, rejects: LoadLog, stream: str):
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        answered, rejected = score_requests(batch, segment_model, spend_model)
        day = F.date_format("received_at", "yyyy-MM-dd")
        responses.append(answered.withColumn("day", day), part=f"{stream}-{epoch_id}")
        rejects.append(rejected.withColumn("day", day), part=f"{stream}-{epoch_id}")
    return each_batch


def start_scoring(spark: SparkSession, landing: str, segment_model: PipelineModel,
                  spend_model: PipelineModel, responses: str, rejects: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream; with ``available_now`` it stops once the landed files are done."""
    writer = (request_stream(spark, landing).writeStream
              .foreachBatch(_score(segment_model, spend_model, response_log(spark, responses),
                                   reject_log(spark, rejects), stream_id(spark, checkpoint)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_responses(spark: SparkSession, responses: str) -> DataFrame:
    """All responses written so far, without the column that names their folder."""
    return response_log(spark, responses).read().drop("day")


def run_scoring(spark: SparkSession, landing: str, segment_model: PipelineModel,
                spend_model: PipelineModel, responses: str, rejects: str,
                checkpoint: str) -> DataFrame:
    """Score every landed request file, then return all responses."""
    query = start_scoring(spark, landing, segment_model, spend_model, responses, rejects, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_responses(spark, responses)
