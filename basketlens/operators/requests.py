"""Scoring requests: JSON bodies checked against the request schema, then scored.

A body is valid when it is a JSON object holding non-null ``recency``,
``frequency``, ``monetary`` and ``customer_id``; other fields are ignored.
``recency`` and ``customer_id`` take an integer, a number with zero fraction
(30.0) or a string holding an integer ("30"); ``frequency`` and ``monetary``
take a number or a string holding one. There are no range checks at this step.
Bodies are parsed with Spark's variant type, so the check runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import format_spend
from basketlens.operators import forest, segmentation
from basketlens.session import materialize

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
REQUEST_FIELDS = ("recency", "frequency", "monetary", "customer_id")
#: Doubles from here on don't fit a 64-bit integer.
_TOO_LARGE = 2.0 ** 63


def _field(body: Column, field: str) -> tuple[Column, Column]:
    """The field's JSON type ('BIGINT', 'STRING', ...) and its text; null when missing."""
    path = f"$.{field}"
    return F.schema_of_variant(F.try_variant_get(body, path, "variant")), F.try_variant_get(body, path, "string")


def _integer(body: Column, field: str) -> Column:
    """A text holding an integer, or a number without a fraction, however it is written."""
    kind, text = _field(body, field)
    # Numbers written without an exponent are decimals; their text has every digit.
    exact = F.regexp_replace(text, "[.]0*$", "")
    number = text.try_cast("double")
    whole = (number == F.floor(number)) & (F.abs(number) < _TOO_LARGE)
    return (F.when(kind == "STRING", F.when(text.rlike(_INTEGER), F.trim(text).try_cast("bigint")))
            .when(kind == "BIGINT", text.try_cast("bigint"))
            .when(kind.startswith("DECIMAL"), F.when(exact.rlike(_INTEGER), exact.try_cast("bigint")))
            .when(kind.rlike("^(DOUBLE|FLOAT)") & whole, number.try_cast("bigint")))


def _number(body: Column, field: str) -> Column:
    kind, text = _field(body, field)
    return F.when((kind != "BOOLEAN") & text.rlike(_NUMBER), F.trim(text).try_cast("double"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per logged request: the four typed fields (null unless valid), ``valid`` and the ``body``."""
    # A field that is given twice is no fault; the last one counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.try_parse_json(F.col("body"))
    # The parser stops after the first value. Text after it shows inside a list and inside an object.
    alone = (F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"b":'), "body", F.lit("}"))).isNotNull())
    parsed = requests.select(
        "received_at", "body",
        F.coalesce(F.schema_of_variant(body).startswith("OBJECT") & alone, F.lit(False)).alias("_object"),
        _integer(body, "recency").alias("_recency"),
        _number(body, "frequency").alias("_frequency"),
        _number(body, "monetary").alias("_monetary"),
        _integer(body, "customer_id").alias("_customer_id"),
    )
    valid = F.col("_object")
    for f in REQUEST_FIELDS:
        valid = valid & F.col(f"_{f}").isNotNull()
    parsed = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return parsed.select(
        "received_at",
        *[F.when(F.col("valid"), F.col(f"_{f}")).alias(f) for f in REQUEST_FIELDS],
        "valid", "body",
    )


def reject_reason(parsed: DataFrame) -> Column:
    """Why a parsed request cannot be scored, or null when it can.

    Features at or below -1 are rejected because ln(1 + x) is undefined there.
    """
    low = (F.col("recency") <= -1) | (F.col("frequency") <= -1) | (F.col("monetary") <= -1)
    return (F.when(~F.col("valid"), F.lit("invalid request body"))
             .when(low, F.lit("feature at or below -1")))


def score_parsed(parsed: DataFrame, segment_model: PipelineModel,
                 spend_model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """Split parsed requests into (responses, rejects); responses carry segment and spend text.

    Each row is scored from its own features only; no table of customers is read.
    """
    # Checked once and written to the shared folder: both outputs read it, and
    # the optimizer cannot copy the JSON parsing into each filter.
    flagged = materialize(parsed.withColumn("reason", reject_reason(parsed)))
    rejects = flagged.where(F.col("reason").isNotNull())
    good = flagged.where(F.col("reason").isNull()).drop("reason", "body")
    scored = forest.predict_spend(spend_model, segmentation.segment_customers(segment_model, good))
    responses = scored.select("received_at", "customer_id", "segment",
                              format_spend("predicted_spend").alias("predicted_future_spend"))
    return responses, rejects


def score_requests(requests: DataFrame, segment_model: PipelineModel,
                   spend_model: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """Parse, check and score raw requests; returns (responses, rejects)."""
    return score_parsed(parse_requests(requests), segment_model, spend_model)
