"""Answering logged scoring requests in bulk.

The request log (``scoring_requests``) is parsed and checked; valid profiles are
scored with a segmentation and a spend model fitted on the folder's invoice
lines. Rejected rows, with their reason, are written beside the responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens import schemas
from basketlens.operators import requests as req
from basketlens.plans.modeling import fit_models, read_invoice_totals
from basketlens.session import fresh_dir
from basketlens.sources.files import read_table


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's log of scoring requests: arrival time and raw body."""
    return read_table(spark, folder, "scoring_requests", schemas.SCORING_REQUESTS)


def validate_requests_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request with its four typed fields and a validity flag."""
    return req.parse_requests(read_requests(spark, folder)).drop("body")


def score_requests_table(spark: SparkSession, folder: str) -> DataFrame:
    """Segment and formatted predicted spend for every valid logged request."""
    _, segment_model, spend_model = fit_models(read_invoice_totals(spark, folder))
    responses, rejects = req.score_requests(read_requests(spark, folder), segment_model, spend_model)
    out = fresh_dir(spark, "score-requests")
    rejects.write.parquet(f"{out}/rejects")
    responses.write.parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


# -- the same check in SQL (DuckDB dialect), over a view named scoring_requests --

def _int_sql(field: str) -> str:
    path = f"'$.{field}'"
    return f"""CASE json_type(j, {path})
      WHEN 'BIGINT' THEN TRY_CAST(json_extract(j, {path}) AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract(j, {path}) AS BIGINT)
      WHEN 'DOUBLE' THEN CASE WHEN CAST(json_extract(j, {path}) AS DOUBLE) = trunc(CAST(json_extract(j, {path}) AS DOUBLE))
                               AND abs(CAST(json_extract(j, {path}) AS DOUBLE)) < 9.2e18
                              THEN CAST(CAST(json_extract(j, {path}) AS DOUBLE) AS BIGINT) END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, {path}), '\\s*[+-]?[0-9]+\\s*')
                               THEN TRY_CAST(regexp_extract(json_extract_string(j, {path}), '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END
    END"""


def _num_sql(field: str) -> str:
    path = f"'$.{field}'"
    return f"""CASE
      WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, {path}) AS DOUBLE)
      WHEN json_type(j, {path}) = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, {path}), '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')
        THEN TRY_CAST(trim(json_extract_string(j, {path})) AS DOUBLE)
    END"""


VALIDATE_REQUESTS_SQL = f"""
WITH bodies AS (
  SELECT received_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM scoring_requests
),
typed AS (
  SELECT received_at,
         {_int_sql('recency')} AS recency,
         {_num_sql('frequency')} AS frequency,
         {_num_sql('monetary')} AS monetary,
         {_int_sql('customer_id')} AS customer_id
  FROM bodies
),
flagged AS (
  SELECT *, coalesce(recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
                     AND customer_id IS NOT NULL, false) AS valid
  FROM typed
)
SELECT received_at,
       CASE WHEN valid THEN recency END AS recency,
       CASE WHEN valid THEN frequency END AS frequency,
       CASE WHEN valid THEN monetary END AS monetary,
       CASE WHEN valid THEN customer_id END AS customer_id,
       valid
FROM flagged
"""
