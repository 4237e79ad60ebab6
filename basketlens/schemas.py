"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

# Invoice lines as they arrive: the history file and one file per trading day.
INVOICE_LINES = T.StructType([
    T.StructField("invoiceno", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("unitprice", T.DoubleType()),
    T.StructField("customerid", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("batch_name", T.StringType()),
])

# The line columns without the batch they came in, in file order.
LINE_FIELDS = INVOICE_LINES.fieldNames()[:-1]
LINE_FILE = T.StructType([f for f in INVOICE_LINES.fields if f.name != "batch_name"])

# The raw export: every cell is text.
EXPORT_LINES = T.StructType([T.StructField(name, T.StringType()) for name in LINE_FIELDS])

# Clean lines, as stored in the transactions table.
TRANSACTIONS = T.StructType([
    T.StructField("invoiceno", T.IntegerType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("unitprice", T.DoubleType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("batch_name", T.StringType()),
])

RFM = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("recency", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
])

CLV_TRAINING = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("target_monetary", T.DoubleType()),
])

CUSTOMER_INSIGHTS = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("predicted_spend", T.DoubleType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RUN_DATES = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("job", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
])

# The three model features, always taken by name in this order.
FEATURES = ("recency", "frequency", "monetary")
