"""The folder of tables the jobs keep between runs.

Under ``root`` lie four tables made of loads (see ``sources.loads``), each in folders per value::

    transactions/        clean lines by batch_name; the newest load of a batch wins. Beside them
                         invoice_totals, the same loads per (customer, invoice, time)
    quarantine/          dropped lines by batch_name, as they arrived, with the reason
    customer_insights/   scored customers by run_date; a bootstrap or weekly load replaces all,
                         a daily load adds or replaces its date
    insights_history/    every daily snapshot by run_date; only its own date replaces one

and versioned snapshots, of which the newest committed one is current::

    rfm_data/v<n>-.../, customer_totals/v<n>-.../
    models/segments/v<n>-.../, models/clv/v<n>-.../   fitted PipelineModels

Nothing is deleted or rewritten: loads and versions are new folders, visible
once a marker says they are complete. So a reader never sees a half-written
table, a plan never overwrites the path it reads from, and loading the same
batch twice equals loading it once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas
from basketlens.operators.rfm import invoice_totals, totals_of_customers
from basketlens.session import materialize
from basketlens.sources.loads import FileSystem, LoadLog

# Scored customers with the run date of the snapshot.
INSIGHT_SNAPSHOTS = T.StructType([*schemas.CUSTOMER_INSIGHTS.fields, T.StructField("run_date", T.DateType())])

# Dropped lines as they arrived, with the reason.
QUARANTINE = T.StructType([*schemas.INVOICE_LINES.fields, T.StructField("outcome", T.StringType())])

# Per batch, customer (null for anonymous lines), invoice and time: number and exact amount of the lines.
INVOICE_TOTALS = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("invoiceno", T.IntegerType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
    T.StructField("lines", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 6)),
    T.StructField("batch_name", T.StringType()),
])

COMMIT_MARKER = "_COMMITTED"
NOTE = "_NOTE-"


class ModelNotFoundError(RuntimeError):
    """No committed model of the requested kind exists in the warehouse."""


class Warehouse:
    """Tables of one deployment, rooted at a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.lines = LoadLog(spark, f"{self.root}/transactions", "batch_name", schemas.TRANSACTIONS)
        self.insights = LoadLog(spark, f"{self.root}/customer_insights", "run_date", INSIGHT_SNAPSHOTS)
        self.history = LoadLog(spark, f"{self.root}/insights_history", "run_date", INSIGHT_SNAPSHOTS)
        self.quarantine = LoadLog(spark, f"{self.root}/quarantine", "batch_name", QUARANTINE)

    # -- file system helpers (Hadoop FileSystem, so any shared store works) --

    def exists(self, path: str) -> bool:
        return self.fs.exists(path)

    def _children(self, path: str) -> list[str]:
        return self.fs.children(path)

    def _mark_committed(self, path: str) -> None:
        self.fs.touch(f"{path}/{COMMIT_MARKER}")

    # -- versioned snapshots --

    def new_version(self, name: str) -> str:
        """A new version folder, numbered one above every existing version of ``name``.

        Two writers picking the same number collide on the folder, and the second
        write fails instead of mixing with the first.
        """
        numbers = [int(child[1:11]) for child in self._children(f"{self.root}/{name}")
                   if child.startswith("v") and child[1:11].isdigit()]
        number = max(numbers, default=0) + 1
        return f"{self.root}/{name}/v{number:010d}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:6]}"

    def latest_version(self, name: str) -> str | None:
        for child in reversed(self._children(f"{self.root}/{name}")):
            candidate = f"{self.root}/{name}/{child}"
            if child.startswith("v") and self.exists(f"{candidate}/{COMMIT_MARKER}"):
                return candidate
        return None

    def publish(self, name: str, df: DataFrame, partition_by: str | None = None, note: str | None = None) -> str:
        """Write ``df`` as a new committed version of table ``name``, with a short ``note``; returns its folder."""
        path = self.new_version(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        if note is not None:
            self.fs.touch(f"{path}/{NOTE}{note}")
        self._mark_committed(path)
        return path

    def read_latest(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_version(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # -- transactions --

    @property
    def transactions_path(self) -> str:
        return self.lines.path

    def _write_batches(self, clean: DataFrame, batches: list[str] | None, reset: bool = False,
                       part: str | None = None, large: list[str] | None = None) -> None:
        # Lines and invoice totals become visible together, or not at all.
        self.lines.append(clean, batches, reset=reset, part=part, derived={"invoice_totals": invoice_totals}, large=large)

    def load_batches(self, clean: DataFrame, batches: list[str] | None = None, part: str | None = None,
                     large: list[str] | None = None) -> None:
        """Store clean lines; each batch they hold supersedes earlier loads of that batch.

        ``batches`` names the batches of this load when the caller knows them, so a
        batch left without any clean line still replaces its earlier load. With
        ``part`` the lines add to their batches and supersede only that part. Lines of the
        ``large`` batches are not shuffled.
        """
        self._write_batches(clean, batches, part=part, large=large)

    def replace_transactions(self, clean: DataFrame, batches: list[str] | None = None,
                             large: list[str] | None = None) -> None:
        """Make ``clean`` the whole transactions table; every earlier load is superseded."""
        self._write_batches(clean, batches, reset=True, large=large)

    def transactions(self) -> DataFrame:
        return self.lines.read()

    def invoice_totals(self) -> DataFrame:
        return self.lines.read("invoice_totals", INVOICE_TOTALS)

    def add_part(self, clean: DataFrame, batches: list[str], part: str, large: list[str] | None = None) -> DataFrame:
        """Store a part of some batches and return the totals of every customer.

        Lines of the ``large`` batches are not shuffled.

        Totals are kept per customer, and only those in the new lines are worked out anew. They
        note the load they stand at; after any other load, all customers are worked out again.
        """
        before = self.lines.position()
        touched = materialize(clean.select("customerid").distinct())
        self.load_batches(clean, batches, part=part, large=large)
        totals, known = self.invoice_totals(), self.latest_version("customer_totals")
        if known is not None and self.exists(f"{known}/{NOTE}{before}"):
            same = F.col("customerid").eqNullSafe(F.col("touched"))
            touched = touched.withColumnRenamed("customerid", "touched")
            now = (self.spark.read.parquet(known).join(touched, same, "left_anti")
                   .unionByName(totals_of_customers(totals.join(touched, same, "left_semi"))))
        else:
            now = totals_of_customers(totals)
        return self.spark.read.parquet(self.publish("customer_totals", now, note=self.lines.position()))

    # -- customer insights --

    def replace_insights(self, scored: DataFrame, run_date) -> DataFrame:
        """Make one run date's scored customers the whole insights table."""
        self.insights.append(scored.withColumn("run_date", F.lit(run_date).cast("date")),
                             [run_date.isoformat()], reset=True)
        return self.insights.read()

    def add_snapshot(self, scored: DataFrame, run_date) -> DataFrame:
        """Add (or replace) the snapshot of one run date, here and in the history; other dates stay."""
        dated = materialize(scored.withColumn("run_date", F.lit(run_date).cast("date")))
        for log in (self.history, self.insights):
            log.append(dated, [run_date.isoformat()])
        return self.insights.read()

    def insights_history(self) -> DataFrame:
        """Every daily snapshot, whatever replaced the insights since."""
        return self.history.read()

    # -- models --

    def model_version(self, kind: str) -> str:
        return self.new_version(f"models/{kind}")

    def commit_model(self, path: str) -> None:
        self._mark_committed(path)

    def latest_model(self, kind: str) -> str:
        path = self.latest_version(f"models/{kind}")
        if path is None:
            raise ModelNotFoundError(
                f"no committed '{kind}' model under {self.root}/models/{kind}; "
                "run the bootstrap or weekly job first")
        return path
