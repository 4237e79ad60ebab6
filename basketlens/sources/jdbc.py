"""Relational databases through Spark's JDBC data source.

``read_rfm_in_database`` runs the RFM aggregation inside the database (it holds
the transactions) and reads the result in parallel ranges of ``customerid``.
``replace_table`` publishes a DataFrame under a table name so that readers
never see a half-written table: rows go to a new staging table first, and the
old table is swapped for it in one transaction at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# RFM in portable SQL: whole days between timestamps via the day field of the
# interval, distinct invoices, exact numeric spend rounded once.
RFM_IN_DATABASE_SQL = """
SELECT t.customerid AS customerid,
       EXTRACT(DAY FROM (a.anchor - MAX(t.invoicedate))) AS recency,
       COUNT(DISTINCT t.invoiceno) AS frequency,
       ROUND(SUM(CAST(t.quantity AS NUMERIC(20, 0)) * CAST(t.unitprice AS NUMERIC(18, 6))), 2) AS monetary
FROM {table} t
CROSS JOIN (SELECT MAX(invoicedate) AS anchor FROM {table}) a
WHERE t.customerid IS NOT NULL
GROUP BY t.customerid, a.anchor
"""


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict[str, str] | None = None) -> None:
    """Write rows to a database table; each partition commits on its own."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_rfm_in_database(spark: SparkSession, url: str, table: str = "transactions",
                         partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """RFM computed by the database over ``table``, read in ``partitions`` parallel parts."""
    query = f"({RFM_IN_DATABASE_SQL.format(table=table)}) rfm"
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if partitions > 1:
        bounds = (spark.read.jdbc(url, f"(SELECT MIN(customerid) AS lo, MAX(customerid) AS hi "
                                       f"FROM {table}) b", properties=props).collect()[0])
        df = spark.read.jdbc(url, query, column="customerid", lowerBound=int(bounds.lo or 0),
                             upperBound=int(bounds.hi or 0) + 1, numPartitions=partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, query, properties=props)
    return df.select(F.col("customerid").cast("bigint"), F.col("recency").cast("bigint"),
                     F.col("frequency").cast("bigint"), F.col("monetary").cast("double"))


def _execute(spark: SparkSession, url: str, statements: list[str],
             properties: dict[str, str] | None = None) -> None:
    """Run DDL statements in one transaction through a JDBC connection on the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def replace_table(df: DataFrame, url: str, table: str,
                  properties: dict[str, str] | None = None,
                  table_exists: bool = True) -> DataFrame:
    """Replace ``table``'s rows and schema with ``df``; readers see the old or the new table.

    Writing the same DataFrame twice leaves the same table. Returns the table read back.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    write_table(df, url, staging, mode="errorifexists", properties=properties)
    swap = ([f"DROP TABLE {table}"] if table_exists else []) + [f"RENAME TABLE {staging} TO {table}"]
    _execute(df.sparkSession, url, swap, properties)
    return df.sparkSession.read.jdbc(url, table, properties={"preferTimestampNTZ": "true",
                                                             **(properties or {})})
