"""Tables laid out for their joins: postings and the documents behind them in equal buckets.

Day books, audits and remarks join every posting to its voucher. Where both tables are bucketed
by the voucher's number, Spark joins bucket by bucket, without a shuffle, however often the
reports run. Postings are also partitioned by month, so a period reads its own months only.
The catalog keeps the bucketing; use one that outlasts the session, such as a Hive metastore.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import as_date, in_period
from .tables import Books

#: The column that each table is bucketed by.
VOUCHER = {"gl_entry": "voucher_no", "journal_entry": "name", "sales_invoice": "name", "purchase_invoice": "name",
           "delivery_note": "name", "purchase_receipt": "name"}
_MONTH = "posting_month"


def store_by_voucher(t: Books, database: str, folder: str, buckets: int, tables: tuple[str, ...] = tuple(VOUCHER)) -> None:
    """Write ``tables`` to the catalog database, with their files under ``folder``.

    Rows are added to tables that exist, so new postings can be stored as they come; such tables
    keep the number of buckets that they were made with, and another number is an error. Take as
    many buckets as keep one bucket of a report's period near 128-256 MB.
    """
    for name in tables:
        rows = t.table(name)
        # One task writes a bucket, so there is one file for each month and bucket.
        placed = rows.repartition(buckets, VOUCHER[name])
        months = []
        if name == "gl_entry":
            placed, months = placed.withColumn(_MONTH, F.trunc("posting_date", "month")), [_MONTH]
        writer = placed.write.bucketBy(buckets, VOUCHER[name]).sortBy(VOUCHER[name]).mode("append")
        writer = writer.partitionBy(*months) if months else writer
        writer.option("path", os.path.join(folder, name)).saveAsTable(f"{database}.{name}")


def postings_of(spark: SparkSession, database: str, from_date=None, to_date=None) -> DataFrame:
    """Stored postings of the months that the period touches; a missing bound is open."""
    first = None if from_date is None else F.trunc(as_date(from_date), "month")
    return spark.table(f"{database}.gl_entry").where(in_period(_MONTH, first, to_date))


def stored_books(spark: SparkSession, database: str, from_date=None, to_date=None, root: str | None = None) -> Books:
    """The books with the tables ``store_by_voucher`` wrote, for reports on one period, such as day
    books. Tables it didn't write come from ``root``."""
    t = Books(spark, root)
    for name in VOUCHER:
        if spark.catalog.tableExists(f"{database}.{name}"):
            rows = postings_of(spark, database, from_date, to_date) if name == "gl_entry" else spark.table(f"{database}.{name}")
            t = t.with_table(name, rows)
    return t
