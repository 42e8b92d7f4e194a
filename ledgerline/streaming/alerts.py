"""Overdue alerts that fire only when a customer's overdue list changes.

An arrival changes its customer's list when it is overdue and not on it yet, and every customer's
first arrival gives a notice. The notices already given therefore hold all that later batches need
to know: which customers had one, and which invoices are on their lists. A batch reads them and
writes no more than what is new. Fingerprints, which repeat a customer's list in every notice, are
made when the notices are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import as_date
from ..operators.receivables import with_fingerprints
from .runs import read_if_written

NOTICE_SCHEMA = "customer string, notice_time timestamp, invoice string, overdue boolean, batch_id long"


def new_notices(arrivals: DataFrame, earlier: DataFrame | None, as_of) -> DataFrame:
    """Notices for a batch of invoices, taken by creation and name, after the ``earlier`` ones.

    ``overdue`` tells whether the notice's invoice is on its customer's list.
    """
    overdue = (F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0) & (F.col("due_date") < as_date(as_of))
    came = arrivals.filter(F.col("customer").isNotNull()).groupBy("customer", "name").agg(
        F.min("creation").cast("timestamp").alias("creation"), F.bool_or(F.coalesce(overdue, F.lit(False))).alias("overdue"))
    firsts = came.groupBy("customer").agg(F.min_by("name", F.struct("creation", "name")).alias("_first"))
    if earlier is not None:
        listed = earlier.where("overdue").select("customer", F.col("invoice").alias("name"))
        came = came.join(listed.withColumn("_listed", F.lit(True)), ["customer", "name"], "left")
        came = came.withColumn("overdue", F.col("overdue") & F.col("_listed").isNull()).drop("_listed")
        firsts = firsts.join(earlier.select("customer").distinct(), "customer", "left_anti")
    came = came.join(firsts, "customer", "left").where("overdue OR name = _first")
    return came.select("customer", F.col("creation").alias("notice_time"), F.col("name").alias("invoice"), "overdue")


def run_alerts(invoices: DataFrame, as_of, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start a query that writes each batch's notices to ``out_dir/batch_id=N``. Returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_if_written(batch.sparkSession, out_dir)
        if earlier is not None:
            earlier = earlier.where(F.col("batch_id") < batch_id)
        new_notices(batch, earlier, as_of).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = invoices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All notices given so far, with their fingerprints."""
    return with_fingerprints(spark.read.schema(NOTICE_SCHEMA).parquet(out_dir), ["batch_id", "notice_time", "invoice"])
