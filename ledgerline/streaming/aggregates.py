"""Running totals over ledger streams.

Each micro-batch sums its rows per group and source file and writes these sums to a folder of
its own (``batch_id=N``; a replayed batch replaces its folder, so a retry after a lost executor or
a restart counts nothing twice). Readers add them up. Late rows need no special care, no group has
to be held in memory, and when files of the table have vanished, for example because they were
compacted, their sums are left out.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE = ["_path", "_changed"]


def _zero2():
    return F.lit(0).cast("decimal(18,2)")

def _zero6():
    return F.lit(0).cast("decimal(18,6)")



def account_day_totals(gl: DataFrame, *more: str) -> DataFrame:
    """Daily debit, credit and posting count per account (and ``more``) over uncancelled postings."""
    live = gl.filter(F.col("is_cancelled") == F.lit(False))
    return live.groupBy("account", "posting_date", *more).agg(
        F.sum(F.coalesce("debit", _zero2())).cast("decimal(18,2)").alias("debit"),
        F.sum(F.coalesce("credit", _zero2())).cast("decimal(18,2)").alias("credit"),
        F.count(F.lit(1)).alias("postings"))


def item_stock_totals(sle: DataFrame, *more: str) -> DataFrame:
    """Total quantity, value and entry count per item (and ``more``) over uncancelled entries;
    repeated rows count each time."""
    live = sle.filter(F.col("is_cancelled") == F.lit(False))
    return live.groupBy("item_code", *more).agg(
        F.sum(F.coalesce("actual_qty", _zero6())).cast("decimal(18,6)").alias("qty"),
        F.sum(F.coalesce("stock_value_difference", _zero2())).cast("decimal(18,2)").alias("value"),
        F.count(F.lit(1)).alias("entries"))


def run_totals(stream: DataFrame, totals: Callable[..., DataFrame], out_dir: str, checkpoint: str, available_now: bool = True):
    """Start a query that writes each batch's ``totals`` per source file to ``out_dir/batch_id=N``.
    ``stream`` is read with its files' names. Returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals(batch, *FILE).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_totals(spark: SparkSession, out_dir: str, keys: list[str], files: DataFrame | None = None) -> DataFrame:
    """Current totals of every group; with ``files``, over the files that are still there."""
    parts = spark.read.option("basePath", out_dir).parquet(os.path.join(out_dir, "batch_id=*"))
    values = [c for c in parts.columns if c not in [*keys, *FILE, "batch_id"]]
    kinds = {c: parts.schema[c].dataType for c in values}
    if files is not None:
        parts = parts.join(files.select(F.col("path").alias("_path"), F.col("changed").alias("_changed")), FILE, "left_semi")
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in values])
