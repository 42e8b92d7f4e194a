"""Streams that keep a log of what came and work out again only what it touches.

Every call of a job writes its arrivals to the log under its own id. What came since the last
finished call is new, also if a call broke off in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.decisions import SAVE_COLUMNS, decision_changes, decision_spans
from ..session import materialize
from .documents import run_document_stream
from .runs import StreamRun, read_if_written


def _last_finished(run: StreamRun) -> str:
    finished = read_if_written(run.spark, os.path.join(run.folder, "finished"))
    return "" if finished is None else finished.agg(F.max("id")).first()[0]


def _finish(run: StreamRun) -> None:
    run.spark.createDataFrame([(run.id,)], "id string").write.mode("append").parquet(os.path.join(run.folder, "finished"))
    run.finish()


def _log(run: StreamRun, stream: DataFrame, name: str) -> DataFrame:
    """Append a stream's new rows to the log ``name`` and return all of it, with the ``run`` that brought each row."""
    path = os.path.join(run.folder, name)
    run_document_stream(stream, lambda batch: batch, os.path.join(path, f"run={run.id}"), os.path.join(run.folder, f"checkpoint-{name}")).awaitTermination()
    found = read_if_written(run.spark, path)
    return found.drop("batch_id") if found is not None else run.spark.createDataFrame([], stream.schema).withColumn("run", F.lit(""))


def live_decisions(run: StreamRun, saves: DataFrame, until) -> DataFrame:
    """History of every invoice's overdue decision up to the end of the day ``until``.

    ``saves`` is a stream of ``SAVE_COLUMNS``, one row per save of an invoice. An invoice is
    decided again when it is saved, when its customer's debts change, and when a due date or
    grace deadline passes. Only customers with new saves are worked out again. The decisions
    kept for each reach into the future, so that the passing of time needs no work at all.
    """
    log = _log(run, saves.select(*SAVE_COLUMNS), "saves")
    owner = F.coalesce(F.concat(F.lit("customer:"), "customer"), F.concat(F.lit("invoice:"), "name"))
    log = log.withColumn("owner", owner)
    fresh = log.where(F.col("run") > _last_finished(run)).select("name").distinct()
    kept, touched = (os.path.join(run.folder, part) for part in ("decisions", "touched"))
    if not fresh.isEmpty():
        # An invoice that has changed hands touches both customers.
        owners = materialize(log.join(fresh, "name", "left_semi").select("owner").distinct(), "owners")
        names = log.join(owners, "owner", "left_semi").select("name").distinct()
        spans = decision_spans(log.join(names, "name", "left_semi")).withColumn("owner", owner)
        spans.join(owners, "owner", "left_semi").write.parquet(os.path.join(kept, f"run={run.id}"))
        owners.write.parquet(os.path.join(touched, f"run={run.id}"))
    _finish(run)
    last = run.spark.read.parquet(touched).groupBy("owner").agg(F.max("run").alias("run"))
    return decision_changes(run.spark.read.parquet(kept).join(last, ["owner", "run"], "left_semi"), until)


def _without_invoice(postings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Postings for which none of ``invoices`` came in time."""
    invoice = invoices.select(F.col("name").alias("_name"), F.col("kind").alias("_kind"), F.col("creation").alias("_came"))
    same = (F.col("voucher_no") == F.col("_name")) & (F.col("voucher_type") == F.col("_kind"))
    return postings.join(invoice, same & (F.col("_came") <= F.col("deadline")), "left_anti")


def late_postings(run: StreamRun, postings: DataFrame, invoices: DataFrame, wait_days: int) -> DataFrame:
    """Ledger postings whose invoice had not come ``wait_days`` after them, from streams of both.

    ``invoices`` has name, kind (the voucher type of its postings) and creation. A posting waits
    until something later than its deadline has come. Creation times decide, not the order of
    arrival, so an invoice that arrives late but was created in time still settles its postings.
    New postings are compared with all invoices, those left open by earlier calls with new ones.
    """
    wanted = (F.col("is_cancelled") == F.lit(False)) & F.col("voucher_type").isin("Sales Invoice", "Purchase Invoice")
    ledger = postings.select("name", "voucher_type", "voucher_no", "account", "debit", "credit", "creation", wanted.alias("wanted"))
    ledger, papers = _log(run, ledger, "postings"), _log(run, invoices.select("name", "kind", "creation"), "invoices")
    last = _last_finished(run)
    deadline = F.col("creation") + F.make_dt_interval(F.lit(wait_days))
    new = ledger.where((F.col("run") > last) & F.col("wanted")).withColumn("deadline", deadline).drop("run", "wanted", "creation").dropDuplicates(["name"])
    still_open = _without_invoice(new, papers)
    path = os.path.join(run.folder, "open")
    if last:
        before = run.spark.read.parquet(os.path.join(path, f"run={last}"))
        still_open = _without_invoice(before, papers.where(F.col("run") > last)).unionByName(still_open).dropDuplicates(["name"])
    still_open.write.parquet(os.path.join(path, f"run={run.id}"))
    _finish(run)
    latest = ledger.select("creation").union(papers.select("creation")).agg(F.max("creation").alias("latest"))
    found = run.spark.read.parquet(os.path.join(path, f"run={run.id}")).join(F.broadcast(latest), F.col("deadline") <= F.col("latest"))
    return found.select("name", "voucher_type", "voucher_no", "account", "debit", "credit", F.col("deadline").cast("timestamp").alias("deadline"))
