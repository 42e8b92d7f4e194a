"""Statements of any period from stored monthly sums.

Ledger postings and stock entries are summed per month once, file by file as they come, so late
postings and rewritten files are taken in like any others. A period then needs the sums of its
full months and the rows of at most two months that it covers in part.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import money, zero_if_null
from ..sources.tables import SCHEMAS, Books
from ..streaming.aggregates import read_totals, run_totals
from ..streaming.runs import StreamRun
from ..streaming.sources import read_table_stream

MONTH = "posting_date"


def ledger_months(gl: DataFrame, *more: str) -> DataFrame:
    """Uncancelled debit and credit per month (dated its first day), account and cost centre."""
    live = gl.filter(F.col("is_cancelled") == F.lit(False))
    return live.groupBy(F.trunc("posting_date", "month").alias(MONTH), "account", "cost_center", *more).agg(
        money(F.sum(zero_if_null("debit"))).alias("debit"), money(F.sum(zero_if_null("credit"))).alias("credit"))


def stock_months(sle: DataFrame, *more: str) -> DataFrame:
    """Stock value per month (dated its first day) and item, opening vouchers and cancelled entries apart."""
    opening = F.when(F.col("voucher_no").ilike("%opening%"), "opening").alias("voucher_no")
    return sle.groupBy(F.trunc("posting_date", "month").alias(MONTH), "item_code", opening, "is_cancelled", *more).agg(
        money(F.sum(zero_if_null("stock_value_difference"))).alias("stock_value_difference"))


SUMS = {
    "gl_entry": (ledger_months, [MONTH, "account", "cost_center"]),
    "stock_ledger_entry": (stock_months, [MONTH, "item_code", "voucher_no", "is_cancelled"]),
}


def stored_months(t: Books, folder: str, files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Monthly sums of the ledger and the stock ledger. Only files that came since the last call are read."""
    found = {}
    for table, (sums, keys) in SUMS.items():
        run = StreamRun(t.spark, os.path.join(folder, table), t.root, table, keep_if_vanished=True)
        stream = read_table_stream(t.spark, t.root, table, files_per_trigger, with_files=True)
        run_totals(stream, sums, run.out, run.checkpoint).awaitTermination()
        found[table] = read_totals(t.spark, run.out, keys, run.finish())
    return found


def part_months(from_date: datetime.date, to_date: datetime.date) -> list[tuple[datetime.date, datetime.date]]:
    """First and last day of the months that the period begins or ends within."""
    def month(day: datetime.date) -> tuple[datetime.date, datetime.date]:
        first = day.replace(day=1)
        return first, (first + datetime.timedelta(days=31)).replace(day=1) - datetime.timedelta(days=1)

    begins = [month(from_date)] if from_date.day > 1 else []
    ends = [month(to_date)] if to_date != month(to_date)[1] else []
    return list(dict.fromkeys(begins + ends))


def with_months(t: Books, months: dict[str, DataFrame], from_date, to_date) -> Books:
    """The books for reports on one period: each full month is one row per group, dated its first day.

    Meant for figures that add up over days: balances, the profit and loss statement and stock
    values of exactly this period.
    """
    parts = part_months(*(datetime.date.fromisoformat(str(day)) for day in (from_date, to_date)))
    for table, sums in months.items():
        rows = t.table(table)
        in_part = F.lit(False)
        for first, last in parts:
            in_part = in_part | F.col(MONTH).between(F.lit(first), F.lit(last))
        full = sums.where(~in_part)
        if "is_cancelled" not in full.columns:
            full = full.withColumn("is_cancelled", F.lit(False))
        # Other columns play no part in these figures; a text keeps entries without a voucher apart from openings.
        full = full.select(*[(F.col(f.name) if f.name in full.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])
        t = t.with_table(table, full.fillna({"voucher_no": ""}).unionByName(rows.where(in_part)))
    return t
