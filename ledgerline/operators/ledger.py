"""General ledger scans: live postings of a period and totals per account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import in_period, money

LEDGER_COLUMNS = (
    "name", "posting_date", "account", "party", "voucher_type", "voucher_no", "cost_center",
    "debit", "credit",
)


def live_ledger(gl: DataFrame, from_date=None, to_date=None,
                voucher_types: Sequence[str] | None = None) -> DataFrame:
    """Uncancelled postings between inclusive, optional dates, of the given voucher
    types (exact match) when a list is given. All columns are kept; the filters are
    plain predicates, so Parquet pushdown applies."""
    cond = (F.col("is_cancelled") == F.lit(False)) & in_period("posting_date", from_date, to_date)
    if voucher_types is not None:
        cond = cond & F.col("voucher_type").isin(list(voucher_types))
    return gl.filter(cond)


def in_cost_centers(df: DataFrame, cost_centers: Sequence[str] | None, column: str = "cost_center") -> DataFrame:
    """Rows whose centre is in the list; an empty or missing list means no filter."""
    if not cost_centers:
        return df
    return df.filter(F.col(column).isin(list(cost_centers)))


def account_totals(gl: DataFrame, from_date, to_date, cost_centers: Sequence[str] | None = None) -> DataFrame:
    """Debit and credit per account over uncancelled postings of a period.

    The aggregation is partial on the map side, so a hot account (a debtors account
    with an eighth of all rows) is combined before the shuffle."""
    live = in_cost_centers(live_ledger(gl, from_date, to_date), cost_centers)
    return live.groupBy("account").agg(
        money(F.coalesce(F.sum(F.coalesce("debit", F.lit(0))), F.lit(0))).alias("debit"),
        money(F.coalesce(F.sum(F.coalesce("credit", F.lit(0))), F.lit(0))).alias("credit"),
    )
