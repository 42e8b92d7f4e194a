"""Periodic profit and loss statement, its summary figures and a monthly series.

Every branch (ledger, unbilled deliveries, unbilled receipts, opening and closing
stock) reduces to a handful of rows; they meet in a single global aggregation over
their union instead of a cross join of one-row results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import as_date, in_period, money
from ..operators.accounts import account_balances, account_classes
from ..operators.stock import item_stock_balances, stock_closing_total, stock_opening_total
from ..operators.unbilled import (
    default_entries, unbilled_delivery_lines, unbilled_receipt_lines,
)
from ..sources.tables import Books
from .periods import report_period

SUMMARY_COLUMNS = (
    "total_income", "total_expense", "profit", "unbilled_deliveries", "unbilled_receipts",
    "opening_stock", "closing_stock", "adjustment", "net",
)


def _figures(balances: DataFrame, deliveries: DataFrame, receipts: DataFrame,
             opening: DataFrame, closing: DataFrame) -> DataFrame:
    parts = [
        balances.select(F.when(F.col("class") == "income", F.lit("total_income"))
                        .otherwise(F.lit("total_expense")).alias("figure"), F.col("balance").alias("v")),
        deliveries.select(F.lit("unbilled_deliveries").alias("figure"), F.col("value").alias("v")),
        receipts.select(F.lit("unbilled_receipts").alias("figure"), F.col("value").alias("v")),
        opening.select(F.lit("opening_stock").alias("figure"), F.col("opening_stock").alias("v")),
        closing.select(F.lit("closing_stock").alias("figure"), F.col("closing_stock").alias("v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _summary_from_figures(figures: DataFrame, group: list[str] | None = None) -> DataFrame:
    def total(name: str) -> Column:
        return money(F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("v"))), F.lit(0))).alias(name)

    names = ["total_income", "total_expense", "unbilled_deliveries", "unbilled_receipts",
             "opening_stock", "closing_stock"]
    agg = figures.groupBy(*group).agg(*[total(n) for n in names]) if group else figures.agg(*[total(n) for n in names])
    return _derive(agg, group or [])


def _derive(agg: DataFrame, group: list[str]) -> DataFrame:
    profit = money(F.col("total_income") - F.col("total_expense"))
    adjustment = money(F.col("unbilled_deliveries") + F.col("closing_stock")
                       - F.col("unbilled_receipts") - F.col("opening_stock"))
    return agg.select(
        *group, "total_income", "total_expense", profit.alias("profit"), "unbilled_deliveries",
        "unbilled_receipts", "opening_stock", "closing_stock", adjustment.alias("adjustment"),
    ).withColumn("net", money(F.col("profit") + F.col("adjustment")))


def pnl_parts(t: Books, from_date, to_date, income_root: str, expense_root: str,
              cost_centers: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The lazily built branches of the statement."""
    balances = account_balances(t.gl_entry, t.ledger_account, from_date, to_date,
                                income_root, expense_root, cost_centers)
    deliveries = unbilled_delivery_lines(t.delivery_note, t.sales_invoice, t.item_master,
                                         from_date, to_date, cost_centers)
    receipts = unbilled_receipt_lines(t.purchase_receipt, t.purchase_invoice, t.item_master,
                                      from_date, to_date, cost_centers)
    opening = stock_opening_total(t.stock_ledger_entry, t.item_master, from_date, cost_centers)
    closing = stock_closing_total(item_stock_balances(t.stock_ledger_entry, t.item_master,
                                                      from_date, to_date, cost_centers))
    return {"balances": balances, "deliveries": deliveries, "receipts": receipts,
            "opening": opening, "closing": closing}


def pnl_summary(t: Books, from_date, to_date, income_root: str, expense_root: str,
                cost_centers: Sequence[str] | None = None) -> DataFrame:
    """One row: profit, unbilled goods, opening and closing stock, the stock
    adjustment (deliveries + closing - receipts - opening) and the net result."""
    p = pnl_parts(t, from_date, to_date, income_root, expense_root, cost_centers)
    return _summary_from_figures(_figures(p["balances"], p["deliveries"], p["receipts"],
                                          p["opening"], p["closing"]))


# Statement lines after the account blocks: (section, label, figure, condition).
# Sections 1 and 4 are the income and expense account blocks.
_LAYOUT = (
    (2, "total", "Total Income (Credit)", "total_income", "income"),
    (3, "spacer", "", None, "income"),
    (5, "total", "Total Expenses (Debit)", "total_expense", "expense"),
    (6, "total", "Profit Of The Year", "profit", "both"),
    (7, "spacer", "", None, "both"),
    (8, "total", "Sales Order Pending Amount", "unbilled_deliveries", "unbilled_deliveries"),
    (9, "total", "Purchase Order Pending Amount", "unbilled_receipts", "unbilled_receipts"),
    (10, "total", "Stock Ledger Opening Balance", "opening_stock", "opening_stock"),
    (11, "total", "Stock Ledger Closing Balance", "closing_stock", "closing_stock"),
    (12, "spacer", "", None, "opening_stock"),
    (13, "total", "Net Stock Adjustment", "adjustment", "adjustment"),
    (14, "total", "Net Profit And Loss", "net", "net"),
)


def _shown(cond: str) -> Column:
    if cond == "income":
        return F.col("total_income") != 0
    if cond == "expense":
        return F.col("total_expense") != 0
    if cond == "both":
        return (F.col("total_income") != 0) & (F.col("total_expense") != 0)
    return F.col(cond) != 0


def statement_rows(balances: DataFrame, deliveries: DataFrame, receipts: DataFrame, opening: DataFrame,
                   closing: DataFrame) -> DataFrame:
    """Lay out the statement: account rows clustered by parent, then totals and
    spacers in fixed order, each shown only when its condition holds.

    Every branch is read once. The figures table holds one row per classified
    account plus four one-row figures, so it is bounded by the chart of accounts;
    the totals, the account order and the final numbering are windows over it."""
    figures = balances.select(
        F.lit("account").alias("kind"), "account", "class", "parent_account", "parent_depth", "balance",
    ).unionByName(_one_figure(deliveries.agg(F.sum("value").alias("v")), "unbilled_deliveries")).unionByName(
        _one_figure(receipts.agg(F.sum("value").alias("v")), "unbilled_receipts")).unionByName(
        _one_figure(opening.select(F.col("opening_stock").alias("v")), "opening_stock")).unionByName(
        _one_figure(closing.select(F.col("closing_stock").alias("v")), "closing_stock"))
    everything = Window.partitionBy()

    def total(kind: str, cls: str | None = None) -> Column:
        cond = F.col("kind") == kind
        if cls:
            cond = cond & (F.col("class") == cls)
        return money(F.coalesce(F.sum(F.when(cond, F.col("balance"))).over(everything), F.lit(0)))

    t = figures.select(
        "*",
        total("account", "income").alias("total_income"), total("account", "expense").alias("total_expense"),
        total("unbilled_deliveries").alias("unbilled_deliveries"), total("unbilled_receipts").alias("unbilled_receipts"),
        total("opening_stock").alias("opening_stock"), total("closing_stock").alias("closing_stock"),
    )
    t = _derive(t.select("*"), [c for c in t.columns if c not in SUMMARY_COLUMNS])
    cluster = F.min(F.when(F.col("kind") == "account", F.col("account"))).over(
        Window.partitionBy("kind", "class", "parent_account"))
    t = t.withColumn("_cluster", cluster)
    pos = F.row_number().over(Window.partitionBy("kind", "class").orderBy("_cluster", "parent_depth", "account"))
    t = t.withColumn("_pos", pos)
    account_row = F.array(F.struct(
        F.when(F.col("class") == "income", F.lit(1)).otherwise(F.lit(4)).alias("section"),
        F.col("_pos").alias("pos"), F.lit("account").alias("row_kind"), F.col("account").alias("label"),
        F.col("balance").alias("balance"), F.lit(True).alias("shown")))
    layout = F.array(*[
        F.struct(F.lit(sec).alias("section"), F.lit(0).alias("pos"), F.lit(kind).alias("row_kind"),
                 F.lit(label).alias("label"),
                 (money(F.col(fig)) if fig else F.lit(None).cast("decimal(18,2)")).alias("balance"),
                 _shown(cond).alias("shown"))
        for sec, kind, label, fig, cond in _LAYOUT
    ])
    # The closing-stock figure is always exactly one row; it carries the layout rows.
    rows = t.select(F.inline(
        F.when(F.col("kind") == "account", account_row)
        .when(F.col("kind") == "closing_stock", layout)
        .otherwise(F.array().cast(_STATEMENT_ROWS))))
    rows = rows.filter("shown")
    w = Window.orderBy("section", "pos")
    return rows.select(F.row_number().over(w).cast("int").alias("line_no"), "row_kind", "label", "balance")


_STATEMENT_ROWS = ("array<struct<section:int,pos:int,row_kind:string,label:string,"
                   "balance:decimal(18,2),shown:boolean>>")


def _one_figure(df: DataFrame, kind: str) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("account"), F.lit(None).cast("string").alias("class"),
        F.lit(None).cast("string").alias("parent_account"), F.lit(None).cast("int").alias("parent_depth"),
        money(F.coalesce(F.col("v"), F.lit(0))).alias("balance"))


def periodic_pnl(t: Books, from_date, to_date, income_root: str, expense_root: str,
                 cost_centers: Sequence[str] | None = None, as_of=None) -> DataFrame:
    """The profit and loss statement of a period: income and expense accounts, totals,
    and the adjustment for unbilled goods and stock. An empty cost-centre list means
    no filter. Missing bounds default to ``as_of`` alone."""
    from_date, to_date = report_period("periodic_pnl", from_date, to_date, as_of)
    p = pnl_parts(t, from_date, to_date, income_root, expense_root, cost_centers)
    return statement_rows(p["balances"], p["deliveries"], p["receipts"], p["opening"], p["closing"])


def monthly_pnl_series(t: Books, income_root: str, expense_root: str,
                       first_month=None, last_month=None) -> DataFrame:
    """``pnl_summary`` for every calendar month from ``first_month`` to ``last_month``
    (first days of months; by default the span of the ledger's posting dates), in one
    pass instead of one statement per month.

    Ledger and unbilled figures are summed by the month of their date before they are
    put together. Opening and closing stock are a constant (opening vouchers) plus a
    running sum of monthly movements over the month spine, which is one row per month.
    Without given months, one small job reads the span, so that the scans can skip all
    other dates; an empty ledger gives no months."""
    gl = t.gl_entry
    if first_month is None or last_month is None:
        low, high = gl.agg(F.min("posting_date"), F.max("posting_date")).first()
        no_date = F.lit(None).cast("date")
        first_month = first_month or low or no_date
        last_month = last_month or high or no_date
    start, end = F.trunc(as_date(first_month), "month"), F.last_day(as_date(last_month))
    spine = t.spark.range(1).select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))

    month = F.trunc("posting_date", "month")
    classes = account_classes(t.ledger_account, income_root, expense_root)
    live = gl.filter((F.col("is_cancelled") == F.lit(False)) & in_period("posting_date", start, end))
    per_acc = live.groupBy(month.alias("month"), "account").agg(
        F.sum(F.coalesce("debit", F.lit(0))).alias("d"), F.sum(F.coalesce("credit", F.lit(0))).alias("c"))
    is_income = F.col("class") == "income"
    ledger_fig = per_acc.join(classes, "account").groupBy(
        "month", F.when(is_income, F.lit("total_income")).otherwise(F.lit("total_expense")).alias("figure")).agg(
        F.sum(F.when(is_income, F.col("c") - F.col("d")).otherwise(F.col("d") - F.col("c"))).alias("v"))

    def per_month(lines: DataFrame, figure: str) -> DataFrame:
        return lines.groupBy(month.alias("month")).agg(F.sum("value").alias("v")).select(
            "month", F.lit(figure).alias("figure"), "v")

    del_fig = per_month(unbilled_delivery_lines(t.delivery_note, t.sales_invoice, t.item_master, start, end,
                                                header=["posting_date"]), "unbilled_deliveries")
    rec_fig = per_month(unbilled_receipt_lines(t.purchase_receipt, t.purchase_invoice, t.item_master, start, end,
                                               header=["posting_date"]), "unbilled_receipts")

    # Stock. Opening for month M: every opening voucher (cancelled too) plus uncancelled
    # non-opening entries dated before M, times max(entries, 1).
    # Closing for month M: over items in the master, uncancelled opening vouchers plus
    # uncancelled non-opening entries dated up to the end of M, times max(entries, 1).
    entries = default_entries(t.item_master)
    is_open = F.col("voucher_no").ilike("%opening%")
    sle = t.stock_ledger_entry.filter(is_open | (F.col("posting_date") <= end))
    live_sle = F.col("is_cancelled") == F.lit(False)
    val = F.coalesce("stock_value_difference", F.lit(0))
    per_item = sle.groupBy("item_code", F.when(is_open, F.lit(None)).otherwise(month).alias("month")).agg(
        F.sum(F.when(is_open | live_sle, val).otherwise(0)).alias("open_v"),
        F.sum(F.when(live_sle, val).otherwise(0)).alias("close_v"))
    per_item = per_item.join(entries, "item_code", "left").select(
        "month", (F.col("open_v") * F.greatest(F.coalesce("entries", F.lit(0)), F.lit(1))).alias("open_v"),
        F.when(F.col("entries").isNotNull(),
               F.col("close_v") * F.greatest(F.col("entries"), F.lit(1))).otherwise(0).alias("close_v"))
    stock = per_item.groupBy("month").agg(F.sum("open_v").alias("open_v"), F.sum("close_v").alias("close_v"))
    # One small table (a row per month with movements, one for opening vouchers, one per
    # spine month) and one ordered window: opening vouchers sort first, and a spine
    # month's row sorts after that month's movements. Bounded by the calendar.
    moves = stock.select(F.coalesce("month", F.lit("0001-01-01").cast("date")).alias("_key"),
                         F.col("month").isNull().alias("_const"), "open_v", "close_v", F.lit(False).alias("_spine"))
    marks = spine.select(F.col("month").alias("_key"), F.lit(False).alias("_const"),
                         F.lit(0).cast(moves.schema["open_v"].dataType).alias("open_v"),
                         F.lit(0).cast(moves.schema["close_v"].dataType).alias("close_v"), F.lit(True).alias("_spine"))
    points = moves.unionByName(marks)
    upto = Window.orderBy("_key", "_spine").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_month = Window.partitionBy("_key")
    z = F.lit(0)
    opening = (F.coalesce(F.sum("open_v").over(upto), z)
               - F.coalesce(F.sum(F.when(~F.col("_const"), F.col("open_v"))).over(same_month), z))
    closing = F.coalesce(F.sum("close_v").over(upto), z)
    stock_fig = points.select("_key", "_spine", money(opening).alias("opening_stock"),
                              money(closing).alias("closing_stock")).filter("_spine")
    stock_fig = stock_fig.select(F.col("_key").alias("month"), F.inline(F.array(
        F.struct(F.lit("opening_stock").alias("figure"), F.col("opening_stock").alias("v")),
        F.struct(F.lit("closing_stock").alias("figure"), F.col("closing_stock").alias("v")))))

    # Every month of the spine has its stock figures, so none is missing.
    figures = ledger_fig.unionByName(del_fig).unionByName(rec_fig).unionByName(stock_fig)
    return _summary_from_figures(figures, ["month"])
