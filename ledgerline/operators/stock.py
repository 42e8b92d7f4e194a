"""Stock value: entry tags, opening stock, per-item balances and closing stock.

Two opening figures exist on purpose. The statement's opening stock counts every
opening voucher, cancelled ones included, plus earlier uncancelled entries; the
opening inside each item's closing balance counts uncancelled entries only and
leaves out items missing from the item master.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import as_date, money
from .unbilled import default_entries


def stock_tag(from_date, to_date, voucher_no: str = "voucher_no", posting_date: str = "posting_date") -> Column:
    """'opening' when the voucher number contains 'opening' in any case, whatever the
    date; else 'prior', 'period' or 'later' relative to the inclusive period."""
    d = F.col(posting_date)
    return (F.when(F.col(voucher_no).ilike("%opening%"), F.lit("opening"))
            .when(d < as_date(from_date), F.lit("prior"))
            .when(d <= as_date(to_date), F.lit("period"))
            .otherwise(F.lit("later")))


def tag_stock_entries(sle: DataFrame, from_date, to_date) -> DataFrame:
    """Every stock entry with its ``tag``; repeated rows are kept."""
    return sle.withColumn("tag", stock_tag(from_date, to_date))


def _value() -> Column:
    return F.coalesce(F.col("stock_value_difference"), F.lit(0))


def stock_opening_total(sle: DataFrame, items: DataFrame, from_date,
                        cost_centers: Sequence[str] | None = None) -> DataFrame:
    """Opening stock of the statement: all opening vouchers (cancelled included) and
    uncancelled entries before the period, each times its item's default entries
    (at least once without a filter, also for unknown items)."""
    is_opening = F.col("voucher_no").ilike("%opening%")
    before = (F.col("posting_date") < as_date(from_date)) & (F.col("is_cancelled") == F.lit(False))
    per_item = sle.filter(is_opening | before).groupBy("item_code").agg(F.sum(_value()).alias("_v"))
    entries = default_entries(items, None, cost_centers)
    if cost_centers:
        joined = per_item.join(entries, "item_code", "inner")
        mult = F.col("entries")
    else:
        joined = per_item.join(entries, "item_code", "left")
        mult = F.greatest(F.coalesce(F.col("entries"), F.lit(0)), F.lit(1))
    return joined.agg(money(F.coalesce(F.sum(F.col("_v") * mult), F.lit(0))).alias("opening_stock"))


def item_stock_movement(sle: DataFrame, from_date, to_date) -> DataFrame:
    """Per item over uncancelled entries: opening (tags opening and prior) and change
    in the period, in one pass with conditional sums."""
    tag = stock_tag(from_date, to_date)
    live = sle.filter(F.col("is_cancelled") == F.lit(False)).withColumn("_tag", tag)
    return live.groupBy("item_code").agg(
        F.sum(F.when(F.col("_tag").isin("opening", "prior"), _value()).otherwise(0)).alias("opening"),
        F.sum(F.when(F.col("_tag") == "period", _value()).otherwise(0)).alias("change"),
    )


def item_default_rows(items: DataFrame, cost_centers: Sequence[str] | None = None) -> DataFrame:
    """One row per item and default entry (``default_index`` from 1). Without a filter
    an item with no entries keeps one row with a null index; with a filter only entries
    whose buying or selling centre is listed remain."""
    exploded = items.select(
        F.col("name").alias("item_code"),
        F.posexplode_outer(F.coalesce("item_defaults", F.array())).alias("_pos", "_d"),
    )
    out = exploded.select(
        "item_code",
        F.when(F.col("_d").isNotNull(), F.col("_pos") + 1).cast("int").alias("default_index"),
        F.col("_d.buying_cost_center").alias("buying_cost_center"),
        F.col("_d.selling_cost_center").alias("selling_cost_center"),
    )
    if cost_centers:
        listed = list(cost_centers)
        out = out.filter(F.col("buying_cost_center").isin(listed) | F.col("selling_cost_center").isin(listed))
    return out


def item_stock_balances(sle: DataFrame, items: DataFrame, from_date, to_date,
                        cost_centers: Sequence[str] | None = None) -> DataFrame:
    """Per item of the item master and default entry: opening, change and closing
    value of stock; idle items have zeros, unknown items do not appear."""
    moves = item_stock_movement(sle, from_date, to_date)
    rows = item_default_rows(items, cost_centers)
    joined = rows.join(moves, "item_code", "left")
    opening = money(F.coalesce("opening", F.lit(0)))
    change = money(F.coalesce("change", F.lit(0)))
    return joined.select("item_code", "default_index", opening.alias("opening"), change.alias("change"),
                         money(opening + change).alias("closing"))


def stock_closing_total(balances: DataFrame) -> DataFrame:
    """One row: the sum of closing values, 0 when there are none."""
    return balances.agg(money(F.coalesce(F.sum("closing"), F.lit(0))).alias("closing_stock"))


def stock_aging(sle: DataFrame, as_of) -> DataFrame:
    """Quantity on hand per item and warehouse by the days since it came in.

    Goods leave oldest first, so what is on hand are the latest incoming quantities, the last of
    them perhaps in part. Entries with one name are copies and count once. Movements are summed per
    day first: the windows see at most one row per day of an item and warehouse.
    """
    place, qty = ["item_code", "warehouse"], F.col("actual_qty")
    moves = sle.filter((F.col("is_cancelled") == F.lit(False)) & (F.col("posting_date") <= as_date(as_of)))
    daily = moves.dropDuplicates(["name"]).groupBy(*place, "posting_date").agg(
        F.sum(qty).alias("net"), F.coalesce(F.sum(F.when(qty > 0, qty)), F.lit(0)).alias("came"))
    later = Window.partitionBy(*place).orderBy(F.col("posting_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("net").over(Window.partitionBy(*place)) - F.coalesce(F.sum("came").over(later), F.lit(0))
    aged = daily.withColumn("held", F.greatest(F.least("came", left), F.lit(0))).withColumn(
        "days", F.datediff(as_date(as_of), "posting_date"))
    days, held = F.col("days"), F.col("held")
    spans = {"days_0_30": days <= 30, "days_31_60": days.between(31, 60), "days_61_90": days.between(61, 90), "over_90": days > 90}
    return aged.groupBy(*place).agg(
        F.sum("net").cast("decimal(18,6)").alias("on_hand"),
        *[F.sum(F.when(span, held).otherwise(0)).cast("decimal(18,6)").alias(name) for name, span in spans.items()],
        F.min(F.when(held > 0, F.col("posting_date"))).alias("oldest"))
