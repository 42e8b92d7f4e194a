"""Goods delivered or received in a period but not billed.

A candidate line counts once when no invoice line points at it, not at all when
only submitted or cancelled invoice lines do, and once per draft invoice line
otherwise. It is then multiplied by the number of the item's default entries that
pass the cost-centre filter. Both many-sides are reduced to counts per key before
the join, so no fan-out join is materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import in_period, money
from ..sources.lines import document_lines


def default_entries(items: DataFrame, side: str | None = None,
                    cost_centers: Sequence[str] | None = None) -> DataFrame:
    """Per item: ``entries``, the number of its default entries, counting only those
    whose ``{side}_cost_center`` (``selling`` or ``buying``; both when ``side`` is
    None) is listed, when a list is given. A per-row array expression: no shuffle."""
    if cost_centers:
        listed = [F.lit(c) for c in cost_centers]

        def keep(d: Column) -> Column:
            sides = ["selling", "buying"] if side is None else [side]
            cond = F.lit(False)
            for s in sides:
                cond = cond | F.coalesce(d[f"{s}_cost_center"].isin(*listed), F.lit(False))
            return cond

        count = F.size(F.filter(F.coalesce("item_defaults", F.array()), keep))
    else:
        count = F.size(F.coalesce("item_defaults", F.array()))
    return items.select(F.col("name").alias("item_code"), count.cast("long").alias("entries"))


def _times(match_count: Column, draft_count: Column) -> Column:
    return F.when(match_count.isNull() | (match_count == 0), F.lit(1)).otherwise(
        F.coalesce(draft_count, F.lit(0))).cast("long")


def unbilled_delivery_lines(deliveries: DataFrame, invoices: DataFrame, items: DataFrame,
                            from_date, to_date, cost_centers: Sequence[str] | None = None,
                            header: Sequence[str] = ()) -> DataFrame:
    """Submitted delivery lines of the period with ``qty > 0`` not billed, with the
    number of times they count (``weight``) and their ``value``. ``header`` names columns
    of the delivery note to keep."""
    cand = document_lines(
        deliveries.filter((F.col("docstatus") == 1) & in_period("posting_date", from_date, to_date)), *header,
    ).filter(F.col("qty") > 0)
    inv_lines = document_lines(invoices, "docstatus").filter(F.col("dn_detail").isNotNull())
    matches = inv_lines.groupBy("dn_detail").agg(
        F.count(F.lit(1)).alias("_matches"),
        F.count_if(F.col("docstatus") == 0).alias("_drafts"),
    )
    entries = default_entries(items, "selling", cost_centers)
    out = (cand.join(matches, cand["line"] == matches["dn_detail"], "left")
           .join(entries, "item_code", "inner"))
    weight = (_times(F.col("_matches"), F.col("_drafts")) * F.col("entries")).cast("long")
    return out.select(
        F.col("line").alias("delivery_line"), F.col("parent").alias("delivery_note"), "item_code",
        "amount", weight.alias("weight"), *header,
    ).filter(F.col("weight") > 0).withColumn("value", money(F.col("amount") * F.col("weight")))


def unbilled_receipt_lines(receipts: DataFrame, invoices: DataFrame, items: DataFrame,
                           from_date, to_date, cost_centers: Sequence[str] | None = None,
                           header: Sequence[str] = ()) -> DataFrame:
    """Submitted receipt lines of the period with ``qty > 0`` not billed, matched on
    receipt and item code: one invoice line matches every line of that item on the
    receipt. ``header`` names columns of the receipt to keep."""
    cand = document_lines(
        receipts.filter((F.col("docstatus") == 1) & in_period("posting_date", from_date, to_date)), *header,
    ).filter(F.col("qty") > 0)
    inv_lines = document_lines(invoices, "docstatus").filter(
        F.col("purchase_receipt").isNotNull() & F.col("item_code").isNotNull())
    matches = inv_lines.groupBy(F.col("purchase_receipt").alias("_pr"), F.col("item_code").alias("_ic")).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.count_if(F.col("docstatus") == 0).alias("_drafts"),
    )
    entries = default_entries(items, "buying", cost_centers)
    on = (cand["parent"] == matches["_pr"]) & (cand["item_code"] == matches["_ic"])
    out = cand.join(matches, on, "left").join(entries, "item_code", "inner")
    weight = (_times(F.col("_matches"), F.col("_drafts")) * F.col("entries")).cast("long")
    return out.select(
        F.col("line").alias("receipt_line"), F.col("parent").alias("purchase_receipt"), "item_code",
        "amount", weight.alias("weight"), *header,
    ).filter(F.col("weight") > 0).withColumn("value", money(F.col("amount") * F.col("weight")))


def unbilled_totals(delivery_lines: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """One row: total value of unbilled deliveries and receipts, 0 when none.

    Both inputs are reduced with one global aggregation over their union."""
    figures = delivery_lines.select(F.lit("d").alias("_k"), "value").unionByName(
        receipt_lines.select(F.lit("r").alias("_k"), "value"))
    return figures.agg(
        money(F.coalesce(F.sum(F.when(F.col("_k") == "d", F.col("value"))), F.lit(0))).alias("unbilled_deliveries"),
        money(F.coalesce(F.sum(F.when(F.col("_k") == "r", F.col("value"))), F.lit(0))).alias("unbilled_receipts"),
    )
