"""Payment terms from item groups.

The first line of an invoice is read from its nested lines with an array
expression (the line with the smallest ``idx``, ties by line name), so it needs no
shuffle. Item groups are a dimension; Spark broadcasts them when they are measured
small and shuffles them otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import flag


def first_line(items: str = "items") -> Column:
    """Struct (idx, name, item_code) of the first line, null for no lines."""
    return F.array_min(F.transform(F.col(items), lambda x: F.struct(
        x["idx"].alias("idx"), x["name"].alias("name"), x["item_code"].alias("item_code"))))


def first_item(invoices: DataFrame) -> DataFrame:
    """The first line of every invoice that has one, item code kept as stored."""
    fl = invoices.select(F.col("name").alias("invoice"), first_line().alias("_f"))
    return fl.filter(F.col("_f").isNotNull()).select(
        "invoice", F.col("_f.name").alias("line"), F.col("_f.idx").alias("idx"),
        F.col("_f.item_code").alias("item_code"))


def item_terms(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Each item with its direct group's terms template and grace days (null when the
    item has no group or the group is unknown)."""
    g = groups.select(F.col("name").alias("_grp"), F.col("custom_payment_terms_template").alias("payment_terms_template"),
                      F.col("custom_grace_days").alias("grace_days"))
    # No broadcast hint: Spark broadcasts the item groups when they are measured under
    # the broadcast threshold and otherwise keeps a sort-merge join.
    out = items.join(g, items["item_group"] == g["_grp"], "left")
    return out.select(F.col("item_code"), "item_group", "payment_terms_template", "grace_days")


def _with_first_group(invoices: DataFrame, items: DataFrame, groups: DataFrame) -> DataFrame:
    it = items.select(F.col("name").alias("_item"), F.col("item_group").alias("_item_group"))
    g = groups.select(F.col("name").alias("_grp"), F.col("custom_payment_terms_template").alias("_g_tpl"),
                      F.col("custom_grace_days").alias("_g_grace"))
    inv = invoices.withColumn("_first", first_line()).withColumn("_fcode", F.col("_first.item_code"))
    out = inv.join(it, inv["_fcode"] == it["_item"], "left")
    out = out.join(g, out["_item_group"] == g["_grp"], "left")
    return out


def assign_payment_terms(invoices: DataFrame, items: DataFrame, groups: DataFrame,
                         clear_if_empty: bool = False) -> DataFrame:
    """Drafts take terms and grace from their first line's item group.

    Nothing changes unless the invoice is a draft whose first line names an item
    with a group. Then grace always becomes the group's (null too); the template
    becomes the group's only when it has one and the invoice is neither manual nor
    a return. With ``clear_if_empty`` a draft without lines loses both. Returns the
    whole invoice table with the new values and a ``changed`` flag; applying it
    twice gives the same result."""
    out = _with_first_group(invoices, items, groups)
    applies = (F.col("docstatus") == 0) & F.col("_item").isNotNull() & F.col("_item_group").isNotNull()
    take_tpl = applies & F.col("_g_tpl").isNotNull() & ~flag("custom_manual_payment_terms") & ~flag("is_return")
    tpl = F.when(take_tpl, F.col("_g_tpl")).otherwise(F.col("payment_terms_template"))
    grace = F.when(applies, F.col("_g_grace")).otherwise(F.col("custom_grace_days"))
    if clear_if_empty:
        empty = (F.col("docstatus") == 0) & F.col("_first").isNull()
        tpl = F.when(empty, F.lit(None).cast("string")).otherwise(tpl)
        grace = F.when(empty, F.lit(None).cast("int")).otherwise(grace)
    out = out.withColumn("_new_tpl", tpl).withColumn("_new_grace", grace.cast("int"))
    changed = ~(F.col("_new_tpl").eqNullSafe(F.col("payment_terms_template"))
                & F.col("_new_grace").eqNullSafe(F.col("custom_grace_days")))
    out = out.withColumn("changed", changed)
    out = out.withColumn("payment_terms_template", F.col("_new_tpl")).withColumn(
        "custom_grace_days", F.col("_new_grace"))
    return out.drop("_first", "_fcode", "_item", "_item_group", "_grp", "_g_tpl", "_g_grace", "_new_tpl", "_new_grace")


def fill_missing_payment_terms(invoices: DataFrame, items: DataFrame, groups: DataFrame) -> DataFrame:
    """Older rule: an invoice without a template (null or '') takes its first item
    group's template when that has one; grace days stay; any docstatus."""
    out = _with_first_group(invoices, items, groups)
    missing = F.col("payment_terms_template").isNull() | (F.col("payment_terms_template") == "")
    take = missing & F.col("_item").isNotNull() & F.col("_item_group").isNotNull() & F.col("_g_tpl").isNotNull()
    out = out.withColumn("payment_terms_template",
                         F.when(take, F.col("_g_tpl")).otherwise(F.col("payment_terms_template")))
    return out.drop("_first", "_fcode", "_item", "_item_group", "_grp", "_g_tpl", "_g_grace")
