"""When every invoice's overdue decision changed, from the saves of all invoices.

A save holds until the invoice's next one. It makes its customer owe overdue money from the day
after the due date on, and money beyond grace from the day after the deadline on, so all changes
are known as soon as a save is, also those that lie ahead. Per customer and grace of the checked
invoice, they add up to spans of green, orange and red. An invoice meets only the few spans that
differ, not the other invoices of its customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import flag, positive_or
from .numbering import running_sums

SAVE_COLUMNS = ("name", "saved_at", "customer", "docstatus", "outstanding_amount", "due_date", "custom_grace_days",
                "custom_disable_overdue_check", "is_return")


def save_lives(saves: DataFrame) -> DataFrame:
    """Each save with ``ends``, the moment of the invoice's next save (null for the last), and its grace ``_g``.
    Saves that came twice count once."""
    values = [c for c in SAVE_COLUMNS if c not in ("name", "saved_at")]
    once = saves.groupBy("name", "saved_at").agg(F.max(F.struct(*values)).alias("_v")).select("name", "saved_at", "_v.*")
    following = F.lead("saved_at").over(Window.partitionBy("name").orderBy("saved_at"))
    return once.withColumn("ends", following).withColumn("_g", positive_or("custom_grace_days"))


def _level(overdue: Column, beyond: Column) -> Column:
    return F.when(beyond > 0, "red").when(overdue > 0, "orange").otherwise("green")


def status_spans(lives: DataFrame) -> DataFrame:
    """Spans of equal status per customer and grace of the checked invoice: customer, _g, begins, stops, status."""
    graces = lives.filter(F.col("customer").isNotNull()).select("customer", "_g").distinct()
    owed = lives.filter(F.col("customer").isNotNull() & (F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0) & F.col("due_date").isNotNull())
    owed = owed.select("customer", "saved_at", "ends", "due_date", F.col("_g").alias("_own"))
    # As many copies of a save as its customer's invoices have different graces.
    owed = owed.join(graces, "customer")
    grace = F.when(F.col("_own") > 0, F.col("_own")).otherwise(F.col("_g"))
    midnight_after = lambda day: F.greatest("saved_at", F.date_add(day, 1).cast("timestamp_ntz"))
    steps = F.array(
        F.struct(midnight_after(F.col("due_date")).alias("at"), F.lit(1).alias("overdue"), F.lit(0).alias("beyond")),
        F.struct(midnight_after(F.date_add("due_date", grace)).alias("at"), F.lit(0).alias("overdue"), F.lit(1).alias("beyond")))
    rises = owed.select("customer", "_g", "ends", F.inline(steps)).where("ends IS NULL OR at < ends")
    falls = rises.where("ends IS NOT NULL").select("customer", "_g", F.col("ends").alias("at"), (-F.col("overdue")).alias("overdue"), (-F.col("beyond")).alias("beyond"))
    moments = rises.drop("ends").unionByName(falls).groupBy("customer", "_g", "at").agg(F.sum("overdue").alias("overdue"), F.sum("beyond").alias("beyond"))
    summed = running_sums(moments, ["customer", "_g"], [F.col("at")], {"all_overdue": "overdue", "all_beyond": "beyond"})
    now = _level(F.col("all_overdue"), F.col("all_beyond"))
    before = _level(F.col("all_overdue") - F.col("overdue"), F.col("all_beyond") - F.col("beyond"))
    changes = summed.where(now != before).select("customer", "_g", F.col("at").alias("begins"), now.alias("status"))
    start = graces.select("customer", "_g", F.lit(None).cast("timestamp_ntz").alias("begins"), F.lit("green").alias("status"))
    stops = F.lead("begins").over(Window.partitionBy("customer", "_g").orderBy(F.col("begins").asc_nulls_first()))
    return changes.unionByName(start).withColumn("stops", stops)


def decision_spans(saves: DataFrame) -> DataFrame:
    """Every invoice's status and block from ``decided_at`` on, with its customer; neighbours may be equal.

    An invoice without a customer has a null status and isn't blocked."""
    lives = save_lives(saves)
    spans = status_spans(lives)
    meets = (F.coalesce(F.col("begins") < F.col("ends"), F.lit(True)) & F.coalesce(F.col("stops") > F.col("saved_at"), F.lit(True)))
    docs = lives.select("name", "customer", "_g", "saved_at", "ends", (flag("custom_disable_overdue_check") | flag("is_return")).alias("_exempt"))
    met = docs.alias("d").join(spans.alias("s"), (F.col("d.customer") == F.col("s.customer")) & (F.col("d._g") == F.col("s._g")) & meets, "left")
    return met.select("name", F.col("d.customer").alias("customer"), F.greatest("begins", "saved_at").alias("decided_at"), "status",
                      (F.coalesce(F.col("status") == "red", F.lit(False)) & ~F.col("_exempt")).alias("blocked"))


def decision_changes(spans: DataFrame, until) -> DataFrame:
    """The decisions that differ from the invoice's one before, up to the end of the day ``until``."""
    past = Window.partitionBy("name").orderBy("decided_at")
    here, before = F.struct("status", "blocked"), F.lag(F.struct("status", "blocked")).over(past)
    changed = spans.where(F.col("decided_at") < F.date_add(F.lit(until).cast("date"), 1).cast("timestamp_ntz"))
    changed = changed.withColumn("_new", ~here.eqNullSafe(before)).where("_new")
    return changed.select("name", F.col("decided_at").cast("timestamp").alias("decided_at"), "status", "blocked")
