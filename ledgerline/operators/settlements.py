"""Which payment settled which charge: customers' money matched oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import money, zero_if_null
from ..session import materialize
from .numbering import running_sums


def receivable_settlements(gl: DataFrame) -> DataFrame:
    """One row per charge and settlement of a customer that share money, and one for what stays
    open of either, with the other side null.

    Charges and settlements each stand in a line by date, creation and name, and cover stretches
    of the customer's running totals. Where the ends of both lines' stretches are put in one
    order, each end closes the money that its entry shares with the entry of the other line whose
    stretch is under way; that is the one after those that ended before. So entries meet by
    customer and place in line, not all charges with all settlements, and running sums split a
    customer with a large share of the entries.
    """
    owed = zero_if_null("debit") - zero_if_null("credit")
    entries = gl.filter((F.col("is_cancelled") == F.lit(False)) & (F.col("party_type") == "Customer") & (F.col("party") != "")
                        & (owed != 0)).select(
        "company", F.col("party").alias("customer"), (owed > 0).alias("is_charge"), "posting_date", "creation", "name",
        money(F.abs(owed)).alias("worth"))
    in_line = running_sums(entries, ["company", "customer", "is_charge"], [F.col("posting_date"), F.col("creation"), F.col("name")],
                           {"upto": "worth"}, "place")
    in_line = materialize(in_line.drop("creation"), "settlement-lines")
    ends = running_sums(in_line, ["company", "customer"], [F.col("upto"), F.col("is_charge")], {"total": "worth"}, "ended")
    # Of ``total``, this entry's line makes up ``upto``; the rest ended before in the other line.
    shared = F.least(F.col("worth"), F.col("upto") - (F.col("total") - F.col("upto")))
    ends = ends.withColumn("amount", money(shared)).filter(F.col("amount") > 0).withColumn(
        "place", F.col("ended") - F.col("place") + 1)
    a, b = ends.alias("a"), in_line.alias("b")
    same = (F.col("a.company").eqNullSafe(F.col("b.company")) & (F.col("a.customer") == F.col("b.customer"))
            & (F.col("a.is_charge") == ~F.col("b.is_charge")) & (F.col("a.place") == F.col("b.place")))
    both = a.join(b, same, "left")

    def side(column: str, charge: bool):
        return F.when(F.col("a.is_charge") == F.lit(charge), F.col(f"a.{column}")).otherwise(F.col(f"b.{column}"))

    return both.select(
        "a.company", "a.customer", side("name", True).alias("charge"), side("posting_date", True).alias("charge_date"),
        side("name", False).alias("settlement"), side("posting_date", False).alias("settlement_date"), "a.amount").withColumn(
        "days", F.datediff("settlement_date", "charge_date"))
