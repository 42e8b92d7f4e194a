"""Purchase lines, the broker register and summary, fiscal-year bounds and the constraint audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import fiscal_year_end, fiscal_year_start, in_period, zero_if_null
from ..plans.periods import report_period
from ..sources.lines import document_lines
from .numbering import number_rows, running_sums


def filter_purchases(invoices: DataFrame, from_date=None, to_date=None, supplier: str | None = None,
                     item_code: str | None = None, partner: str | None = None) -> DataFrame:
    """Lines of submitted purchase invoices with their header, filtered by optional
    inclusive dates, supplier, item and broker (exact equality, all ANDed).

    Header filters apply before the lines are flattened, so they reach the scan."""
    hdr = invoices.filter((F.col("docstatus") == 1) & in_period("posting_date", from_date, to_date))
    if supplier is not None:
        hdr = hdr.filter(F.col("supplier") == F.lit(supplier))
    if partner is not None:
        hdr = hdr.filter(F.col("custom_purchase_partner") == F.lit(partner))
    lines = document_lines(hdr, "posting_date", "supplier", "custom_purchase_partner")
    if item_code is not None:
        lines = lines.filter(F.col("item_code") == F.lit(item_code))
    return lines


def purchase_lines(invoices: DataFrame, **filters) -> DataFrame:
    """``filter_purchases`` in the shape invoice, line, idx, posting date, supplier,
    broker, item, qty and amount."""
    return filter_purchases(invoices, **filters).select(
        F.col("parent").alias("invoice"), "line", "idx", "posting_date", "supplier",
        "custom_purchase_partner", "item_code", "qty", "amount")


def broker_register(invoices: DataFrame, from_date=None, to_date=None, partner: str | None = None,
                    supplier: str | None = None, item_code: str | None = None, as_of=None,
                    fiscal_years: DataFrame | None = None) -> DataFrame:
    """Register of submitted purchase invoice lines with broker, supplier and item,
    newest first (date and invoice descending, line ``idx`` ascending), numbered
    ``line_no``. Invoices without a broker are kept; no totals. Missing bounds
    default to the fiscal year holding ``as_of``, which is looked up in ``fiscal_years``
    where given, or stay open."""
    if fiscal_years is not None and as_of is not None:
        held = F.lit(as_of).cast("date").between(F.col("year_start_date"), F.col("year_end_date"))
        year = fiscal_years.where(held).orderBy(F.col("year_start_date").desc(), "name").first()
        if year is not None:
            from_date, to_date = from_date or year.year_start_date, to_date or year.year_end_date
    from_date, to_date = report_period("purchase_broker_register", from_date, to_date, as_of)
    lines = filter_purchases(invoices, from_date, to_date, supplier, item_code, partner)
    order = [F.col("posting_date").desc(), F.col("parent").desc(), F.col("idx").asc_nulls_first(),
             F.col("line").asc_nulls_first()]
    numbered = number_rows(lines, order, "line_no")
    return numbered.select(
        F.col("line_no").cast("int").alias("line_no"), "posting_date", "custom_purchase_partner", "supplier",
        F.col("parent").alias("purchase_invoice"), "item_code", "item_name", "qty", "rate", "amount")


def register_by_year(invoices: DataFrame, fiscal_years: DataFrame) -> DataFrame:
    """The register of every fiscal year, each numbered from 1.

    Years may overlap, and an invoice stands in every year that holds its date. Lines dated in
    none make one more register with a null ``fiscal_year``.
    """
    years = fiscal_years.select(F.col("name").alias("fiscal_year"), "year_start_date", "year_end_date")
    lines = filter_purchases(invoices)
    # One row per fiscal year.
    dated = lines.join(F.broadcast(years), F.col("posting_date").between(F.col("year_start_date"), F.col("year_end_date")), "left")
    order = [F.col("posting_date").desc(), F.col("parent").desc(), F.col("idx").asc_nulls_first(), F.col("line").asc_nulls_first()]
    numbered = running_sums(dated.drop("year_start_date", "year_end_date"), ["fiscal_year"], order, {})
    return numbered.select(
        "fiscal_year", F.col("line_no").cast("int").alias("line_no"), "posting_date", "custom_purchase_partner", "supplier",
        F.col("parent").alias("purchase_invoice"), "item_code", "item_name", "qty", "rate", "amount")


def fiscal_year_bounds(invoices: DataFrame, start_month: int = 4) -> DataFrame:
    """Each purchase invoice with the bounds of the April-to-March fiscal year that
    holds its date; the register uses them when the caller gives no dates."""
    return invoices.select("name", "posting_date",
                           fiscal_year_start("posting_date", start_month).alias("year_start"),
                           fiscal_year_end("posting_date", start_month).alias("year_end"))


def constraint_violations(known_brokers: Sequence[str], purchase_invoices: DataFrame,
                          purchase_receipts: DataFrame, item_groups: DataFrame,
                          sales_invoices: DataFrame, purchase_orders: DataFrame | None = None) -> DataFrame:
    """Audit of declared constraints, one row per violation: broker names listed
    twice in the broker master, broker links that name no broker, negative grace days.

    ``known_brokers`` is the broker master's list of names. It is part of the filter on the
    documents, so they are neither joined nor shuffled."""
    spark = purchase_invoices.sparkSession
    brokers = spark.createDataFrame([(b,) for b in known_brokers], "broker string")
    dup = brokers.groupBy("broker").count().filter(F.col("count") > 1).select(
        F.lit("duplicate_broker").alias("kind"), F.lit("broker").alias("table_name"),
        F.col("broker").alias("name"), F.col("count").cast("string").alias("value"))
    broker = F.col("custom_purchase_partner")

    def unknown(df: DataFrame, table: str) -> DataFrame:
        return df.filter(broker.isNotNull() & ~broker.isin(*known_brokers)).select(
            F.lit("unknown_broker").alias("kind"), F.lit(table).alias("table_name"), "name", broker.alias("value"))

    def negative(df: DataFrame, table: str) -> DataFrame:
        return df.filter(F.col("custom_grace_days") < 0).select(
            F.lit("negative_grace").alias("kind"), F.lit(table).alias("table_name"), "name",
            F.col("custom_grace_days").cast("string").alias("value"))

    found = (dup.unionByName(unknown(purchase_invoices, "purchase_invoice"))
             .unionByName(unknown(purchase_receipts, "purchase_receipt"))
             .unionByName(negative(item_groups, "item_group"))
             .unionByName(negative(sales_invoices, "sales_invoice")))
    return found if purchase_orders is None else found.unionByName(unknown(purchase_orders, "purchase_order"))


def broker_documents(orders: DataFrame, receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Submitted purchase orders, receipts and invoices with broker, date and worth: an order's
    net total, else the sum of the lines' amounts."""
    zero = F.lit(0).cast("decimal(28,2)")
    lines = F.aggregate(F.coalesce("items", F.array()), zero,
                        lambda sum_, line: (sum_ + zero_if_null(line["amount"])).cast("decimal(28,2)"))

    def documents(table: DataFrame, kind: str, date: str, worth: Column) -> DataFrame:
        return table.filter(F.col("docstatus") == 1).select(
            F.lit(kind).alias("kind"), "name", F.col("custom_purchase_partner").alias("partner"),
            F.col(date).alias("date"), worth.cast("decimal(28,2)").alias("worth"))

    return (documents(orders, "order", "transaction_date", zero_if_null("net_total"))
            .unionByName(documents(receipts, "receipt", "posting_date", lines))
            .unionByName(documents(invoices, "invoice", "posting_date", lines)))


def unlisted_broker_documents(documents: DataFrame, partners: DataFrame) -> DataFrame:
    """The documents whose broker code is not a name in the broker master."""
    listed = partners.select(F.col("name").alias("partner"))
    return documents.filter(F.col("partner").isNotNull()).join(listed, "partner", "left_anti").select(
        "kind", "name", "partner", "date", "worth")


def broker_year_summary(documents: DataFrame, partners: DataFrame, years: DataFrame) -> DataFrame:
    """Number and worth of ``broker_documents`` per broker and fiscal year.

    Fiscal years come from a table and may have any length. A document in several of them
    counts in each; one in none has a null year. ``known`` tells whether the master lists the
    broker. Documents are summed per broker and day before they meet the years' days.
    """
    kinds = {"order": ("orders", "ordered"), "receipt": ("receipts", "received"), "invoice": ("invoices", "invoiced")}
    sums = []
    for kind, (count, worth) in kinds.items():
        sums += [F.count_if(F.col("kind") == kind).alias(count),
                 F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("worth"))), F.lit(0)).alias(worth)]
    daily = documents.groupBy("partner", "date").agg(*sums)
    days = years.filter(F.col("year_start_date") <= F.col("year_end_date")).select(
        F.col("name").alias("fiscal_year"), F.explode(F.sequence("year_start_date", "year_end_date")).alias("date")).distinct()
    yearly = daily.join(days, "date", "left").groupBy("partner", "fiscal_year").agg(
        *[F.sum(name).cast(dtype).alias(name) for pair in kinds.values() for name, dtype in zip(pair, ("long", "decimal(18,2)"))])
    listed = partners.select(F.col("name").alias("partner"), F.lit(True).alias("_listed")).distinct()
    known = F.when(F.col("partner").isNotNull(), F.col("_listed").isNotNull())
    return yearly.join(listed, "partner", "left").select(
        "partner", "fiscal_year", known.alias("known"), *[c for pair in kinds.values() for c in pair])
