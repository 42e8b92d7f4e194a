"""Overdue invoices and the document gates built on them.

A gate judges every document (invoice, delivery note or order) against its
customer's overdue invoices. Joining each document to all invoices of its customer
would be quadratic for a customer holding a large share of the invoices. Instead:

* invoices whose own grace decides are counted per customer once;
* invoices whose grace comes from the checked document are counted per customer and
  days overdue, and a document with fallback grace ``g`` counts those more than ``g``
  days overdue. That count is a running sum per customer over a table of distinct
  day counts and distinct fallback graces, both bounded by the calendar and the set
  of grace values, not by the number of invoices.

The per-(customer, grace) answers then join back to the documents; adaptive
execution splits a hot customer's partition on that join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import as_date, flag, money, positive_or, zero_if_null
from ..session import materialize
from .numbering import running_sums, running_totals

#: Overdue notices of a customer whose lists are made in one task.
NOTICES_PER_PIECE = 250


def overdue_invoices(invoices: DataFrame, as_of) -> DataFrame:
    """Submitted invoices with money outstanding and a due date strictly before
    ``as_of`` (a null due date is never overdue)."""
    return invoices.filter((F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0)
                           & (F.col("due_date") < as_date(as_of)))


def age_invoices(overdue: DataFrame, as_of, fallback_grace: int | Column = 0) -> DataFrame:
    """Each overdue invoice with its effective grace (own when above 0, else the
    fallback when above 0, else 0), its deadline and whether ``as_of`` is past it."""
    grace = positive_or("custom_grace_days", fallback_grace)
    return overdue.select(
        "name", "customer", "due_date", grace.alias("grace"),
        F.date_add("due_date", grace).alias("deadline"),
    ).withColumn("beyond", as_date(as_of) > F.col("deadline"))


def customer_overdue_status(aged: DataFrame) -> DataFrame:
    """Per customer (null its own row): overdue invoices beyond and within grace and
    the colour, red when any is beyond, else orange."""
    out = aged.groupBy("customer").agg(
        F.count(F.lit(1)).alias("overdue_count"),
        F.count_if(F.col("beyond")).alias("beyond_count"),
        F.count_if(~F.col("beyond")).alias("within_count"))
    return out.withColumn("status", F.when(F.col("beyond_count") > 0, F.lit("red")).otherwise(F.lit("orange")))


@dataclass(frozen=True)
class GatePolicy:
    """How a gate ages invoices, colours and blocks.

    own_grace: an invoice's own positive grace applies.
    doc_grace: the checked document's positive grace applies where the invoice has none.
    no_grace: every overdue invoice counts as beyond grace.
    orange: 'orange' when some are overdue but none beyond; otherwise any overdue is red.
    block_on: 'beyond', 'overdue' or None (never blocks).
    exempt_returns: a return is never blocked.
    """

    own_grace: bool = True
    doc_grace: bool = True
    no_grace: bool = False
    orange: bool = True
    block_on: str | None = "beyond"
    exempt_returns: bool = True


INVOICE_GATE = GatePolicy()
DELIVERY_GATE = GatePolicy(doc_grace=False, orange=False, exempt_returns=False)
ORDER_WARNING = GatePolicy(doc_grace=False, orange=False, block_on=None, exempt_returns=False)
UNIFORM_GATE = GatePolicy(own_grace=False, doc_grace=True)


def no_grace_gate_policy(exempt_returns: bool) -> GatePolicy:
    return GatePolicy(own_grace=False, doc_grace=False, no_grace=True, orange=False, block_on="overdue",
                      exempt_returns=exempt_returns)


def _customer_counts(invoices: DataFrame, docs_grace: DataFrame, as_of, policy: GatePolicy) -> DataFrame:
    """Per distinct (customer, _g): overdue, beyond counts, where _g is the fallback grace."""
    od = overdue_invoices(invoices, as_of).filter(F.col("customer").isNotNull())
    od = od.select("customer", "custom_grace_days",
                   F.datediff(as_date(as_of), F.col("due_date")).alias("_late"))
    own = F.coalesce(F.col("custom_grace_days") > 0, F.lit(False)) if policy.own_grace else F.lit(False)
    fixed = od.filter(own).groupBy("customer").agg(
        F.count(F.lit(1)).alias("_fixed_n"),
        F.count_if(F.lit(True) if policy.no_grace else F.col("_late") > F.col("custom_grace_days")).alias("_fixed_b"))
    var = od.filter(~own).groupBy("customer", "_late").agg(F.count(F.lit(1)).alias("_cnt"))
    # Rows of kind 0 carry counts per days overdue; rows of kind 1 ask "how many are
    # more than _g days overdue". Sorting by value descending with queries before
    # counts at equal value makes a running sum answer every query.
    counts = var.select("customer", F.col("_late").alias("_val"), F.lit(0).alias("_kind"), "_cnt")
    asks = docs_grace.select("customer", F.col("_g").alias("_val"), F.lit(1).alias("_kind"),
                             F.lit(0).cast("long").alias("_cnt"))
    w = Window.partitionBy("customer").orderBy(F.col("_val").desc(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("customer")
    both = counts.unionByName(asks).withColumn("_var_b", F.sum("_cnt").over(w)).withColumn(
        "_var_n", F.sum("_cnt").over(total))
    answers = both.filter(F.col("_kind") == 1).select(
        "customer", F.col("_val").alias("_g"),
        (F.col("_var_b") if not policy.no_grace else F.col("_var_n")).alias("_var_b"), "_var_n")
    out = answers.join(fixed, "customer", "left")
    n = F.coalesce("_fixed_n", F.lit(0)) + F.coalesce("_var_n", F.lit(0))
    b = F.coalesce("_fixed_b", F.lit(0)) + F.coalesce("_var_b", F.lit(0))
    return out.select("customer", "_g", n.cast("long").alias("overdue_count"), b.cast("long").alias("beyond_count"))


def overdue_gate(docs: DataFrame, invoices: DataFrame, as_of, policy: GatePolicy,
                 doc_grace_col: str | Column = "custom_grace_days", keep: tuple[str, ...] = ()) -> DataFrame:
    """One decision per document: its customer's overdue invoices split by grace, a
    status and whether the document is blocked.

    ``docs`` needs name, customer and custom_disable_overdue_check, plus is_return
    when returns are exempt and the grace column when the policy uses it. A document
    without a customer gets zero counts, a null status and is not blocked. ``keep`` names
    more columns of the documents to return."""
    g = positive_or(doc_grace_col) if policy.doc_grace else F.lit(0)
    d = docs.withColumn("_g", g.cast("int"))
    asks = d.filter(F.col("customer").isNotNull()).select("customer", "_g").distinct()
    counts = _customer_counts(invoices, asks, as_of, policy)
    joined = d.join(counts, ["customer", "_g"], "left")
    has_cust = F.col("customer").isNotNull()
    overdue = F.when(has_cust, F.coalesce("overdue_count", F.lit(0))).otherwise(0).cast("long")
    beyond = F.when(has_cust, F.coalesce("beyond_count", F.lit(0))).otherwise(0).cast("long")
    joined = joined.withColumn("overdue_count", overdue).withColumn("beyond_count", beyond).withColumn(
        "within_count", (F.col("overdue_count") - F.col("beyond_count")).cast("long"))
    if policy.orange:
        status = (F.when(F.col("beyond_count") > 0, "red").when(F.col("overdue_count") > 0, "orange")
                  .otherwise("green"))
    else:
        status = F.when(F.col("overdue_count") > 0, "red").otherwise("green")
    status = F.when(has_cust, status)
    if policy.block_on is None:
        blocked = F.lit(False)
    else:
        trigger = F.col("beyond_count" if policy.block_on == "beyond" else "overdue_count") > 0
        exempt = flag("custom_disable_overdue_check")
        if policy.exempt_returns:
            exempt = exempt | flag("is_return")
        blocked = has_cust & trigger & ~exempt
    return joined.select("name", "customer", "overdue_count", "beyond_count", "within_count",
                         status.alias("status"), blocked.alias("blocked"), *keep)


def invoice_overdue_gate(docs: DataFrame, invoices: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Invoice gate: own grace, else the checked invoice's grace; red, orange or
    green; blocks beyond grace unless overridden or a return."""
    return overdue_gate(docs, invoices, as_of, INVOICE_GATE, keep=keep)


def delivery_overdue_gate(docs: DataFrame, invoices: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivery gate: own grace only; red when anything is overdue; blocks beyond
    grace unless overridden (returns are not exempt)."""
    return overdue_gate(docs, invoices, as_of, DELIVERY_GATE, keep=keep)


def order_overdue_warning(docs: DataFrame, invoices: DataFrame, as_of, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order warning: red when the customer has overdue invoices; never blocks."""
    out = overdue_gate(docs, invoices, as_of, ORDER_WARNING, keep=keep)
    return out.select("name", "customer", "overdue_count", "status", "blocked", *keep)


def uniform_grace_gate(docs: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """Older invoice gate: the checked invoice's grace applies to every overdue invoice."""
    return overdue_gate(docs, invoices, as_of, UNIFORM_GATE)


def no_grace_gate(docs: DataFrame, invoices: DataFrame, as_of, exempt_returns: bool) -> DataFrame:
    """Older gate without grace: anything overdue makes the document red and blocked,
    unless overridden (or, when ``exempt_returns``, a return)."""
    return overdue_gate(docs, invoices, as_of, no_grace_gate_policy(exempt_returns))


def overdue_digest(invoices: DataFrame, as_of) -> DataFrame:
    """One notice per customer with overdue invoices: their names (by due date, then
    name), total outstanding, grace deadlines, and a fingerprint of customer and
    sorted names.

    Lists are built in two steps: pieces per (customer, due date) in parallel, then
    one ordered join of those pieces per customer, whose number is bounded by the
    number of distinct due dates."""
    od = overdue_invoices(invoices, as_of).filter(F.col("customer").isNotNull())
    deadline = F.date_format(
        F.when(F.col("custom_grace_days") > 0, F.date_add("due_date", F.col("custom_grace_days")))
        .otherwise(F.col("due_date")), "yyyy-MM-dd")
    per_day = od.groupBy("customer", "due_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("outstanding_amount").alias("_amt"),
        F.array_sort(F.collect_list(F.struct(F.col("name"), deadline.alias("dl")))).alias("_items"))
    per_day = per_day.select(
        "customer", "due_date", "_n", "_amt",
        F.array_join(F.transform("_items", lambda x: x["name"]), ",").alias("_names"),
        F.array_join(F.transform("_items", lambda x: x["dl"]), ",").alias("_dls"),
        F.transform("_items", lambda x: x["name"]).alias("_name_arr"))
    per_cust = per_day.groupBy("customer").agg(
        F.sum("_n").alias("invoice_count"), F.sum("_amt").cast("decimal(18,2)").alias("total_outstanding"),
        F.array_sort(F.collect_list(F.struct("due_date", "_names", "_dls"))).alias("_days"),
        F.flatten(F.collect_list("_name_arr")).alias("_all"))
    return per_cust.select(
        "customer", F.col("invoice_count").cast("long").alias("invoice_count"),
        F.array_join(F.transform("_days", lambda x: x["_names"]), ",").alias("invoices"),
        "total_outstanding",
        F.array_join(F.transform("_days", lambda x: x["_dls"]), ",").alias("grace_deadlines"),
        F.concat(F.col("customer"), F.lit("|"), F.array_join(F.array_sort("_all"), ",")).alias("fingerprint"))


def overdue_alert_changes(invoices: DataFrame, as_of) -> DataFrame:
    """Batch form of the alert rule for invoices taken in creation order (ties by
    name): each invoice with a customer is a notice whose fingerprint lists the
    customer's overdue invoices among those that have arrived so far; a notice is
    kept when its fingerprint differs from the customer's previous one.

    As arrivals only add invoices, a later notice changes exactly when the arriving
    invoice is itself overdue, so the kept notices are each customer's first one and
    every overdue arrival; only those rows carry the cumulative list."""
    asof = as_date(as_of)
    arr = invoices.filter(F.col("customer").isNotNull()).select(
        "customer", "name", "creation",
        F.coalesce((F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0) & (F.col("due_date") < asof),
                   F.lit(False)).alias("_od"))
    # Each customer's first arrival, by a partial aggregation (no per-customer window).
    firsts = arr.groupBy("customer").agg(F.min(F.struct("creation", "name")).alias("_f")).select(
        F.col("customer").alias("_c"), F.col("_f.name").alias("_first_name"))
    flagged = arr.join(firsts, arr["customer"] == firsts["_c"], "left")
    kept = flagged.filter((F.col("name") == F.col("_first_name")) | F.col("_od")).drop("_c")
    notices = kept.select("customer", F.col("creation").cast("timestamp").alias("notice_time"), F.col("name").alias("invoice"), F.col("_od").alias("overdue"))
    return with_fingerprints(notices, ["notice_time", "invoice"])


def with_fingerprints(notices: DataFrame, order: list[str]) -> DataFrame:
    """Notices with their fingerprint: the customer and, by name, its ``overdue`` invoices up to that notice.

    ``order`` is a customer's order of notices. A customer with n overdue invoices has lists of
    n * n / 2 names in all. They are made row by row as the result is read and never stored or
    shuffled; a customer's notices are split in pieces, each of which gets the names once.
    """
    rows = running_sums(notices.withColumn("_one", F.col("overdue").cast("int")), ["customer"], [F.col(c) for c in order], {"_listed": "_one"})
    rows = materialize(rows.withColumn("_piece", F.floor(F.col("_listed") / NOTICES_PER_PIECE)), "notices")
    names = rows.where("overdue").groupBy("customer").agg(F.array_sort(F.collect_list(F.struct("invoice", "_listed"))).alias("_names"))
    pieces = rows.groupBy("customer", "_piece").agg(F.max("_listed").alias("_most")).join(names, "customer", "left")
    up_to = lambda most: F.filter("_names", lambda n: n["_listed"] <= F.col(most))
    pieces = pieces.select("customer", "_piece", up_to("_most").alias("_names"))
    listed = F.coalesce(F.array_join(up_to("_listed")["invoice"], ","), F.lit(""))
    # Merged, so that the pieces of a customer go to different tasks.
    return rows.join(pieces.hint("merge"), ["customer", "_piece"]).select(
        "customer", "notice_time", "invoice", F.concat("customer", F.lit("|"), listed).alias("fingerprint"))


def overdue_notice_items(invoices: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """One row per overdue invoice of a named customer, numbered within the customer by
    due date and name, with its own grace, deadline and whether ``as_of`` is past it."""
    named = overdue_invoices(invoices, as_of).filter(F.col("customer") != "")
    grace = positive_or("custom_grace_days", 0).cast("int")
    rows = named.select("customer", F.col("name").alias("invoice"), "outstanding_amount", "due_date", grace.alias("grace_days"))
    rows = rows.withColumn("deadline", F.date_add("due_date", F.col("grace_days"))).withColumn(
        "beyond_grace", as_date(as_of) > F.col("deadline"))
    rows = running_totals(rows, ["customer"], [F.col("due_date"), F.col("invoice")], "outstanding_amount")
    names = customers.select(F.col("name").alias("customer"), "customer_name")
    return rows.join(names, "customer", "left").select(
        "customer", F.col("line_no").cast("int").alias("line_no"), "customer_name", "invoice", "outstanding_amount", "due_date", "grace_days",
        "deadline", "beyond_grace")


def receivables_aging(invoices: DataFrame, as_of) -> DataFrame:
    """Outstanding amounts of submitted invoices per company and customer, each in one
    column by days past due, their total and the part beyond the invoice's own grace."""
    late = F.coalesce(F.datediff(as_date(as_of), F.col("due_date")), F.lit(0))
    beyond = F.coalesce(late > positive_or("custom_grace_days", 0), F.lit(False)) & F.col("due_date").isNotNull()
    spans = {"not_due": late <= 0, "days_1_30": late.between(1, 30), "days_31_60": late.between(31, 60),
             "days_61_90": late.between(61, 90), "over_90": late > 90, "total": F.lit(True), "beyond_grace": beyond}
    open_ones = invoices.filter((F.col("docstatus") == 1) & (F.col("outstanding_amount") > 0))
    return open_ones.groupBy("company", "customer").agg(*[
        F.coalesce(F.sum(F.when(part, F.col("outstanding_amount"))), F.lit(0)).cast("decimal(18,2)").alias(name)
        for name, part in spans.items()])


def customer_statement(gl: DataFrame, from_date, to_date) -> DataFrame:
    """Statement of account of every company and customer with an entry up to ``to_date``.

    Line 1 is the balance brought forward; each entry of the period follows by date, creation
    and name, with the balance after it. Earlier entries are summed, not listed.
    """
    start, owed = as_date(from_date), zero_if_null("debit") - zero_if_null("credit")
    entries = gl.filter((F.col("is_cancelled") == F.lit(False)) & (F.col("party_type") == "Customer")
                        & (F.col("party") != "") & (F.col("posting_date") <= as_date(to_date)))
    entries = entries.withColumnRenamed("party", "customer")
    opening = entries.groupBy("company", "customer").agg(
        money(F.coalesce(F.sum(F.when(F.col("posting_date") < start, owed)), F.lit(0))).alias("_owed")).withColumn(
        "row_kind", F.lit("opening"))
    lines = entries.filter(F.col("posting_date") >= start).select(
        "company", "customer", "posting_date", "creation", "name", "voucher_type", "voucher_no",
        zero_if_null("debit").alias("debit"), zero_if_null("credit").alias("credit"), money(owed).alias("_owed"), F.lit("entry").alias("row_kind"))
    # The opening line has no date, so it comes first.
    order = [F.col(c).asc_nulls_first() for c in ("posting_date", "creation", "name")]
    numbered = running_totals(lines.unionByName(opening, allowMissingColumns=True), ["company", "customer"], order, "_owed")
    return numbered.select("company", "customer", F.col("line_no").cast("int").alias("line_no"), "row_kind",
                           "posting_date", "voucher_type", "voucher_no", "debit", "credit",
                           money("balance").alias("balance"))


def namesake_debts(customers: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """Customers recorded more than once under one name, with the overdue invoices of each record
    and of the others. ``escapes`` marks a record that passes the overdue checks only because the
    late invoices stand on another one.

    Names are equal without regard to case and to the amount of white space. Invoices are summed
    per customer before the customers meet.
    """
    spaced = F.trim(F.regexp_replace("customer_name", r"(?U)\s+", " "))
    late = as_date(as_of) > F.date_add("due_date", positive_or("custom_grace_days", 0))
    debts = invoices.filter(F.col("docstatus") == 1).groupBy("customer").agg(
        F.count_if((F.col("outstanding_amount") > 0) & late).alias("own_beyond"), F.sum("outstanding_amount").alias("owed"))
    records = materialize(customers.select("name", "customer_name", F.lower(spaced).alias("_as")).filter(F.col("_as") != "").join(
        debts, F.col("name") == F.col("customer"), "left").select(
        "name", "customer_name", "_as", F.coalesce("own_beyond", F.lit(0)).alias("own_beyond"), zero_if_null("owed").alias("owed")), "namesakes")
    shared = records.groupBy("_as").agg(F.count(F.lit(1)).alias("_n"), F.sum("own_beyond").alias("_beyond"),
                                        money(F.sum("owed")).alias("joint_outstanding")).filter(F.col("_n") > 1)
    other = F.col("_beyond") - F.col("own_beyond")
    return records.join(shared, "_as").select(
        "name", "customer_name", (F.col("_n") - 1).alias("namesakes"), "own_beyond", other.alias("other_beyond"),
        ((F.col("own_beyond") == 0) & (other > 0)).alias("escapes"), "joint_outstanding")
