"""The account tree: ancestors, income and expense classes, balances and row order.

The tree walk runs over the chart of accounts only, never over postings. Self-joins
double the covered path on every pass, so even a very deep chart needs few passes.
Classes join posting aggregates without a broadcast hint, so Spark broadcasts them
only when they are measured small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import as_date, money, zero_if_null
from ..session import materialize
from .ledger import account_totals


def _usable(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def account_ancestors(accounts: DataFrame, income_root: str, expense_root: str) -> DataFrame:
    """Strict ancestors of every account, top first, cut at the nearest income or
    expense root.

    The walk goes up ``parent_account`` and stops at a missing parent (null, '' or a
    name not in the table, which is still recorded) or right after recording one of
    the two roots. ``depth`` is 1 at the topmost recorded ancestor; ``class`` is
    'income' or 'expense' when the walk stopped at that root, else null. Trees may be
    of any depth; accounts that are their own ancestors raise an error.
    """
    roots = F.array(F.lit(income_root), F.lit(expense_root))
    walked = walk_up(accounts, roots)
    top = F.try_element_at(F.col("path"), F.lit(-1))
    cls = F.when(top == F.lit(income_root), F.lit("income")).when(top == F.lit(expense_root), F.lit("expense"))
    out = walked.select("account", F.size("path").alias("_n"), cls.alias("class"),
                        F.posexplode("path").alias("_pos", "ancestor"))
    return out.select("account", "ancestor", (F.col("_n") - F.col("_pos")).cast("int").alias("depth"), "class")


def walk_up(accounts: DataFrame, roots: Column, cycles: bool = False) -> DataFrame:
    """The path of every account, nearest ancestor first, by pointer jumping.

    Each account starts with the one-step path ``[parent]`` and the name to continue
    from (null when the parent is unusable or a root). A pass joins every account
    with the state of the name it continues from and appends that state's path, so
    the covered path doubles, until no account continues. A continuation name missing
    from the chart ends the walk there. In a cycle, some account meets itself after
    as many passes as its length has binary digits; that is an error unless ``cycles``,
    which ends the walk once it has gone round. Every pass is written to the shared
    folder, which keeps the plan from doubling too.
    """
    parent = F.col("parent_account")
    goes_on = _usable(parent) & ~F.array_contains(roots, parent)
    state = materialize(accounts.select(
        F.col("name").alias("account"),
        F.when(_usable(parent), F.array(parent)).otherwise(F.array().cast("array<string>")).alias("path"),
        F.when(goes_on, parent).alias("next"),
    ), "tree-walk")
    while True:
        going = state.filter(F.col("next").isNotNull()).agg(
            F.count(F.lit(1)), F.first(F.when(F.array_contains("path", F.col("account")), F.col("account")), True)).first()
        if going[1] is not None and not cycles:
            raise ValueError(f"account tree is cyclic at {going[1]}")
        if not going[0]:
            return state.select("account", "path")
        ahead = state.select(F.col("account").alias("_at"), F.col("path").alias("_more"),
                             F.col("next").alias("_next"))
        joined = state.join(ahead, state["next"] == ahead["_at"], "left")
        path = F.when(F.col("_at").isNotNull(), F.concat("path", "_more")).otherwise(F.col("path"))
        goes_on = F.col("_next")
        if cycles:
            # A name met twice is followed by names met before only.
            goes_on = F.when(F.size(path) == F.size(F.array_distinct(path)), goes_on)
            path = F.array_distinct(path)
        state = materialize(joined.select("account", path.alias("path"), goes_on.alias("next")), "tree-walk")


def account_classes(accounts: DataFrame, income_root: str, expense_root: str) -> DataFrame:
    """One row per classified account: class, immediate parent and the parent's depth
    below the root (1 for a direct child of the root)."""
    anc = account_ancestors(accounts, income_root, expense_root)
    return anc.filter(F.col("class").isNotNull()).groupBy("account").agg(
        F.first("class").alias("class"),
        F.max_by("ancestor", "depth").alias("parent_account"),
        (F.max("depth") - 1).cast("int").alias("parent_depth"),
    )


def account_balances(gl: DataFrame, accounts: DataFrame, from_date, to_date, income_root: str,
                     expense_root: str, cost_centers: Sequence[str] | None = None) -> DataFrame:
    """Balance of each posted income or expense account of a period.

    Income is credit minus debit, expense debit minus credit; a zero balance is kept.
    Roots, unclassified accounts and accounts missing from the chart are dropped.
    """
    totals = account_totals(gl, from_date, to_date, cost_centers)
    classes = account_classes(accounts, income_root, expense_root)
    # No broadcast hint: Spark broadcasts the classes only when their measured size is
    # under the broadcast threshold (plan statistics, or adaptive execution's runtime
    # shuffle statistics) and otherwise keeps a sort-merge join.
    joined = totals.join(classes, "account")
    balance = F.when(F.col("class") == "income", F.col("credit") - F.col("debit")).otherwise(
        F.col("debit") - F.col("credit"))
    return joined.select("account", "class", "parent_account", money(balance).alias("balance"),
                         "parent_depth")


def operating_profit(balances: DataFrame) -> DataFrame:
    """Total income, total expense and their difference; zeros when nothing is posted."""
    inc = F.coalesce(F.sum(F.when(F.col("class") == "income", F.col("balance"))), F.lit(0))
    exp = F.coalesce(F.sum(F.when(F.col("class") == "expense", F.col("balance"))), F.lit(0))
    return balances.agg(money(inc).alias("total_income"), money(exp).alias("total_expense")).select(
        "total_income", "total_expense", money(F.col("total_income") - F.col("total_expense")).alias("profit"))


def account_order(balances: DataFrame) -> DataFrame:
    """Place of each account row within its class: accounts clustered by immediate
    parent. Sort key: the smallest posted account name under the same parent, the
    parent's depth, then the account name."""
    by_parent = Window.partitionBy("class", "parent_account")
    keyed = balances.withColumn("_cluster", F.min("account").over(by_parent))
    order = Window.partitionBy("class").orderBy("_cluster", "parent_depth", "account")
    return keyed.select("account", "class", F.row_number().over(order).cast("int").alias("position"))


def trial_balance(gl: DataFrame, accounts: DataFrame, from_date, to_date) -> DataFrame:
    """Opening, debit, credit and closing of every account, with groups holding the sums of
    the accounts below them; ``depth`` is 0 at the top.

    Postings are summed per account first; only those sums are passed up the tree. A parent
    that is not in the chart counts as none. Posted accounts missing from the chart stand at
    the top, without a parent. Accounts that are their own ancestors raise an error.
    """
    start = as_date(from_date)
    before, debit, credit = F.col("posting_date") < start, zero_if_null("debit"), zero_if_null("credit")
    own = gl.filter((F.col("is_cancelled") == F.lit(False)) & (F.col("posting_date") <= as_date(to_date))).groupBy(
        "account").agg(F.sum(F.when(before, debit - credit)).alias("opening"),
                       F.sum(F.when(~before, debit)).alias("debit"), F.sum(F.when(~before, credit)).alias("credit"))
    there = accounts.select(F.col("name").alias("_there"))
    chart = accounts.join(there, F.col("parent_account") == F.col("_there"), "left")
    above = walk_up(chart.select("name", F.col("_there").alias("parent_account")), F.array().cast("array<string>"))
    counted_in = F.concat(F.array("account"), F.coalesce("path", F.array().cast("array<string>")))
    sums = own.join(above, "account", "left").select(F.explode(counted_in).alias("account"), "opening", "debit", "credit")
    sums = sums.groupBy("account").agg(*[money(F.sum(c)).alias(c) for c in ("opening", "debit", "credit")])
    tree = accounts.select(F.col("name").alias("account"), "parent_account").join(
        above.select("account", F.size("path").alias("depth")), "account")
    figures = [zero_if_null(c).alias(c) for c in ("opening", "debit", "credit")]
    return tree.join(sums, "account", "full").select(
        "account", "parent_account", F.coalesce("depth", F.lit(0)).alias("depth"), *figures).withColumn(
        "closing", money(F.col("opening") + F.col("debit") - F.col("credit")))


def balance_sheets(gl: DataFrame, accounts: DataFrame, years: DataFrame) -> DataFrame:
    """Balance (debit minus credit) of every account at the end of each fiscal year, per company.

    Income and expense accounts make up one line, the result not yet closed, in section
    'Result'; accounts without a known type are 'Unclassified'. A sheet covers all postings up to
    the year's last day, so its balances add up to 0 when the books balance. Postings are summed
    per account and day before they meet the years that they count in.
    """
    daily = gl.filter(F.col("is_cancelled") == F.lit(False)).groupBy("company", "account", "posting_date").agg(
        F.sum(zero_if_null("debit") - zero_if_null("credit")).alias("balance"))
    # One row per fiscal year.
    ends = F.broadcast(years.select(F.col("name").alias("fiscal_year"), "year_end_date"))
    sums = daily.join(ends, F.col("posting_date") <= F.col("year_end_date")).groupBy(
        "fiscal_year", "company", "account").agg(F.sum("balance").alias("balance"))
    kind = F.col("root_type")
    section = F.when(kind.isin("Asset", "Liability", "Equity"), kind).when(
        kind.isin("Income", "Expense"), F.lit("Result")).otherwise(F.lit("Unclassified"))
    lines = sums.join(accounts.select(F.col("name").alias("account"), "root_type"), "account", "left").withColumn("section", section)
    # Every line adds 0 to its sheet's result, so that a sheet without income or expenses has one, too.
    in_result = F.col("section") == "Result"
    line = F.struct("section", "account", "balance")
    result = F.struct(F.lit("Result").alias("section"), F.lit(None).cast("string").alias("account"),
                      F.when(in_result, F.col("balance")).otherwise(0).alias("balance"))
    parts = lines.select("fiscal_year", "company", F.inline(F.when(in_result, F.array(result)).otherwise(F.array(line, result))))
    return parts.groupBy("fiscal_year", "company", "section", "account").agg(money(F.sum("balance")).alias("balance"))
