"""Column expressions for the business rules shared by reports and controls.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Remark texts that count as "no remark" on a journal voucher besides null.
UNUSABLE_REMARKS = ("", "None")


def col_or_lit(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def as_date(value) -> Column | None:
    """A date literal from ``date``, ISO text or a Column; None stays None."""
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(_dt.date.fromisoformat(str(value)))


def in_period(date_col: str | Column, from_date=None, to_date=None) -> Column:
    """Inclusive bounds; a missing bound is open."""
    c = col_or_lit(date_col)
    cond = F.lit(True)
    if from_date is not None:
        cond = cond & (c >= as_date(from_date))
    if to_date is not None:
        cond = cond & (c <= as_date(to_date))
    return cond


def flag(c: str | Column) -> Column:
    """A check box: null counts as false."""
    return F.coalesce(col_or_lit(c), F.lit(False))


def non_opening(is_opening: str | Column = "is_opening") -> Column:
    """Keeps documents whose opening flag is null or exactly 'No'."""
    c = col_or_lit(is_opening)
    return c.isNull() | (c == F.lit("No"))


def blank_to_null(c: str | Column) -> Column:
    c = col_or_lit(c)
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def ledger_particular(party="party", account="account") -> Column:
    """The party of a posting, or its account when the party is null or ''."""
    return F.coalesce(blank_to_null(party), col_or_lit(account))


def item_particular(item_code="item_code", item_name="item_name") -> Column:
    """First of item code, item name, '' that is neither null nor ''."""
    return F.coalesce(blank_to_null(item_code), blank_to_null(item_name), F.lit(""))


def usable_remark(remark="user_remark") -> Column:
    """A remark is usable unless null, '' or the text 'None'."""
    c = col_or_lit(remark)
    return c.isNotNull() & ~c.isin(*UNUSABLE_REMARKS)


def positive_or(own, fallback=None) -> Column:
    """Grace days: the first of ``own``, ``fallback`` that is above 0, else 0.

    Null, zero and negative values count as unset."""
    own = col_or_lit(own)
    out = F.when(own > 0, own)
    if fallback is not None:
        fb = col_or_lit(fallback)
        out = out.when(fb > 0, fb)
    return out.otherwise(F.lit(0)).cast("int")


def effective_grace(own, fallback) -> Column:
    """Grace of an overdue invoice: its own when above 0, else the fallback when above 0."""
    return positive_or(own, fallback)


def time_of_day_text(posting_time="posting_time", creation="creation") -> Column:
    """Posting time as HH:mm:ss.SSSSSS text, or the creation stamp's time of day."""
    return F.coalesce(col_or_lit(posting_time), F.date_format(col_or_lit(creation), "HH:mm:ss.SSSSSS"))


def fiscal_year_start(date_col, start_month: int = 4) -> Column:
    """First day of the fiscal year (starting on the 1st of ``start_month``) holding a date."""
    d = col_or_lit(date_col)
    y = F.year(d) - F.when(F.month(d) < F.lit(start_month), 1).otherwise(0)
    return F.make_date(y, F.lit(start_month), F.lit(1))


def fiscal_year_end(date_col, start_month: int = 4) -> Column:
    return F.date_sub(F.add_months(fiscal_year_start(date_col, start_month), 12), 1)


def money(c) -> Column:
    """Money as decimal(18,2); ANSI mode raises on overflow instead of wrapping."""
    return col_or_lit(c).cast("decimal(18,2)")


def zero_if_null(c) -> Column:
    return F.coalesce(col_or_lit(c), F.lit(0).cast("decimal(18,2)"))
