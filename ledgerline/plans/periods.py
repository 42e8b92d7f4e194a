"""Period bounds when the caller gives none.

Reports take an ``as_of`` day in place of the clock. With it, a missing bound takes
the value the report's form would propose; without it, a missing bound stays open
for the invoice books and the broker register and is an error for the profit and
loss statement and the journal book, which need a closed period.
"""

from __future__ import annotations

import datetime as dt



_CLOSED = {"periodic_pnl", "journal_day_book"}
_MONTH_TO_DATE = {"sales_day_book", "purchase_day_book", "sales_day_book_table", "sales_day_book_inline"}


def _day(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def fiscal_year_of(day: dt.date, start_month: int = 4) -> tuple[dt.date, dt.date]:
    """First and last day of the fiscal year starting on the 1st of ``start_month``."""
    year = day.year - (1 if day.month < start_month else 0)
    start = dt.date(year, start_month, 1)
    end = dt.date(year + 1, start_month, 1) - dt.timedelta(days=1)
    return start, end


def report_period(report: str, from_date=None, to_date=None, as_of=None) -> tuple:
    """(from_date, to_date) a report runs with: given bounds win, then the form's
    default for ``as_of``; a bound left None is open."""
    f, t, a = _day(from_date), _day(to_date), _day(as_of)
    if a is not None:
        if report in _CLOSED:
            default = (a, a)
        elif report in _MONTH_TO_DATE:
            default = (a.replace(day=1), a)
        elif report == "purchase_broker_register":
            default = fiscal_year_of(a)
        else:
            raise ValueError(f"unknown report {report}")
        f = f if f is not None else default[0]
        t = t if t is not None else default[1]
    if report in _CLOSED and (f is None or t is None):
        raise ValueError(f"{report} needs both bounds or an as_of day")
    return f, t


__all__ = ["fiscal_year_of", "report_period"]
