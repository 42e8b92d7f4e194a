"""Printable books and display texts.

Each page of a book becomes one HTML table with the heading repeated. Pages hold
a fixed number of lines, so collecting a page's cells into one row is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import fiscal_year_end, fiscal_year_start
from ..functions.text import date_text, html_text, money_text, quantity_text

EMPTY_NOTICE = "<p>No data for the selected period.</p>"
INVOICE_HEADINGS = {"uom": "UOM", "debit": "Debit Amount", "credit": "Credit Amount"}


def display_cells(book: DataFrame, currency: str | None = None, date_pattern: str = "dd-MM-yyyy",
                  grouping: str = "indian") -> DataFrame:
    """Text cells of a day book: escaped text, dates, quantities, rates and money."""
    cells = [F.col("line_no"), F.col("page_no"), F.col("row_kind")]
    for c, dtype in book.dtypes:
        if c in ("line_no", "page_no", "row_kind"):
            continue
        if c in ("debit", "credit", "amount"):
            cells.append(money_text(c, currency, grouping).alias(c))
        elif c in ("qty", "rate"):
            cells.append(quantity_text(c).alias(c))
        elif dtype == "date":
            cells.append(date_text(c, date_pattern).alias(c))
        else:
            cells.append(html_text(c).alias(c))
    return book.select(*cells)


def _page_tables(cells: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Per page: its first and last line number and its rows as one HTML table."""
    cols = [c for c in cells.columns if c not in ("line_no", "page_no", "row_kind")]
    head = "<tr>" + "".join(f"<th>{headings.get(c, c.replace('_', ' ').title())}</th>" for c in cols) + "</tr>"
    row_html = F.concat(F.lit("<tr class=\""), F.col("row_kind"), F.lit("\">"),
                        *[F.concat(F.lit("<td>"), F.col(c), F.lit("</td>")) for c in cols], F.lit("</tr>"))
    rows = cells.select("page_no", "line_no", row_html.alias("_tr"))
    pages = rows.groupBy("page_no").agg(
        F.min("line_no").cast("int").alias("first_line"), F.max("line_no").cast("int").alias("last_line"),
        F.array_sort(F.collect_list(F.struct("line_no", "_tr"))).alias("_rows"))
    return pages.select(
        F.col("page_no").cast("int").alias("page_no"), "first_line", "last_line",
        F.concat(F.lit(f"<table>{head}"), F.array_join(F.transform("_rows", lambda r: r["_tr"]), ""),
                 F.lit("</table>")).alias("html"))


def _with_notice(pages: DataFrame, book: DataFrame) -> DataFrame:
    """``pages``, or one page with a notice when the book is empty."""
    notice = book.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0).select(
        F.lit(1).alias("page_no"), F.lit(EMPTY_NOTICE).alias("html"))
    return pages.unionByName(notice, allowMissingColumns=True)


def render_pages(book: DataFrame, title: str = "Day Book", currency: str | None = None) -> DataFrame:
    """One row per page: ``page_no`` and ``html``, a table with the heading repeated.
    An empty book gives a single row with page 1 and a no-data notice."""
    pages = _with_notice(_page_tables(display_cells(book, currency), {}), book)
    return pages.select("page_no", F.concat(F.lit(f"<h3>{title}</h3>"), F.col("html")).alias("html"))


def print_invoice_books(books: Mapping[str, DataFrame]) -> DataFrame:
    """Pages of several invoice day books, keyed by the book's name: one HTML table per page
    with the numbers of its first and last line. An empty book has one page with a notice."""
    printed = [_with_notice(_page_tables(display_cells(book), INVOICE_HEADINGS), book).select(
        F.lit(name).alias("book"), "page_no", "first_line", "last_line", "html") for name, book in books.items()]
    return reduce(DataFrame.unionByName, printed)


def default_periods(as_of_dates: DataFrame, as_of_col: str = "as_of") -> DataFrame:
    """Bounds each report uses when the caller gives none, for each ``as_of`` day.

    P&L and journal book: that day alone. Invoice books: month start to that day.
    Broker register: the April-to-March fiscal year holding that day."""
    a = F.col(as_of_col)
    entries = F.array(
        F.struct(F.lit("periodic_pnl").alias("report"), a.alias("from_date"), a.alias("to_date")),
        F.struct(F.lit("journal_day_book").alias("report"), a.alias("from_date"), a.alias("to_date")),
        F.struct(F.lit("sales_day_book").alias("report"), F.trunc(a, "month").alias("from_date"), a.alias("to_date")),
        F.struct(F.lit("purchase_day_book").alias("report"), F.trunc(a, "month").alias("from_date"),
                 a.alias("to_date")),
        F.struct(F.lit("sales_day_book_table").alias("report"), F.trunc(a, "month").alias("from_date"),
                 a.alias("to_date")),
        F.struct(F.lit("purchase_broker_register").alias("report"), fiscal_year_start(a).alias("from_date"),
                 fiscal_year_end(a).alias("to_date")),
    )
    return as_of_dates.select(a.alias("as_of"), F.inline(entries))
