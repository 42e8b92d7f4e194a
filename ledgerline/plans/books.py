"""Day books over the table bundle: journal, sales and purchase books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import daybooks as db
from ..sources.tables import Books
from .periods import report_period

_HEADERS = {"sales": ("sales_invoice", "Sales Invoice"), "purchase": ("purchase_invoice", "Purchase Invoice")}


def journal_day_book(t: Books, from_date=None, to_date=None, as_of=None) -> DataFrame:
    """Journal and payment day book with remark rows, pages of 30 lines and a total.
    Missing bounds default to ``as_of`` alone."""
    f, to = report_period("journal_day_book", from_date, to_date, as_of)
    return db.journal_day_book(t.gl_entry, t.journal_entry, f, to)


def invoice_day_book(t: Books, from_date=None, to_date=None, book: str = "sales", as_of=None) -> DataFrame:
    """Sales or purchase day book with pages of 40 lines and a total. Missing bounds
    default to the month up to ``as_of``, or stay open."""
    table, vtype = _HEADERS[book]
    f, to = report_period(f"{book}_day_book", from_date, to_date, as_of)
    return db.invoice_day_book(t.gl_entry, t.table(table), f, to, vtype)


def sales_day_book(t: Books, from_date=None, to_date=None, as_of=None) -> DataFrame:
    return invoice_day_book(t, from_date, to_date, "sales", as_of)


def purchase_day_book(t: Books, from_date=None, to_date=None, as_of=None) -> DataFrame:
    return invoice_day_book(t, from_date, to_date, "purchase", as_of)


def invoice_book_lines(t: Books, from_date, to_date, book: str = "sales") -> DataFrame:
    """Ordered rows of an invoice book with their ``position``."""
    table, vtype = _HEADERS[book]
    lines = db.invoice_book_lines(t.gl_entry, t.table(table), from_date, to_date, vtype)
    return lines.select("position", *db.INVOICE_BOOK_COLUMNS)


def sales_day_book_table(t: Books, from_date, to_date) -> DataFrame:
    return db.invoice_book_table(t.gl_entry, t.sales_invoice, from_date, to_date, "Sales Invoice")


def sales_day_book_inline(t: Books, from_date, to_date, include_opening: bool = False,
                          order_by_time: bool = False) -> DataFrame:
    """The older sales book layout, paged and totalled like the sales day book."""
    lines = db.inline_book_lines(t.gl_entry, t.sales_invoice, from_date, to_date, "Sales Invoice",
                                 include_opening, order_by_time, first_flag="_first_row")
    return db.paged_invoice_book(lines)


def day_book(t: Books, book: str, from_date, to_date) -> DataFrame:
    """Any of the three books by name: 'journal', 'sales' or 'purchase'."""
    if book == "journal":
        return journal_day_book(t, from_date, to_date)
    return invoice_day_book(t, from_date, to_date, book)


def book_pagination(t: Books, from_date, to_date, book: str = "journal") -> DataFrame:
    """Line and page numbers of a book's rows, with the page of the total."""
    return day_book(t, book, from_date, to_date).select("line_no", "page_no", "row_kind")


def book_ledger_rows(t: Books, book: str, from_date, to_date) -> DataFrame:
    headers = None if book == "journal" else t.table(_HEADERS[book][0])
    return db.book_ledger_rows(t.gl_entry, book, from_date, to_date, headers)


def book_totals(t: Books, from_date, to_date, book: str = "sales") -> DataFrame:
    """Grand debit and credit of a book's ledger rows; no row for an empty book."""
    return db.book_totals(book_ledger_rows(t, book, from_date, to_date))


def daily_book_totals(t: Books, from_date, to_date, book: str = "sales") -> DataFrame:
    return db.daily_book_totals(book_ledger_rows(t, book, from_date, to_date))


def distinct_vouchers(t: Books, from_date, to_date) -> DataFrame:
    """Distinct non-empty voucher numbers of the sales book's ledger rows."""
    rows = book_ledger_rows(t, "sales", from_date, to_date)
    return rows.filter(F.col("voucher_no").isNotNull() & (F.col("voucher_no") != "")).select(
        "voucher_no").distinct()
