"""Ready-to-run jobs over a folder of the accounting tables stored as Parquet.

Each job takes ``(spark, root)`` and returns a DataFrame. They run the library's
operators with one standard set of parameters: fiscal year April 2024 to March 2025
of the first company (Harbor Lane Traders, abbreviation HLT), overdue checks as of
1 January 2025. Jobs that stream or write keep their output under the session's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.rules import non_opening
from .operators import accounts as acc
from .operators import audit, credit, ledger, purchasing, receivables, selling, settlements, stock, terms, unbilled
from .operators.daybooks import journal_remarks as _journal_remarks
from .operators.daybooks import journal_remark_rows as _journal_remark_rows
from .operators.numbering import stored_position
from .plans import books, months, pnl, render
from .session import job_path, work_path
from .sources.sinks import write_reports
from .sources.tables import Books, table_path
from .sources.validate import load_and_validate
from .streaming import aggregates, alerts, documents, history
from .streaming.runs import StreamRun
from .streaming.sources import read_table_stream

# The standard run: one fiscal year, the first company's account roots, a day for
# overdue checks, two cost centres for the filtered statement, and the broker master.
FROM_DATE = "2024-04-01"
TO_DATE = "2025-03-31"
LONG_PERIOD = ("2023-04-15", "2025-03-20")
INCOME_ROOT = "Income - HLT"
EXPENSE_ROOT = "Expenses - HLT"
AS_OF = "2025-01-01"
COST_CENTERS = ("CC-0 - HLT", "CC-1 - HLT")
# Days after which a posting's invoice should have come.
WAIT_DAYS = 1
# Files of a table that one micro-batch of a stream job takes.
FILES_PER_TRIGGER = 1000
KNOWN_BROKERS = tuple(f"BRK-{i:03d}" for i in range(1, 41))
# Tables that the load job checks.
LOADED_TABLES = ("gl_entry", "journal_entry", "ledger_account", "sales_invoice", "purchase_invoice", "delivery_note",
                 "purchase_receipt", "sales_order", "stock_ledger_entry", "item_master", "item_group", "customer_master")


def _t(spark: SparkSession, root: str) -> Books:
    return Books(spark, root)


# Ledger and P&L -------------------------------------------------------------------

def live_ledger(spark, root):
    """Uncancelled sales and purchase invoice postings of the standard year."""
    gl = _t(spark, root).gl_entry
    return ledger.live_ledger(gl, FROM_DATE, TO_DATE, ["Sales Invoice", "Purchase Invoice"]).select(
        *ledger.LEDGER_COLUMNS)


def account_totals(spark, root):
    return ledger.account_totals(_t(spark, root).gl_entry, FROM_DATE, TO_DATE)


def account_ancestors(spark, root):
    return acc.account_ancestors(_t(spark, root).ledger_account, INCOME_ROOT, EXPENSE_ROOT)


def account_balances(spark, root):
    t = _t(spark, root)
    return acc.account_balances(t.gl_entry, t.ledger_account, FROM_DATE, TO_DATE, INCOME_ROOT,
                                EXPENSE_ROOT).drop("parent_depth")


def operating_profit(spark, root):
    t = _t(spark, root)
    return acc.operating_profit(acc.account_balances(t.gl_entry, t.ledger_account, FROM_DATE, TO_DATE,
                                                     INCOME_ROOT, EXPENSE_ROOT))


def pnl_account_order(spark, root):
    t = _t(spark, root)
    return acc.account_order(acc.account_balances(t.gl_entry, t.ledger_account, FROM_DATE, TO_DATE,
                                                  INCOME_ROOT, EXPENSE_ROOT))


def unbilled_delivery_lines(spark, root):
    t = _t(spark, root)
    return unbilled.unbilled_delivery_lines(t.delivery_note, t.sales_invoice, t.item_master, FROM_DATE, TO_DATE)


def unbilled_receipt_lines(spark, root):
    t = _t(spark, root)
    return unbilled.unbilled_receipt_lines(t.purchase_receipt, t.purchase_invoice, t.item_master,
                                           FROM_DATE, TO_DATE)


def unbilled_totals(spark, root):
    return unbilled.unbilled_totals(unbilled_delivery_lines(spark, root), unbilled_receipt_lines(spark, root))


def stock_entry_tags(spark, root):
    """Every stock entry with its place in stored order and its tag for the year."""
    raw = spark.read.parquet(table_path(root, "stock_ledger_entry"))
    tagged = stock.tag_stock_entries(stored_position(raw), FROM_DATE, TO_DATE)
    return tagged.select("position", F.col("name").cast("string").alias("name"), "tag")


def stock_opening_total(spark, root):
    t = _t(spark, root)
    return stock.stock_opening_total(t.stock_ledger_entry, t.item_master, FROM_DATE)


def item_stock_balances(spark, root):
    t = _t(spark, root)
    return stock.item_stock_balances(t.stock_ledger_entry, t.item_master, FROM_DATE, TO_DATE)


def stock_closing_total(spark, root):
    return stock.stock_closing_total(item_stock_balances(spark, root))


def pnl_summary(spark, root):
    return pnl.pnl_summary(_t(spark, root), FROM_DATE, TO_DATE, INCOME_ROOT, EXPENSE_ROOT)


def periodic_pnl_statement(spark, root):
    return pnl.periodic_pnl(_t(spark, root), FROM_DATE, TO_DATE, INCOME_ROOT, EXPENSE_ROOT)


def pnl_by_cost_center(spark, root):
    return pnl.periodic_pnl(_t(spark, root), FROM_DATE, TO_DATE, INCOME_ROOT, EXPENSE_ROOT, list(COST_CENTERS))


def long_period_pnl(spark, root, run_folder=None):
    """The statement from 15 April 2023 to 20 March 2025, from stored monthly sums and two part-months of rows."""
    t = _t(spark, root)
    sums = months.stored_months(t, run_folder or standing_folder(spark, root, "months"), FILES_PER_TRIGGER)
    return pnl.periodic_pnl(months.with_months(t, sums, *LONG_PERIOD), *LONG_PERIOD, INCOME_ROOT, EXPENSE_ROOT)


def monthly_pnl_series(spark, root):
    return pnl.monthly_pnl_series(_t(spark, root), INCOME_ROOT, EXPENSE_ROOT)


def trial_balance(spark, root):
    """Opening, movements and closing of every account over the whole tree."""
    t = _t(spark, root)
    return acc.trial_balance(t.gl_entry, t.ledger_account, FROM_DATE, TO_DATE)


def balance_sheet_years(spark, root):
    """Each company's balance sheet at the end of every fiscal year."""
    t = _t(spark, root)
    return acc.balance_sheets(t.gl_entry, t.ledger_account, t.fiscal_year)


def stock_aging(spark, root):
    """Stock on hand per item and warehouse by age, to find goods that don't move."""
    return stock.stock_aging(_t(spark, root).stock_ledger_entry, AS_OF)


def ledger_document_audit(spark, root):
    """Vouchers that are unbalanced or don't agree with their documents."""
    t = _t(spark, root)
    return audit.ledger_document_audit(t.gl_entry, {
        "Sales Invoice": t.sales_invoice, "Purchase Invoice": t.purchase_invoice, "Delivery Note": t.delivery_note,
        "Purchase Receipt": t.purchase_receipt, "Journal Entry": t.journal_entry})


# Day books ------------------------------------------------------------------------

def journal_remarks(spark, root):
    t = _t(spark, root)
    return _journal_remarks(t.gl_entry, t.journal_entry, FROM_DATE, TO_DATE).select(
        "name", "voucher_no", "user_remark", "usable")


def journal_remark_rows(spark, root):
    t = _t(spark, root)
    return _journal_remark_rows(t.gl_entry, t.journal_entry, FROM_DATE, TO_DATE)


def journal_day_book(spark, root):
    return books.journal_day_book(_t(spark, root), FROM_DATE, TO_DATE)


def invoice_book_lines(spark, root):
    return books.invoice_book_lines(_t(spark, root), FROM_DATE, TO_DATE, "sales")


def sales_day_book(spark, root):
    return books.sales_day_book(_t(spark, root), FROM_DATE, TO_DATE)


def purchase_day_book(spark, root):
    return books.purchase_day_book(_t(spark, root), FROM_DATE, TO_DATE)


def sales_day_book_table(spark, root):
    return books.sales_day_book_table(_t(spark, root), FROM_DATE, TO_DATE)


def sales_day_book_inline(spark, root):
    """The older layout, opening invoices left out, vouchers ordered by header time."""
    return books.sales_day_book_inline(_t(spark, root), FROM_DATE, TO_DATE, include_opening=False,
                                       order_by_time=True)


def book_pagination(spark, root):
    return books.book_pagination(_t(spark, root), FROM_DATE, TO_DATE, "journal")


def book_totals(spark, root):
    return books.book_totals(_t(spark, root), FROM_DATE, TO_DATE, "sales")


def daily_book_totals(spark, root):
    return books.daily_book_totals(_t(spark, root), FROM_DATE, TO_DATE, "sales")


def distinct_vouchers(spark, root):
    return books.distinct_vouchers(_t(spark, root), FROM_DATE, TO_DATE)


def non_opening_invoices(spark, root):
    return _t(spark, root).sales_invoice.filter(non_opening()).select("name", "is_opening")


def book_display_text(spark, root):
    """The sales day book's cells as display text."""
    return render.display_cells(books.sales_day_book(_t(spark, root), FROM_DATE, TO_DATE))


def render_book_pages(spark, root):
    """The journal day book as one HTML table per page."""
    return render.render_pages(books.journal_day_book(_t(spark, root), FROM_DATE, TO_DATE), "Journal Day Book", "₹")


def print_invoice_books(spark, root):
    """The sales and purchase day books as one HTML table per page."""
    t = _t(spark, root)
    return render.print_invoice_books({"sales": books.sales_day_book(t, FROM_DATE, TO_DATE),
                                       "purchase": books.purchase_day_book(t, FROM_DATE, TO_DATE)})


def report_default_period(spark, root):
    """Default bounds of every report as of the last posting day in the ledger."""
    days = _t(spark, root).gl_entry.agg(F.max("posting_date").alias("as_of"))
    return render.default_periods(days)


# Purchasing -----------------------------------------------------------------------

def purchase_broker_register(spark, root):
    return purchasing.broker_register(_t(spark, root).purchase_invoice, FROM_DATE, TO_DATE)


def purchase_register_years(spark, root):
    """The register of every fiscal year in the table of years."""
    t = _t(spark, root)
    return purchasing.register_by_year(t.purchase_invoice, t.fiscal_year)


def purchase_lines_filtered(spark, root):
    return purchasing.purchase_lines(_t(spark, root).purchase_invoice, from_date=FROM_DATE, to_date=TO_DATE)


def fiscal_year_bounds(spark, root):
    return purchasing.fiscal_year_bounds(_t(spark, root).purchase_invoice)


def constraint_violations(spark, root):
    t = _t(spark, root)
    return purchasing.constraint_violations(KNOWN_BROKERS, t.purchase_invoice, t.purchase_receipt,
                                            t.item_group, t.sales_invoice)


def broker_year_summary(spark, root):
    """Purchases per broker and fiscal year. Documents with a broker that the master lacks are
    written to a new folder ``unlisted-brokers-*`` under the shared one, to be corrected."""
    t = _t(spark, root)
    found = purchasing.broker_documents(t.purchase_order, t.purchase_receipt, t.purchase_invoice)
    purchasing.unlisted_broker_documents(found, t.purchase_partner).write.parquet(
        work_path(spark, f"unlisted-brokers-{uuid.uuid4().hex}"))
    return purchasing.broker_year_summary(found, t.purchase_partner, t.fiscal_year)


# Receivables ----------------------------------------------------------------------

def overdue_invoices(spark, root):
    return receivables.overdue_invoices(_t(spark, root).sales_invoice, AS_OF).select(
        "name", "customer", "due_date", "outstanding_amount", "custom_grace_days")


def aged_overdue_invoices(spark, root):
    return receivables.age_invoices(receivables.overdue_invoices(_t(spark, root).sales_invoice, AS_OF), AS_OF, 0)


def customer_overdue_status(spark, root):
    return receivables.customer_overdue_status(aged_overdue_invoices(spark, root)).select(
        "customer", "overdue_count", "beyond_count", "within_count", "status")


def invoice_overdue_gate(spark, root):
    si = _t(spark, root).sales_invoice
    return receivables.invoice_overdue_gate(si, si, AS_OF)


def delivery_overdue_gate(spark, root):
    t = _t(spark, root)
    return receivables.delivery_overdue_gate(t.delivery_note, t.sales_invoice, AS_OF)


def order_overdue_warning(spark, root):
    t = _t(spark, root)
    return receivables.order_overdue_warning(t.sales_order, t.sales_invoice, AS_OF)


def uniform_grace_gate(spark, root):
    si = _t(spark, root).sales_invoice
    return receivables.uniform_grace_gate(si, si, AS_OF)


def no_grace_gate(spark, root):
    """The gate without grace over delivery notes."""
    t = _t(spark, root)
    return receivables.no_grace_gate(t.delivery_note, t.sales_invoice, AS_OF, exempt_returns=False)


def overdue_digest(spark, root):
    return receivables.overdue_digest(_t(spark, root).sales_invoice, AS_OF)


# Credit and terms -----------------------------------------------------------------

def credit_check_scope(spark, root):
    return credit.credit_check_scope(_t(spark, root).delivery_note)


def effective_credit_limit(spark, root):
    t = _t(spark, root)
    return credit.effective_credit_limit(t.delivery_note, t.customer_master)


def delivery_credit_check(spark, root):
    t = _t(spark, root)
    return credit.delivery_credit_check(t.delivery_note, t.customer_master, t.sales_invoice, t.sales_order)


def projected_credit_check(spark, root):
    t = _t(spark, root)
    return credit.projected_credit_check(t.delivery_note, t.customer_master, t.sales_invoice)


def first_item_per_invoice(spark, root):
    return terms.first_item(_t(spark, root).sales_invoice)


def item_payment_terms(spark, root):
    t = _t(spark, root)
    return terms.item_terms(t.item_master, t.item_group)


def assign_payment_terms(spark, root):
    t = _t(spark, root)
    return terms.assign_payment_terms(t.sales_invoice, t.item_master, t.item_group).select(
        "name", "payment_terms_template", "custom_grace_days", "changed")


def fill_missing_payment_terms(spark, root):
    t = _t(spark, root)
    return terms.fill_missing_payment_terms(t.sales_invoice, t.item_master, t.item_group).select(
        "name", "payment_terms_template", "custom_grace_days")


def overdue_notice_items(spark, root):
    """Every overdue invoice as a line of its customer's notice."""
    t = _t(spark, root)
    return receivables.overdue_notice_items(t.sales_invoice, t.customer_master, AS_OF)


def receivables_aging(spark, root):
    """Money outstanding per company and customer by days past due."""
    return receivables.receivables_aging(_t(spark, root).sales_invoice, AS_OF)


def customer_statement(spark, root):
    """Every customer's balance brought forward, entries of the year and running balance."""
    return receivables.customer_statement(_t(spark, root).gl_entry, FROM_DATE, TO_DATE)


def sales_order_progress(spark, root):
    """Value delivered and billed so far for every submitted sales order."""
    t = _t(spark, root)
    return selling.sales_order_progress(t.sales_order, t.delivery_note, t.sales_invoice)


def sales_by_item_group(spark, root):
    """Monthly sales over the whole item group tree."""
    t = _t(spark, root)
    return selling.sales_by_item_group(t.sales_invoice, t.item_master, t.item_group)


def receivable_settlements(spark, root):
    """Which payment or credit settled which customer charge, oldest first."""
    return settlements.receivable_settlements(_t(spark, root).gl_entry)


def namesake_debts(spark, root):
    """Customers recorded more than once, whose overdue invoices escape the checks."""
    t = _t(spark, root)
    return receivables.namesake_debts(t.customer_master, t.sales_invoice, AS_OF)


# Loading and writing ----------------------------------------------------------------

def load_and_validate_tables(spark, root):
    return load_and_validate(spark, root, work_path(spark, f"load-{uuid.uuid4().hex}"), LOADED_TABLES)


def write_report_tables(spark, root, run_folder=None):
    """Write the period's reports; a rerun replaces what ``read_report`` returns."""
    t = _t(spark, root)
    reports = {
        "periodic_pnl_statement": pnl.periodic_pnl(t, FROM_DATE, TO_DATE, INCOME_ROOT, EXPENSE_ROOT),
        "journal_day_book": books.journal_day_book(t, FROM_DATE, TO_DATE),
        "sales_day_book": books.sales_day_book(t, FROM_DATE, TO_DATE),
        "purchase_day_book": books.purchase_day_book(t, FROM_DATE, TO_DATE),
        "purchase_broker_register": purchasing.broker_register(t.purchase_invoice, FROM_DATE, TO_DATE),
    }
    return write_reports(spark, reports, run_folder or standing_folder(spark, root, "reports"), FROM_DATE, TO_DATE)


# Streams ---------------------------------------------------------------------------
# A stream job called again for the same tables goes on where its last run stopped, and returns
# what the whole tables give now. ``run_folder`` starts or resumes another run.

def standing_folder(spark: SparkSession, root: str, job: str) -> str:
    """Where a job keeps what its next run over the same tables needs."""
    return job_path(spark, f"{job}-{hashlib.sha256(root.encode()).hexdigest()[:16]}")


def _run_documents(spark, root, table, control, run_folder):
    folder = run_folder or standing_folder(spark, root, f"{table}-stream")
    return documents.check_table(_t(spark, root), table, control, folder, FILES_PER_TRIGGER)


def invoice_stream_gate(spark, root, run_folder=None):
    """Payment terms and overdue gate for every invoice, as it comes and when its customer's debts change."""
    return _run_documents(spark, root, "sales_invoice", documents.invoice_control(_t(spark, root), AS_OF), run_folder)


def delivery_stream_checks(spark, root, run_folder=None):
    """Overdue gate and credit check for every delivery note."""
    return _run_documents(spark, root, "delivery_note", documents.delivery_control(_t(spark, root), AS_OF), run_folder)


def order_stream_warning(spark, root, run_folder=None):
    """Overdue warning for every sales order."""
    return _run_documents(spark, root, "sales_order", documents.order_control(_t(spark, root), AS_OF), run_folder)


def _run_totals(spark, root, table, totals, keys, run_folder):
    run = StreamRun(spark, run_folder or standing_folder(spark, root, f"{table}-stream"), root, table, keep_if_vanished=True)
    stream = read_table_stream(spark, root, table, FILES_PER_TRIGGER, with_files=True)
    aggregates.run_totals(stream, totals, run.out, run.checkpoint).awaitTermination()
    return aggregates.read_totals(spark, run.out, keys, run.finish())


def ledger_stream_account_totals(spark, root, run_folder=None):
    """Daily debit and credit per account."""
    return _run_totals(spark, root, "gl_entry", aggregates.account_day_totals, ["account", "posting_date"], run_folder)


def stock_movement_stream(spark, root, run_folder=None):
    """Stock quantity and value per item."""
    return _run_totals(spark, root, "stock_ledger_entry", aggregates.item_stock_totals, ["item_code"], run_folder)


def overdue_alert_changes(spark, root, run_folder=None):
    """A notice whenever a customer's list of overdue invoices has changed."""
    run = StreamRun(spark, run_folder or standing_folder(spark, root, "alerts-stream"), root, "sales_invoice")
    alerts.run_alerts(read_table_stream(spark, root, "sales_invoice", FILES_PER_TRIGGER), AS_OF, run.out, run.checkpoint).awaitTermination()
    run.finish()
    return alerts.read_alerts(spark, run.out)


def late_invoice_postings(spark, root, run_folder=None):
    """Ledger postings whose invoice hadn't come a day later, so that the day books lack them."""
    run = StreamRun(spark, run_folder or standing_folder(spark, root, "late-postings"), root, "gl_entry", "sales_invoice", "purchase_invoice")
    read = lambda table: read_table_stream(spark, root, table, FILES_PER_TRIGGER)
    papers = {"Sales Invoice": "sales_invoice", "Purchase Invoice": "purchase_invoice"}
    sales, purchases = (read(table).select("name", F.lit(kind).alias("kind"), "creation") for kind, table in papers.items())
    return history.late_postings(run, read("gl_entry"), sales.union(purchases), WAIT_DAYS)
