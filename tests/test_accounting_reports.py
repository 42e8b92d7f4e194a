"""Worked cases of the trial balance, customer statements, the ledger audit, order progress,
purchases per broker and year, printed books and registers. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import accounts, audit, purchasing, receivables, selling
from ledgerline.plans import render
from ledgerline.sources.tables import frame


def posting(name, day, account="Sales", debit=None, credit=None, **more):
    return {"name": name, "posting_date": day, "account": account, "debit": debit, "credit": credit, "company": "C",
            "voucher_type": "Journal Entry", "voucher_no": "J1", "is_cancelled": False, "creation": f"{day}T08:00:00", **more}


def test_trial_balance_sums_groups_and_keeps_strays(spark):
    chart = frame(spark, "ledger_account", [
        {"name": "Top"}, {"name": "Mid", "parent_account": "Top"}, {"name": "Low", "parent_account": "Mid"},
        {"name": "Idle", "parent_account": "gone"}])
    gl = frame(spark, "gl_entry", [
        posting("1", "2025-01-01", "Low", debit=10), posting("2", "2025-02-01", "Low", credit=4),
        posting("3", "2025-02-02", "Mid", debit=1), posting("4", "2025-02-28", "Stray", debit=7),
        posting("5", "2025-03-01", "Low", debit=100), posting("6", "2025-02-01", "Low", debit=9, is_cancelled=True)])
    got = {r[0]: tuple(r)[1:] for r in accounts.trial_balance(gl, chart, "2025-02-01", "2025-02-28").collect()}
    assert got == {"Top": (None, 0, D(10), D(1), D(4), D(7)), "Mid": ("Top", 1, D(10), D(1), D(4), D(7)),
                   "Low": ("Mid", 2, D(10), D(0), D(4), D(6)), "Idle": ("gone", 0, D(0), D(0), D(0), D(0)),
                   "Stray": (None, 0, D(0), D(7), D(0), D(7))}
    loop = frame(spark, "ledger_account", [{"name": "A", "parent_account": "B"}, {"name": "B", "parent_account": "A"}])
    with pytest.raises(ValueError, match="cyclic"):
        accounts.trial_balance(gl, loop, "2025-02-01", "2025-02-28")


def test_customer_statement_of_a_customer_spread_over_partitions(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(i % 60) for i in range(400)]
    rows = [posting(f"{i:03d}", str(day), party_type="Customer", party="K" if i % 8 else f"L{i % 3}", debit=i, credit=None if i % 5 else 100)
            for i, day in enumerate(days)]
    rows.append(posting("s", "2025-02-01", party_type="Supplier", party="K", debit=5))
    got = receivables.customer_statement(frame(spark, "gl_entry", rows), "2025-02-01", "2025-02-20").collect()
    want = []
    for who in ("K", "L0", "L1", "L2"):
        mine = sorted((r for r in rows if r["party"] == who and r["party_type"] == "Customer" and r["posting_date"] <= "2025-02-20"),
                      key=lambda r: (r["posting_date"], r["name"]))
        balance = sum(r["debit"] - (r["credit"] or 0) for r in mine if r["posting_date"] < "2025-02-01")
        want.append((who, 1, "opening", None, balance))
        for n, r in enumerate((r for r in mine if r["posting_date"] >= "2025-02-01"), 2):
            balance += r["debit"] - (r["credit"] or 0)
            want.append((who, n, "entry", r["debit"], balance))
    assert sorted((r.customer, r.line_no, r.row_kind, r.debit, r.balance) for r in got) == want


def test_ledger_audit_names_every_problem_of_a_voucher(spark):
    gl = frame(spark, "gl_entry", [
        posting("1", "2025-01-01", debit=5, voucher_no="draft"), posting("2", "2025-01-01", debit=5, voucher_no="gone"),
        posting("3", "2025-01-01", credit=5, voucher_no="gone"), posting("4", "2025-01-01", voucher_no="fine"),
        posting("5", "2025-01-01", credit=2, voucher_type="Payment Entry", voucher_no="pay"),
        posting("6", "2025-01-01", debit=1, voucher_no="silent", is_cancelled=True)])
    journals = frame(spark, "journal_entry", [{"name": n, "docstatus": s} for n, s in
                                              (("draft", 0), ("fine", 1), ("silent", 1), ("unused", 2))])
    got = sorted(tuple(r) for r in audit.ledger_document_audit(gl, {"Journal Entry": journals}).collect())
    assert got == [("no_document", "Journal Entry", "gone", D(5), D(5)), ("no_postings", "Journal Entry", "silent", D(0), D(0)),
                   ("not_submitted", "Journal Entry", "draft", D(5), D(0)), ("unbalanced", "Journal Entry", "draft", D(5), D(0)),
                   ("unbalanced", "Payment Entry", "pay", D(0), D(2))]


def test_order_progress_follows_delivery_lines(spark):
    orders = frame(spark, "sales_order", [{"name": n, "customer": "K", "docstatus": s, "grand_total": 100}
                                          for n, s in (("A", 1), ("B", 1), ("draft", 0))])
    notes = frame(spark, "delivery_note", [
        {"name": "N1", "docstatus": 1, "posting_date": "2025-01-02", "items": [
            {"name": "a", "amount": 30, "against_sales_order": "A"}, {"name": "b", "amount": 20, "against_sales_order": "A"}]},
        {"name": "N2", "docstatus": 1, "posting_date": "2025-01-05", "items": [{"name": "c", "amount": -5, "against_sales_order": "A"}]},
        {"name": "N3", "docstatus": 0, "posting_date": "2025-01-09", "items": [{"name": "d", "amount": 50, "against_sales_order": "B"}]}])
    invoices = frame(spark, "sales_invoice", [
        {"name": "S1", "docstatus": 1, "items": [{"name": "1", "amount": 30, "dn_detail": "a"}, {"name": "2", "dn_detail": "b"},
                                                 {"name": "3", "amount": 9}, {"name": "4", "amount": 50, "dn_detail": "d"}]}])
    got = {r.name: tuple(r)[3:] for r in selling.sales_order_progress(orders, notes, invoices).collect()}
    assert got == {"A": (D(45), D(30), 2, dt.date(2025, 1, 5)), "B": (D(0), D(0), 0, None)}


def test_brokers_by_fiscal_years_of_any_length(spark):
    orders = frame(spark, "purchase_order", [
        {"name": "O1", "docstatus": 1, "transaction_date": "2025-03-31", "net_total": 10, "custom_purchase_partner": "X"},
        {"name": "O2", "docstatus": 1, "transaction_date": "2025-04-01", "custom_purchase_partner": "x"},
        {"name": "O3", "docstatus": 0, "transaction_date": "2025-04-01", "net_total": 10, "custom_purchase_partner": "X"}])
    receipts = frame(spark, "purchase_receipt", [
        {"name": "R1", "docstatus": 1, "posting_date": "2025-03-01", "custom_purchase_partner": "X",
         "items": [{"name": "1", "amount": 3}, {"name": "2"}, {"name": "3", "amount": 4}]},
        {"name": "R2", "docstatus": 1, "posting_date": "2030-01-01"}])
    years = frame(spark, "fiscal_year", [
        {"name": "long", "year_start_date": "2024-01-01", "year_end_date": "2025-03-31"},
        {"name": "short", "year_start_date": "2025-03-31", "year_end_date": "2025-04-01"}])
    partners = frame(spark, "purchase_partner", [{"name": "X"}])
    found = purchasing.broker_documents(orders, receipts, frame(spark, "purchase_invoice", []))
    assert [r.name for r in purchasing.unlisted_broker_documents(found, partners).collect()] == ["O2"]
    got = {tuple(r)[:2]: tuple(r)[2:7] for r in purchasing.broker_year_summary(found, partners, years).collect()}
    assert got == {("X", "long"): (True, 1, D(10), 1, D(7)), ("X", "short"): (True, 1, D(10), 0, D(0)),
                   ("x", "short"): (False, 1, D(0), 0, D(0)), (None, None): (None, 0, D(0), 1, D(0))}


def test_printed_books_repeat_headings_and_tell_of_empty_books(spark):
    columns = "line_no int, page_no int, row_kind string, voucher_date date, voucher_no string, debit decimal(18,2)"
    sales = spark.createDataFrame([(1, 1, "ledger", dt.date(2025, 1, 2), "<b>&", D(5)), (2, 1, "ledger", None, None, None),
                                   (3, 2, "total", None, None, D(5))], columns)
    rows = render.print_invoice_books({"sales": sales, "purchase": sales.limit(0)}).collect()
    got = {(r.book, r.page_no): r for r in rows}
    assert {k: (r.first_line, r.last_line) for k, r in got.items()} == {
        ("sales", 1): (1, 2), ("sales", 2): (3, 3), ("purchase", 1): (None, None)}
    assert all(got["sales", p].html.count("<th>Debit Amount</th>") == 1 for p in (1, 2))
    assert "&lt;b&gt;&amp;" in got["sales", 1].html and got["sales", 1].html.count("<tr") == 3
    assert "No data for the selected period." in got["purchase", 1].html and "<table" not in got["purchase", 1].html


def test_purchase_register_filters_and_order(spark):
    def invoice(name, day, supplier="V", broker=None, status=1, lines=(("a", 1, "I"),)):
        return {"name": name, "posting_date": day, "supplier": supplier, "custom_purchase_partner": broker, "docstatus": status,
                "items": [{"name": f"{name}{n}", "idx": i, "item_code": c} for n, i, c in lines]}

    table = frame(spark, "purchase_invoice", [
        invoice("P1", "2025-01-01", broker="X", lines=(("b", 2, "J"), ("a", 1, "I"))), invoice("P2", "2025-01-02", "W"),
        invoice("P3", "2025-01-02", broker="X"), invoice("P4", "2025-01-03", status=0), invoice("P5", "2024-12-31", broker="X")])
    everything = purchasing.broker_register(table, "2025-01-01", "2025-01-31").orderBy("line_no").collect()
    assert [(r.line_no, r.purchase_invoice, r.item_code) for r in everything] == [
        (1, "P3", "I"), (2, "P2", "I"), (3, "P1", "I"), (4, "P1", "J")]
    one = purchasing.broker_register(table, "2025-01-01", "2025-01-31", partner="X", supplier="V", item_code="J").collect()
    assert [(r.line_no, r.purchase_invoice) for r in one] == [(1, "P1")]


def test_constraint_audit_lists_each_violation(spark):
    bought = [{"name": "P1", "custom_purchase_partner": "x"}, {"name": "P2", "custom_purchase_partner": "X"}, {"name": "P3"}]
    rows = purchasing.constraint_violations(
        ["X", "Y", "Y"], frame(spark, "purchase_invoice", bought), frame(spark, "purchase_receipt", bought[1:]),
        frame(spark, "item_group", [{"name": "G", "custom_grace_days": -1}, {"name": "H", "custom_grace_days": 0}]),
        frame(spark, "sales_invoice", [{"name": "S", "custom_grace_days": -30}]), frame(spark, "purchase_order", bought[:1]))
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("duplicate_broker", "broker", "Y", "2"), ("negative_grace", "item_group", "G", "-1"),
        ("negative_grace", "sales_invoice", "S", "-30"), ("unknown_broker", "purchase_invoice", "P1", "x"),
        ("unknown_broker", "purchase_order", "P1", "x")]
