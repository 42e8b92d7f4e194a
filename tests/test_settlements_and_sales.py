"""Worked cases of settlements, balance sheets, stock by age, sales by item group and customers
recorded twice. All rows are made up."""

import datetime as dt
import random
import re
from decimal import Decimal as D

from ledgerline.operators import accounts, receivables, selling, settlements, stock
from ledgerline.sources.tables import frame


def entry(name, day, amount, party="K", **more):
    return {"name": name, "posting_date": day, "creation": f"{day}T08:00:00", "company": "C", "party_type": "Customer", "party": party,
            "debit": max(amount, 0), "credit": max(-amount, 0), "is_cancelled": False, "account": "Debtors", **more}


def settled(spark, rows):
    out = settlements.receivable_settlements(frame(spark, "gl_entry", rows)).collect()
    return {(r.customer, r.charge, r.settlement): (r.amount, r.days) for r in out}


def test_payments_settle_the_oldest_charges_first(spark):
    rows = [entry("c1", "2025-01-10", 100), entry("c2", "2025-01-20", 50), entry("c3", "2025-02-01", 30),
            entry("p1", "2025-01-05", -40), entry("p2", "2025-01-30", -110),
            entry("x", "2025-01-01", 7, is_cancelled=True), entry("y", "2025-01-01", 7, party=""), entry("z", "2025-01-01", 0),
            entry("s", "2025-01-01", 7, party_type="Supplier"), entry("only", "2025-01-01", -5, party="L")]
    # p1 came before any charge; c2 ends where p2 ends.
    assert settled(spark, rows) == {
        ("K", "c1", "p1"): (D(40), -5), ("K", "c1", "p2"): (D(60), 20), ("K", "c2", "p2"): (D(50), 10),
        ("K", "c3", None): (D(30), None), ("L", None, "only"): (D(5), None)}
    assert settled(spark, []) == {}


def test_settlements_of_a_customer_spread_over_partitions(spark):
    draw = random.Random(5)
    rows = [entry(f"{i:03d}", str(dt.date(2025, 1, 1) + dt.timedelta(draw.randrange(40))), draw.choice([-30, -20, -10, 5, 10, 35]),
                  party="K" if i % 6 else "L") for i in range(500)]
    want = {}
    for who in ("K", "L"):
        mine = sorted((r for r in rows if r["party"] == who), key=lambda r: (r["posting_date"], r["name"]))
        # One coin per unit of money, in the order in which it was charged or paid.
        charged = [r["name"] for r in mine for _ in range(r["debit"])]
        paid = [r["name"] for r in mine for _ in range(r["credit"])]
        most = max(len(charged), len(paid))
        for pair in zip(charged + [None] * (most - len(charged)), paid + [None] * (most - len(paid))):
            want[(who, *pair)] = want.get((who, *pair), 0) + 1
    assert {pair: amount for pair, (amount, _) in settled(spark, rows).items()} == want


def test_balance_sheet_has_one_result_line(spark):
    chart = frame(spark, "ledger_account", [{"name": "Bank", "root_type": "Asset"}, {"name": "Sales", "root_type": "Income"},
                                            {"name": "Rent", "root_type": "Expense"}, {"name": "Odd"}])
    years = frame(spark, "fiscal_year", [{"name": "Y1", "year_start_date": "2024-01-01", "year_end_date": "2024-12-31"},
                                         {"name": "Y2", "year_start_date": "2025-01-01", "year_end_date": "2025-06-30"},
                                         {"name": "Y0", "year_start_date": "2000-01-01", "year_end_date": "2000-12-31"}])
    gl = frame(spark, "gl_entry", [
        entry("1", "2010-05-05", 10, account="Bank"), entry("2", "2010-05-05", -10, account="Gone"), entry("3", "2025-06-30", 90, account="Bank"),
        entry("4", "2025-06-30", -100, account="Sales"), entry("5", "2025-02-01", 10, account="Rent"), entry("6", "2025-07-01", 5, account="Odd")])
    got = sorted(tuple(r) for r in accounts.balance_sheets(gl, chart, years).select("fiscal_year", "section", "account", "balance").collect())
    assert got == [("Y1", "Asset", "Bank", D(10)), ("Y1", "Result", None, D(0)), ("Y1", "Unclassified", "Gone", D(-10)),
                   ("Y2", "Asset", "Bank", D(100)), ("Y2", "Result", None, D(-90)), ("Y2", "Unclassified", "Gone", D(-10))]


def test_stock_on_hand_is_what_came_last(spark):
    def move(name, day, qty, item="A"):
        return {"name": name, "item_code": item, "warehouse": "W", "posting_date": day, "actual_qty": qty, "is_cancelled": False}

    rows = [move("1", "2024-06-01", 10), move("2", "2024-10-20", 5), move("3", "2024-12-20", 4), move("3", "2024-12-20", 4),
            move("4", "2024-12-25", -12), move("5", "2025-01-02", 50), move("6", "2024-12-01", 3, "B"), move("7", "2024-12-02", -5, "B")]
    got = {r[0]: tuple(r)[2:] for r in stock.stock_aging(frame(spark, "stock_ledger_entry", rows), "2025-01-01").collect()}
    # 7 of A are left: the 4 of December and 3 of October's 5. More of B went out than came in.
    assert got == {"A": (D(7), D(4), D(0), D(3), D(0), dt.date(2024, 10, 20)), "B": (D(-2), D(0), D(0), D(0), D(0), None)}


def test_sales_count_once_in_every_group_above(spark):
    groups = frame(spark, "item_group", [{"name": "All"}, {"name": "Tea", "parent_item_group": "All"}, {"name": "Green", "parent_item_group": "Tea"},
                                         {"name": "P", "parent_item_group": "Q"}, {"name": "Q", "parent_item_group": "P"},
                                         {"name": "Lost", "parent_item_group": "gone"}])
    items = frame(spark, "item_master", [{"name": "g", "item_group": "Green"}, {"name": "t", "item_group": "Tea"}, {"name": "p", "item_group": "P"},
                                         {"name": "l", "item_group": "Lost"}, {"name": "n", "item_group": ""}, {"name": "u", "item_group": "New"}])

    def invoice(name, customer, *lines, **more):
        return {"name": name, "customer": customer, "company": "C", "docstatus": 1, "posting_date": "2025-01-15",
                "items": [{"item_code": code, "amount": amount} for code, amount in lines], **more}

    rows = [invoice("1", "K", ("g", 5), ("t", 7), ("p", 1)), invoice("2", "K", ("g", -2), ("l", 3)), invoice("3", None, ("t", None), ("n", 4), ("?", 4)),
            invoice("4", "L", ("u", 9), (None, 1)), invoice("5", "L", ("g", 100), docstatus=0), invoice("6", "L", ("g", 100), is_opening="Yes")]
    got = {r.item_group: (r.amount, r.invoices, r.customers) for r in selling.sales_by_item_group(frame(spark, "sales_invoice", rows), items, groups).collect()}
    assert got == {"All": (D(10), 3, 1), "Tea": (D(10), 3, 1), "Green": (D(3), 2, 1), "P": (D(1), 1, 1), "Q": (D(1), 1, 1),
                   "Lost": (D(3), 1, 1), "gone": (D(3), 1, 1), "New": (D(9), 1, 1), None: (D(9), 2, 1)}


def test_repeated_rows_add_to_sales_but_not_to_counts(spark):
    groups = frame(spark, "item_group", [{"name": "All"}, {"name": "Tea", "parent_item_group": "All"}])
    items = frame(spark, "item_master", [{"name": "t", "item_group": "Tea"}, {"name": "t", "item_group": "Tea"}, {"name": "n"}])
    sale = {"name": "1", "customer": "K", "company": "C", "docstatus": 1, "posting_date": "2025-01-15",
            "items": [{"item_code": "t", "amount": 5}, {"item_code": "n", "amount": 1}]}
    rows = [sale, sale, {**sale, "customer": None}, {**sale, "name": "2", "items": []}, {**sale, "name": "3", "items": None}]
    got = {r.item_group: (r.amount, r.invoices, r.customers) for r in selling.sales_by_item_group(frame(spark, "sales_invoice", rows), items, groups).collect()}
    # The item stands twice in its table, and invoice 1 has two customers.
    assert got == {"All": (D(30), 2, 1), "Tea": (D(30), 2, 1), None: (D(3), 2, 1)}
    assert selling.sales_by_item_group(frame(spark, "sales_invoice", []), items, groups).count() == 0


def test_lines_are_not_shuffled_by_invoice_for_every_group_above(spark, capsys):
    tables = [frame(spark, name, []) for name in ("sales_invoice", "item_master", "item_group")]
    selling.sales_by_item_group(*tables).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert any("parent#" in columns for columns in shuffled)
    assert not any("parent#" in columns and "item_group#" in columns for columns in shuffled)


def test_late_invoices_on_another_record_of_the_customer(spark):
    customers = frame(spark, "customer_master", [{"name": n, "customer_name": c} for n, c in (
        ("1", "Oak  Mill"), ("2", " oak mill\t"), ("3", "OAK MILL"), ("4", "Oak-Mill"), ("5", " "), ("6", ""), ("7", None))])
    invoices = frame(spark, "sales_invoice", [
        {"name": "a", "customer": "1", "docstatus": 1, "outstanding_amount": 5, "due_date": "2024-12-01"},
        {"name": "b", "customer": "2", "docstatus": 1, "outstanding_amount": 6, "due_date": "2024-12-30", "custom_grace_days": 2},
        {"name": "c", "customer": "2", "docstatus": 0, "outstanding_amount": 9, "due_date": "2024-01-01"},
        {"name": "d", "customer": "3", "docstatus": 1, "outstanding_amount": -1, "due_date": "2024-01-01"}])
    got = sorted(tuple(r) for r in receivables.namesake_debts(customers, invoices, "2025-01-01").drop("customer_name").collect())
    assert got == [("1", 2, 1, 0, False, D(10)), ("2", 2, 0, 1, True, D(10)), ("3", 2, 0, 1, True, D(10))]
