"""Worked cases with small hand-built tables, one per rule that the generated data
does not reach: draft and submitted matches, root postings, remark look-ahead,
page edges, grace fallbacks, payment terms and credit policies."""

from decimal import Decimal

import pytest

from ledgerline.operators import daybooks, receivables, terms
from ledgerline.plans import pnl
from ledgerline.sources.tables import books_from_frames, frame

D = Decimal


# --- profit and loss ---------------------------------------------------------------

def _pnl_books(spark):
    accounts = [
        {"name": "Income"}, {"name": "Direct", "parent_account": "Income"},
        {"name": "Sales", "parent_account": "Direct"},
        {"name": "Expenses"}, {"name": "Rent", "parent_account": "Expenses"},
        {"name": "Assets"}, {"name": "Cash", "parent_account": "Assets"},
    ]
    day = "2025-01-15"

    def gl(name, account, debit=0, credit=0, cancelled=False):
        return {"name": name, "posting_date": day, "account": account, "voucher_type": "Journal Entry",
                "voucher_no": "JV-" + name, "debit": debit, "credit": credit, "is_cancelled": cancelled,
                "company": "C", "creation": day + "T10:00:00"}

    ledger = [gl("g1", "Sales", credit=1000), gl("g2", "Sales", debit=100), gl("g3", "Sales", credit=500, cancelled=True),
              gl("g4", "Rent", debit=300), gl("g5", "Cash", debit=600), gl("g6", "Income", credit=50)]

    def line(name, item, amount, **kw):
        return {"name": name, "idx": 1, "item_code": item, "qty": 1, "amount": amount, **kw}

    deliveries = [{"name": "DN1", "docstatus": 1, "posting_date": day, "customer": "K", "company": "C",
                   "items": [line("l1", "A", 100), line("l2", "A", 200), line("l3", "A", 30), line("l4", "A", 40),
                             line("l5", "A", 7), line("l6", "B", 10), line("l7", "C", 99)]}]

    def inv(name, status, dn_detail):
        return {"name": name, "docstatus": status, "posting_date": day, "customer": "K", "company": "C",
                "items": [line(name + "-1", "A", 1, dn_detail=dn_detail)]}

    invoices = [inv("SI1", 1, "l2"), inv("SI2", 0, "l3"), inv("SI3", 0, "l3"), inv("SI4", 2, "l4"),
                inv("SI5", 0, "l5"), inv("SI6", 1, "l5")]
    receipts = [{"name": "PR1", "docstatus": 1, "posting_date": day, "supplier": "V", "company": "C",
                 "items": [line("r1", "A", 50), line("r2", "A", 60)]},
                {"name": "PR2", "docstatus": 1, "posting_date": day, "supplier": "V", "company": "C",
                 "items": [line("r3", "A", 80)]}]
    purchases = [{"name": "PI1", "docstatus": 1, "posting_date": day, "supplier": "V", "company": "C",
                  "items": [line("p1", "A", 1, purchase_receipt="PR1")]}]
    one = [{"company": "C", "buying_cost_center": "CC1", "selling_cost_center": "CC1"}]
    items = [{"name": "A", "item_code": "A", "item_defaults": one},
             {"name": "B", "item_code": "B", "item_defaults": one + one},
             {"name": "C", "item_code": "C", "item_defaults": []}]

    def sle(item, voucher, date, value, cancelled=False):
        return {"name": f"{item}-{voucher}-{date}", "item_code": item, "voucher_no": voucher, "posting_date": date,
                "stock_value_difference": value, "is_cancelled": cancelled}

    stock = [sle("A", "Opening-1", "2025-03-01", 500), sle("A", "OPENING-2", "2024-06-01", 70, True),
             sle("A", "STE-1", "2024-12-10", 100), sle("A", "STE-2", "2025-01-10", -150),
             sle("A", "STE-3", "2025-02-10", 999), sle("B", "STE-4", "2025-01-10", 20),
             sle("C", "STE-5", "2024-12-10", 5), sle("Z", "STE-6", "2024-12-10", 3)]
    return books_from_frames(
        spark, ledger_account=frame(spark, "ledger_account", accounts), gl_entry=frame(spark, "gl_entry", ledger),
        delivery_note=frame(spark, "delivery_note", deliveries), sales_invoice=frame(spark, "sales_invoice", invoices),
        purchase_receipt=frame(spark, "purchase_receipt", receipts),
        purchase_invoice=frame(spark, "purchase_invoice", purchases), item_master=frame(spark, "item_master", items),
        stock_ledger_entry=frame(spark, "stock_ledger_entry", stock))


def test_pnl_summary_worked_case(spark):
    t = _pnl_books(spark)
    row = pnl.pnl_summary(t, "2025-01-01", "2025-01-31", "Income", "Expenses").collect()[0].asDict()
    assert row == {
        "total_income": D("900.00"), "total_expense": D("300.00"), "profit": D("600.00"),
        "unbilled_deliveries": D("187.00"), "unbilled_receipts": D("80.00"), "opening_stock": D("678.00"),
        "closing_stock": D("495.00"), "adjustment": D("-76.00"), "net": D("524.00"),
    }


def test_statement_layout_worked_case(spark):
    t = _pnl_books(spark)
    rows = pnl.periodic_pnl(t, "2025-01-01", "2025-01-31", "Income", "Expenses").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 15))
    assert [r.line_no for r in rows if r.row_kind == "spacer"] == [3, 7, 12]
    assert [r.label for r in rows[:2]] == ["Sales", "Total Income (Credit)"]
    assert rows[-1].label == "Net Profit And Loss" and rows[-1].balance == D("524.00")


def test_monthly_series_equals_summary_per_month(spark):
    t = _pnl_books(spark)
    series = {r.month.isoformat(): r.asDict() for r in
              pnl.monthly_pnl_series(t, "Income", "Expenses", "2024-12-01", "2025-03-01").collect()}
    assert len(series) == 4
    for month, end in [("2024-12-01", "2024-12-31"), ("2025-01-01", "2025-01-31"), ("2025-03-01", "2025-03-31")]:
        one = pnl.pnl_summary(t, month, end, "Income", "Expenses").collect()[0].asDict()
        got = {k: v for k, v in series[month].items() if k != "month"}
        assert got == one, month


# --- day books --------------------------------------------------------------------

def _journal(spark, remarks, days):
    gl, je = [], []
    for i, (remark, day) in enumerate(zip(remarks, days)):
        voucher = f"JV-{9 - i}"  # numbers fall, so the book's descending order keeps list order per day
        gl.append({"name": f"G{i}", "posting_date": day, "account": "Cash", "voucher_type": "Journal Entry",
                   "voucher_no": voucher, "debit": 1, "credit": 0, "is_cancelled": False, "company": "C",
                   "creation": day + "T00:00:00"})
        je.append({"name": voucher, "user_remark": remark})
    return frame(spark, "gl_entry", gl), frame(spark, "journal_entry", je)


@pytest.mark.parametrize("days", [
    ["2025-01-01"] * 8,
    [f"2025-01-0{i + 1}" for i in range(8)],
    ["2025-01-01", "2025-01-01", "2025-01-02", "2025-01-03", "2025-01-03", "2025-01-05", "2025-01-05", "2025-01-09"],
])
def test_remark_rows_look_ahead_across_days(spark, days):
    gl, je = _journal(spark, ["a", "b", None, "c", "c", "d", "None", "e"], days)
    got = {r.after_posting: r.remark for r in daybooks.journal_remark_rows(gl, je, "2025-01-01", "2025-01-31").collect()}
    assert got == {"G0": "a", "G4": "c"}
    book = daybooks.journal_day_book(gl, je, "2025-01-01", "2025-01-31").orderBy("line_no").collect()
    assert [r.row_kind for r in book] == ["ledger", "remark", "ledger", "ledger", "ledger", "ledger", "remark",
                                          "ledger", "ledger", "ledger", "total"]
    assert [r.line_no for r in book] == list(range(1, 12))


def test_journal_pages(spark):
    n = 60
    gl, je = _journal(spark, [None] * n, ["2025-01-01"] * n)
    pages = {r.line_no: r.page_no for r in daybooks.journal_day_book(gl, je, "2025-01-01", "2025-01-31").collect()}
    assert [pages[29], pages[30], pages[59], pages[60]] == [1, 2, 2, 3]
    gl, je = _journal(spark, [None] * 29, ["2025-01-01"] * 29)
    total = [r for r in daybooks.journal_day_book(gl, je, "2025-01-01", "2025-01-31").collect() if r.row_kind == "total"]
    assert (total[0].line_no, total[0].page_no) == (30, 1)


def test_hot_voucher_shows_its_header_once(spark):
    # One voucher holds most postings, spread over several days and partitions.
    gl, je = [], []
    for i in range(240):
        voucher = "JV-HOT" if i % 4 else f"JV-{i:03d}"
        day = f"2025-01-{1 + i % 3:02d}"
        gl.append({"name": f"G{i:03d}", "posting_date": day, "account": "Cash", "voucher_type": "Journal Entry",
                   "voucher_no": voucher, "debit": 1, "credit": 0, "is_cancelled": False, "company": "C",
                   "creation": day + "T00:00:00"})
    je = [{"name": v, "user_remark": None} for v in {g["voucher_no"] for g in gl}]
    gl_df = frame(spark, "gl_entry", gl).repartition(6)
    book = daybooks.journal_day_book(gl_df, frame(spark, "journal_entry", je), "2025-01-01", "2025-01-31")
    rows = book.orderBy("line_no").collect()
    ledger = [r for r in rows if r.row_kind == "ledger"]
    assert len(ledger) == 240 and rows[-1].row_kind == "total"
    shown = [r.voucher_no for r in ledger if r.voucher_no is not None]
    # Every voucher's header shows exactly once, however many lines the voucher has.
    assert sorted(shown) == sorted(je_row["name"] for je_row in je)


def _invoice_book(spark, n_items=2):
    day = "2025-01-05"

    def g(name, debit, credit):
        return {"name": name, "posting_date": day, "account": "Debtors", "party": "", "voucher_type": "Sales Invoice",
                "voucher_no": "SI-1", "debit": debit, "credit": credit, "is_cancelled": False, "company": "C",
                "creation": day + "T00:00:00"}

    gl = [g("g1", 0, 90), g("g2", 100, 0), g("g3", -10, 0)]
    items = [{"name": f"i{k}", "idx": k, "item_code": f"I{k}", "qty": 1, "rate": 1, "amount": 1}
             for k in range(1, n_items + 1)]
    headers = [{"name": "SI-1", "docstatus": 1, "posting_date": day, "posting_time": "10:00:00.000000",
                "creation": day + "T10:00:00", "is_opening": "No", "items": items}]
    return frame(spark, "gl_entry", gl), frame(spark, "sales_invoice", headers)


def test_invoice_book_row_order_and_totals(spark):
    gl, si = _invoice_book(spark)
    book = daybooks.invoice_day_book(gl, si, "2025-01-01", "2025-01-31", "Sales Invoice").orderBy("line_no").collect()
    assert [r.particular for r in book[:5]] == ["Debtors", "Debtors", "Debtors", "I1", "I2"]
    assert [r.debit for r in book[:3]] == [D("100.00"), D("0.00"), D("-10.00")]
    assert (book[-1].debit, book[-1].credit) == (D("90.00"), D("90.00"))
    inline = daybooks.paged_invoice_book(daybooks.inline_book_lines(
        gl, si, "2025-01-01", "2025-01-31", "Sales Invoice", first_flag="_first_row")).orderBy("line_no").collect()
    assert [(r.row_kind, r.credit, r.particular) for r in inline[:5]] == [
        ("ledger", D("90.00"), "Debtors"), ("item", D("0.00"), "I1"), ("item", D("0.00"), "I2"),
        ("ledger", D("0.00"), "Debtors"), ("ledger", D("0.00"), "Debtors")]
    assert (inline[-1].debit, inline[-1].credit) == (D("90.00"), D("90.00"))


@pytest.mark.parametrize("n_items,total_page", [(37, 2), (36, 1)])
def test_invoice_book_pages(spark, n_items, total_page):
    gl, si = _invoice_book(spark, n_items)
    book = daybooks.invoice_day_book(gl, si, "2025-01-01", "2025-01-31", "Sales Invoice").collect()
    pages = {r.line_no: r.page_no for r in book}
    n = 3 + n_items
    assert pages[n + 1] == total_page
    if n >= 40:
        assert pages[40] == 1 and pages[n + 1] == 2


def test_empty_book_has_no_rows(spark):
    gl, si = _invoice_book(spark)
    assert daybooks.invoice_day_book(gl, si, "2026-01-01", "2026-01-31", "Sales Invoice").count() == 0


# --- overdue gates ------------------------------------------------------------------

GATE_CASES = [
    # due, invoice grace, document grace, return, override -> invoice gate, delivery gate, uniform gate
    ("2025-03-20", None, 0, False, False, ("green", False), ("green", False), ("green", False)),
    ("2025-03-10", 10, 0, False, False, ("orange", False), ("red", False), ("red", True)),
    ("2025-03-10", 9, 30, False, False, ("red", True), ("red", True), ("orange", False)),
    ("2025-03-10", 0, 30, False, False, ("orange", False), ("red", True), ("orange", False)),
    ("2025-03-10", -5, 0, True, False, ("red", False), ("red", True), ("red", False)),
    ("2025-03-10", None, 0, False, True, ("red", False), ("red", False), ("red", False)),
]


def _gate_tables(spark):
    invoices, docs, notes = [], [], []
    for k, (due, grace, doc_grace, ret, override, *_rest) in enumerate(GATE_CASES):
        cust = f"K{k}"
        invoices.append({"name": f"INV{k}", "customer": cust, "docstatus": 1, "outstanding_amount": 10,
                         "due_date": due, "custom_grace_days": grace})
        docs.append({"name": f"DOC{k}", "customer": cust, "docstatus": 0, "outstanding_amount": 0,
                     "due_date": "2025-04-01", "custom_grace_days": doc_grace, "is_return": ret,
                     "custom_disable_overdue_check": override})
        notes.append({"name": f"DOC{k}", "customer": cust, "is_return": ret, "custom_disable_overdue_check": override})
    all_invoices = frame(spark, "sales_invoice", invoices + docs)
    return all_invoices, frame(spark, "sales_invoice", docs), frame(spark, "delivery_note", notes)


def test_gate_policies(spark):
    invoices, docs, notes = _gate_tables(spark)
    as_of = "2025-03-20"
    results = {
        "invoice": receivables.invoice_overdue_gate(docs, invoices, as_of),
        "delivery": receivables.delivery_overdue_gate(notes, invoices, as_of),
        "uniform": receivables.uniform_grace_gate(docs, invoices, as_of),
    }
    got = {k: {r.name: (r.status, r.blocked) for r in v.collect()} for k, v in results.items()}
    for k, case in enumerate(GATE_CASES):
        assert got["invoice"][f"DOC{k}"] == case[5], (k, "invoice")
        assert got["delivery"][f"DOC{k}"] == case[6], (k, "delivery")
        assert got["uniform"][f"DOC{k}"] == case[7], (k, "uniform")


def test_gate_counts_add_up_and_null_customer(spark):
    invoices, docs, _ = _gate_tables(spark)
    extra = frame(spark, "sales_invoice", [{"name": "NOBODY", "customer": None, "docstatus": 0}])
    out = receivables.invoice_overdue_gate(docs.unionByName(extra), invoices, "2025-03-20").collect()
    for r in out:
        assert r.overdue_count == r.beyond_count + r.within_count
    nobody = [r for r in out if r.name == "NOBODY"][0]
    assert (nobody.overdue_count, nobody.status, nobody.blocked) == (0, None, False)


def test_gate_fallback_grace_matches_pairwise_count(spark):
    """Many documents of one customer with different graces against many invoices:
    the threshold count equals counting every document-invoice pair."""
    invoices = [{"name": f"I{i}", "customer": "HOT", "docstatus": 1, "outstanding_amount": 1,
                 "due_date": f"2025-0{1 + i % 3}-{10 + i % 15:02d}", "custom_grace_days": [None, 0, 5, -1, 20][i % 5]}
                for i in range(60)]
    docs = [{"name": f"D{j}", "customer": "HOT", "docstatus": 0, "custom_grace_days": [None, 0, 3, 10, 40, 90][j % 6]}
            for j in range(18)]
    inv_df = frame(spark, "sales_invoice", invoices)
    got = {r.name: (r.overdue_count, r.beyond_count) for r in
           receivables.invoice_overdue_gate(frame(spark, "sales_invoice", docs), inv_df, "2025-04-01").collect()}
    import datetime
    as_of = datetime.date(2025, 4, 1)
    for d in docs:
        fallback = d["custom_grace_days"] if (d["custom_grace_days"] or 0) > 0 else 0
        n = b = 0
        for i in invoices:
            due = datetime.date.fromisoformat(i["due_date"])
            if due < as_of:
                n += 1
                g = i["custom_grace_days"] if (i["custom_grace_days"] or 0) > 0 else fallback
                b += as_of > due + datetime.timedelta(days=g)
        assert got[d["name"]] == (n, b)


# --- payment terms ---------------------------------------------------------------------

def test_assign_payment_terms_cases(spark):
    def inv(name, status=0, item="A", manual=False, ret=False, lines=True):
        return {"name": name, "docstatus": status, "payment_terms_template": "OLD", "custom_grace_days": 3,
                "custom_manual_payment_terms": manual, "is_return": ret,
                "items": [{"name": name + "-1", "idx": 1, "item_code": item}] if lines else []}

    invoices = frame(spark, "sales_invoice", [
        inv("S1"), inv("S2", manual=True), inv("S3", ret=True), inv("S4", item="N"), inv("S5", item="G"),
        inv("S6", status=1), inv("S7", lines=False)])
    items = frame(spark, "item_master", [{"name": "A", "item_code": "A", "item_group": "NET"},
                                         {"name": "N", "item_code": "N", "item_group": "BARE"},
                                         {"name": "G", "item_code": "G", "item_group": None}])
    groups = frame(spark, "item_group", [{"name": "NET", "custom_payment_terms_template": "NET30", "custom_grace_days": 7},
                                         {"name": "BARE"}])
    out = {r.name: (r.payment_terms_template, r.custom_grace_days) for r in
           terms.assign_payment_terms(invoices, items, groups).collect()}
    assert out == {"S1": ("NET30", 7), "S2": ("OLD", 7), "S3": ("OLD", 7), "S4": ("OLD", None), "S5": ("OLD", 3),
                   "S6": ("OLD", 3), "S7": ("OLD", 3)}
    cleared = {r.name: (r.payment_terms_template, r.custom_grace_days) for r in
               terms.assign_payment_terms(invoices, items, groups, clear_if_empty=True).collect()}
    assert cleared["S7"] == (None, None)
    once = terms.assign_payment_terms(invoices, items, groups)
    twice = terms.assign_payment_terms(once.drop("changed"), items, groups)
    assert sorted(map(tuple, once.drop("changed").collect())) == sorted(map(tuple, twice.drop("changed").collect()))
    assert twice.filter("changed").count() == 0


# --- credit --------------------------------------------------------------------------------

CREDIT_CASES = [
    # company limit, global limit, bypass, amount, return -> (checked, C4 breach), C8 breach
    (1000, None, True, 200, False, (True, False), False),
    (1000, None, True, 201, False, (True, True), True),
    (1000, None, False, 200, False, (True, True), False),
    (0, 900, False, 200, False, (True, True), True),
    (0, None, False, 5000, False, (True, False), False),
    (500, None, False, -100, True, (False, False), True),
]


def test_first_item_ignores_empty_codes_order(spark):
    invoices = frame(spark, "sales_invoice", [
        {"name": "S1", "items": [{"name": "b", "idx": 2, "item_code": "X"}, {"name": "a", "idx": 1, "item_code": ""}]},
        {"name": "S2", "items": []}])
    rows = terms.first_item(invoices).collect()
    assert [(r.invoice, r.line, r.idx, r.item_code) for r in rows] == [("S1", "a", 1, "")]


def test_default_periods():
    from ledgerline.plans.periods import report_period
    import datetime as dt
    assert report_period("sales_day_book", None, None, "2025-02-17") == (dt.date(2025, 2, 1), dt.date(2025, 2, 17))
    assert report_period("journal_day_book", None, None, "2025-02-17") == (dt.date(2025, 2, 17),) * 2
    assert report_period("purchase_broker_register", None, None, "2025-02-17") == (
        dt.date(2024, 4, 1), dt.date(2025, 3, 31))
    assert report_period("purchase_day_book") == (None, None)
    with pytest.raises(ValueError):
        report_period("periodic_pnl", "2025-01-01", None)
