"""Decision histories and late postings over streams, against checks of every moment.

All saves, postings and invoices are made up for the tests.
"""

import datetime
import random

from pyspark.sql import functions as F
from ledgerline.sources.tables import frame
from ledgerline.streaming.history import late_postings

DAY = datetime.timedelta(days=1)
SAVES = "name string, saved_at timestamp_ntz, customer string, docstatus int, outstanding_amount int, due_date date, custom_grace_days int, custom_disable_overdue_check boolean, is_return boolean"


def decide(saves, name, moment):
    """The gate over the latest saves at a moment."""
    latest = {}
    for s in sorted((s for s in saves if s["saved_at"] <= moment), key=lambda s: s["saved_at"]):
        latest[s["name"]] = s
    doc, today = latest[name], moment.date()
    if doc["customer"] is None:
        return None, False
    positive = lambda *days: next((d for d in days if d is not None and d > 0), 0)
    owed = [s for s in latest.values() if s["customer"] == doc["customer"] and s["docstatus"] == 1 and s["outstanding_amount"] > 0 and s["due_date"] is not None and s["due_date"] < today]
    beyond = any(today > s["due_date"] + DAY * positive(s["custom_grace_days"], doc["custom_grace_days"]) for s in owed)
    return ("red" if beyond else "orange" if owed else "green"), beyond and not (doc["custom_disable_overdue_check"] or doc["is_return"] or False)


def expected(saves, until):
    midnights = [datetime.datetime(2024, 1, 1) + DAY * i for i in range(80)]
    found = set()
    for name in {s["name"] for s in saves}:
        begin, before = min(s["saved_at"] for s in saves if s["name"] == name), ()
        for moment in sorted({begin, *(m for m in [*midnights, *(s["saved_at"] for s in saves)] if begin < m < until)}):
            if moment < until and (now := decide(saves, name, moment)) != before:
                found.add((name, moment, *now))
                before = now
    return found


def made_up_saves():
    pick = random.Random(4)
    saves = []
    for i in range(30):
        customer = pick.choice(["A", "B", "C", None])
        for when in sorted(pick.sample(range(24 * 50), pick.randint(1, 4))):
            # Hours only, so that some saves fall on midnight or on one moment.
            saves.append({
                "name": f"I{i:02}", "saved_at": datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=when // 6 * 6), "customer": pick.choice([customer] * 9 + ["B"]),
                "docstatus": pick.choice([0, 1, 1, 1, 2]), "outstanding_amount": pick.choice([0, 0, 5]), "due_date": pick.choice([None, *(datetime.date(2024, 1, 3) + DAY * d for d in range(0, 45, 4))]),
                "custom_grace_days": pick.choice([None, -1, 0, 3, 10]), "custom_disable_overdue_check": pick.choice([None, False, True]), "is_return": pick.choice([None, False, False, True])})
    return list({(s["name"], s["saved_at"]): s for s in saves}.values())


def test_register_of_years(spark):
    from ledgerline.operators.purchasing import broker_register, register_by_year

    line = lambda idx: {"name": f"L{idx}", "idx": idx, "item_code": "I", "qty": 1, "rate": 1, "amount": 1}
    rows = [{"name": n, "docstatus": 1, "posting_date": day, "items": [line(1), line(2)]} for n, day in (("A", "2024-03-31"), ("B", "2024-04-01"), ("C", "2024-12-31"), ("D", "2020-01-01"))]
    invoices = frame(spark, "purchase_invoice", rows)
    years = frame(spark, "fiscal_year", [{"name": "long", "year_start_date": "2023-01-01", "year_end_date": "2024-04-01"}, {"name": "short", "year_start_date": "2024-04-01", "year_end_date": "2024-12-31"}])
    got = [(r.fiscal_year, r.line_no, r.purchase_invoice) for r in register_by_year(invoices, years).orderBy(F.col("fiscal_year"), "line_no").collect()]
    assert got == [(None, 1, "D"), (None, 2, "D"), ("long", 1, "B"), ("long", 2, "B"), ("long", 3, "A"), ("long", 4, "A"), ("short", 1, "C"), ("short", 2, "C"), ("short", 3, "B"), ("short", 4, "B")]
    default = broker_register(invoices, as_of="2024-06-01", fiscal_years=years).orderBy("line_no").collect()
    assert [r.purchase_invoice for r in default] == ["C", "C", "B", "B"]
