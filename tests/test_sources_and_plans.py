"""Typed loading, validation, stored positions, display texts, page rendering and
properties of the physical plans."""

import datetime
import html
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions.text import html_text, money_text, quantity_text
from ledgerline.plans import render
from ledgerline.session import materialize
from ledgerline.sources.tables import MissingColumnError, conform, frame, SCHEMAS
from ledgerline.sources.validate import classify_rows, load_and_validate, split_rows
from tests.conftest import data_dir


def test_stock_positions_follow_stored_order(spark):
    got = jobs.stock_entry_tags(spark, data_dir()).orderBy("position").select("position", "name").collect()
    names = pq.read_table(os.path.join(data_dir(), "stock_ledger_entry.parquet"), columns=["name"]).column(0).to_pylist()
    assert [r.position for r in got] == list(range(1, len(names) + 1))
    assert [r.name for r in got] == names


def test_stock_tags(spark):
    tags = {r.tag for r in jobs.stock_entry_tags(spark, data_dir()).select("tag").distinct().collect()}
    assert tags == {"opening", "prior", "period", "later"}


def test_missing_declared_column_is_rejected(spark):
    df = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(MissingColumnError):
        conform(df, SCHEMAS["gl_entry"], "gl_entry")


def test_load_and_validate_counts_and_quarantine(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r.table_name: r for r in load_and_validate(spark, root, out).collect()}
    assert set(counts) == set(SCHEMAS)
    for r in counts.values():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined
    sle = spark.read.parquet(os.path.join(out, "loaded", "stock_ledger_entry"))
    assert sle.count() == sle.distinct().count()
    names = sle.groupBy("name").count().filter("count > 1").count()
    assert names == 0
    bad = spark.read.parquet(os.path.join(out, "quarantine", "stock_ledger_entry"))
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "null_name", "conflicting_name", "verbatim_repeat"}


def test_money_and_quantity_text(spark):
    df = spark.createDataFrame([(1234567.8, 2.34567), (-500.0, None), (None, 1.0)], "m double, q double").select(
        F.col("m").cast("decimal(18,2)").alias("m"), F.col("q").cast("decimal(18,6)").alias("q"))
    rows = df.select(money_text("m", "₹").alias("m"), money_text("m", grouping="western").alias("w"),
                     quantity_text("q").alias("q")).collect()
    assert [r.m for r in rows] == ["₹ 12,34,567.80", "₹ -500.00", ""]
    assert [r.w for r in rows] == ["1,234,567.80", "-500.00", ""]
    assert [r.q for r in rows] == ["2.346", "", "1.000"]


def test_html_escaping(spark):
    # Made-up cell text with markup characters.
    df = spark.createDataFrame([("<b>Tom & 'Jerry'</b>",), (None,)], "t string")
    assert [r.h for r in df.select(html_text("t").alias("h")).collect()] == [
        "&lt;b&gt;Tom &amp; &#x27;Jerry&#x27;&lt;/b&gt;", ""]


def test_rendered_pages(spark):
    book = jobs.journal_day_book(spark, data_dir())
    pages = render.render_pages(book, "Journal").collect()
    n_pages = book.agg(F.max("page_no")).collect()[0][0]
    assert sorted(r.page_no for r in pages) == list(range(1, n_pages + 1))
    assert all(r.html.count("<th>") == 6 for r in pages)
    empty = render.render_pages(book.filter(F.lit(False)), "Journal").collect()
    assert len(empty) == 1 and "No data" in empty[0].html


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["periodic_pnl_statement", "sales_day_book", "journal_day_book",
                                  "invoice_overdue_gate", "delivery_credit_check", "purchase_broker_register"])
def test_batch_plans_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir()))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_period_filter_reaches_the_scan(spark):
    plan = _plan(jobs.account_totals(spark, data_dir()))
    assert "PushedFilters" in plan and "posting_date" in plan.split("PushedFilters")[1][:400]
    assert "ReadSchema: struct<posting_date:date,account:string,debit:decimal(18,2),credit:decimal(18,2)" in plan \
        or "ReadSchema: struct<posting_date:date,account:string,debit" in plan


def test_hot_name_copies_keep_exactly_one(spark):
    # One name repeated verbatim across every input partition, beside ordinary rows,
    # a name whose rows differ, and a null name.
    day = "2025-01-02"

    def entry(name, qty=1):
        return {"name": name, "item_code": "A", "voucher_no": "STE-1", "posting_date": day, "actual_qty": qty,
                "is_cancelled": False}

    rows = [entry("HOT") for _ in range(400)] + [entry(f"N{i}") for i in range(50)]
    rows += [entry("TWIN"), entry("TWIN"), entry("MIXED", 1), entry("MIXED", 2), entry(None)]
    df = frame(spark, "stock_ledger_entry", rows).repartition(7)
    got = classify_rows(df, "stock_ledger_entry").groupBy("name", "reason").count().collect()
    counts = {(r["name"], r["reason"]): r["count"] for r in got}
    assert counts[("HOT", None)] == 1 and counts[("HOT", "verbatim_repeat")] == 399
    assert counts[("TWIN", None)] == 1 and counts[("TWIN", "verbatim_repeat")] == 1
    assert counts[("MIXED", "conflicting_name")] == 2 and counts[(None, "null_name")] == 1
    assert sum(c for (n, r), c in counts.items() if n and n.startswith("N") and r is None) == 50


def test_rows_alone_with_their_name_are_loaded_without_a_shuffle(spark):
    # Made-up entries: two copies, two that differ, one without a name, and the rest sound.
    rows = [{"name": name, "item_code": "A", "actual_qty": qty} for name, qty in
            [("TWIN", 1), ("TWIN", 1), ("MIXED", 1), ("MIXED", 2), (None, 1), *((f"N{i}", i) for i in range(50))]]
    df = frame(spark, "stock_ledger_entry", rows)
    loaded, bad = split_rows(df, "stock_ledger_entry")
    assert sorted(r.name for r in loaded.collect()) == sorted(["TWIN", *(f"N{i}" for i in range(50))])
    assert sorted((str(r.name), r.reason) for r in bad.collect()) == [
        ("MIXED", "conflicting_name"), ("MIXED", "conflicting_name"), ("None", "null_name"), ("TWIN", "verbatim_repeat")]
    alone, _ = split_rows(df.filter(F.col("name").startswith("N")), "sales_order")
    # The plan's first branch holds the sound rows.
    sound = _plan(alone).split("\n   +- ")[0]
    assert "LeftAnti" in sound and "hashpartitioning" not in sound


def test_load_and_validate_never_overwrites(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="load-")
    load_and_validate(spark, root, out, tables=("item_group",)).collect()
    with pytest.raises(Exception):
        load_and_validate(spark, root, out, tables=("item_group",)).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_tags_equal_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stored = pq.read_table(os.path.join(folder, "stock_ledger_entry.parquet"),
                           columns=["name", "voucher_no", "posting_date"]).to_pylist()
    start, end = datetime.date.fromisoformat(jobs.FROM_DATE), datetime.date.fromisoformat(jobs.TO_DATE)

    def tag(row):
        if row["voucher_no"] is not None and "opening" in row["voucher_no"].lower():
            return "opening"
        day = row["posting_date"]
        if day is None:
            return None
        return "prior" if day < start else "period" if day <= end else "later"

    want = [(i + 1, r["name"], tag(r)) for i, r in enumerate(stored)]
    got = [tuple(r) for r in jobs.stock_entry_tags(spark, folder).orderBy("position").collect()]
    assert got == want


def _indian(value, decimals=2):
    q = Decimal(value).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    sign = "-" if q < 0 else ""
    whole, _, frac = f"{abs(q):f}".partition(".")
    if len(whole) > 3:
        head, tail = whole[:-3], whole[-3:]
        groups = []
        while len(head) > 2:
            groups.insert(0, head[-2:])
            head = head[:-2]
        whole = ",".join([head] + groups + [tail]) if head else ",".join(groups + [tail])
    return sign + whole + ("." + frac if frac else "")


def _python_cell(name, value, dtype):
    if value is None:
        return ""
    if name in ("debit", "credit", "amount"):
        return "₹ " + _indian(value)
    if name in ("qty", "rate"):
        return f"{Decimal(value).quantize(Decimal('0.001'), rounding=ROUND_HALF_UP):f}"
    if dtype == "date":
        return value.strftime("%d-%m-%Y")
    return html.escape(str(value), quote=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_display_cells_equal_python_formatting(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    book = materialize(jobs.sales_day_book(spark, folder), "display-book")
    types = dict(book.dtypes)
    cells = {r["line_no"]: r for r in render.display_cells(book, "₹").collect()}
    rows = book.collect()
    assert len(rows) == len(cells) > 0
    for r in rows:
        shown = cells[r["line_no"]]
        for c in book.columns:
            if c in ("line_no", "page_no", "row_kind"):
                continue
            assert shown[c] == _python_cell(c, r[c], types[c]), (c, r[c], shown[c])


def test_indian_grouping_edges(spark):
    values = ["0", "7.5", "999.99", "1000", "-1234567.891", "12345678901.005", "-0.004", "100000"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("decimal(20,3)").alias("v"))
    got = [r.t for r in df.select(money_text("v").alias("t")).collect()]
    assert got == [_indian(Decimal(v)) for v in values]
    assert got[6] == "0.00"
    western = [r.t for r in df.select(money_text("v", grouping="western").alias("t")).collect()]
    rounded = [Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
    assert western == [f"{q.copy_abs() if q == 0 else q:,.2f}" for q in rounded]


class _TableRows(HTMLParser):
    """Rows of an HTML table as (class, [cell texts]), entities kept as written."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.rows, self.heads, self._cell = [], [], None

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append((dict(attrs).get("class"), []))
        elif tag in ("td", "th"):
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            text = "".join(self._cell)
            (self.rows[-1][1] if tag == "td" else self.heads).append(text)
            self._cell = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def handle_entityref(self, name):
        if self._cell is not None:
            self._cell.append(f"&{name};")

    def handle_charref(self, name):
        if self._cell is not None:
            self._cell.append(f"&#{name};")


def test_rendered_pages_round_trip_to_cells(spark):
    book = materialize(jobs.journal_day_book(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")), "pages-book")
    cells = render.display_cells(book, "₹")
    cols = [c for c in cells.columns if c not in ("line_no", "page_no", "row_kind")]
    want = {}
    for r in cells.orderBy("line_no").collect():
        want.setdefault(r["page_no"], []).append((r["row_kind"], [r[c] for c in cols]))
    pages = render.render_pages(book, "Journal", "₹").collect()
    assert sorted(p.page_no for p in pages) == sorted(want)
    for p in pages:
        parsed = _TableRows()
        parsed.feed(p.html)
        assert parsed.heads == [c.replace("_", " ").title() for c in cols]
        assert [(k, v) for k, v in parsed.rows if k] == want[p.page_no]


@pytest.mark.parametrize("name", ["journal_day_book", "sales_day_book", "purchase_day_book", "sales_day_book_inline",
                                  "invoice_overdue_gate", "delivery_overdue_gate", "overdue_digest",
                                  "delivery_credit_check", "item_stock_balances", "purchase_broker_register"])
def test_single_partition_steps_see_only_aggregates(spark, name):
    """Fact rows never meet in one task: whatever is gathered into a single partition
    (book totals, per-partition row counts for numbering) is aggregated map-side first."""
    lines = _plan(getattr(jobs, name)(spark, data_dir())).splitlines()
    feeds = [lines[i + 1].strip().lstrip(":+- ").lstrip("*(0123456789) ")
             for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert all(f.startswith(("HashAggregate", "ObjectHashAggregate")) for f in feeds), feeds
