"""Stream jobs called again after their tables have changed equal their batch jobs.

All rows that are added or changed here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.sources.tables import frame, read_table
from ledgerline.streaming import aggregates
from tests.conftest import data_dir, rows_of_spark, sort_key

TABLES = ["sales_invoice", "delivery_note", "sales_order", "customer_master", "item_master", "item_group", "gl_entry", "stock_ledger_entry"]


def same(got, want):
    assert sorted(rows_of_spark(got.select(*want.columns)), key=sort_key) == sorted(rows_of_spark(want), key=sort_key)


@pytest.fixture
def books(spark, tmp_path):
    """A writable copy of the smallest books."""
    root = tmp_path / "books"
    for table in TABLES:
        read_table(spark, data_dir("sf0.001"), table).coalesce(2).write.parquet(str(root / f"{table}.parquet"))
    return str(root)


def add(spark, root, table, rows):
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def rewrite(spark, root, table, rows):
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{table}.parquet"))


@pytest.mark.parametrize("job,table,totals", [
    (jobs.ledger_stream_account_totals, "gl_entry", aggregates.account_day_totals),
    (jobs.stock_movement_stream, "stock_ledger_entry", aggregates.item_stock_totals),
])
def test_totals_follow_a_rewritten_table(spark, books, tmp_path, job, table, totals):
    run, path = str(tmp_path / "run"), os.path.join(books, f"{table}.parquet")
    check = lambda: same(job(spark, books, run), totals(read_table(spark, books, table)))
    check()
    check()
    # Compacted: other files with the same rows, and one row more.
    rows = read_table(spark, books, table)
    rewrite(spark, books, table, rows.unionByName(rows.limit(1)))
    check()
    assert os.listdir(run).count("part-0") == 1 and "part-1" not in os.listdir(run)
    # The same file name with other contents.
    name = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    other = str(tmp_path / "other")
    read_table(spark, books, table).limit(5).coalesce(1).write.parquet(other)
    written = next(f for f in os.listdir(other) if f.endswith(".parquet"))
    os.remove(os.path.join(path, f".{name}.crc"))
    os.replace(os.path.join(other, written), os.path.join(path, name))
    os.utime(os.path.join(path, name), (2e9, 2e9))
    spark.catalog.refreshByPath(path)
    check()


def test_a_run_without_news_decides_nothing(spark, books, tmp_path):
    run = tmp_path / "run"
    first = rows_of_spark(jobs.order_stream_warning(spark, books, str(run)))
    again = rows_of_spark(jobs.order_stream_warning(spark, books, str(run)))
    assert sorted(first, key=sort_key) == sorted(again, key=sort_key)
    assert len([d for d in os.listdir(run / "part-0" / "out") if d.startswith("run=")]) == 1


def test_alerts_across_runs_follow_the_list(spark, tmp_path):
    """An invoice that is edited while overdue is no news; a second overdue one is."""
    root, run = str(tmp_path / "books"), str(tmp_path / "run")
    row = lambda name, day, owed: {"name": name, "customer": "C", "docstatus": 1, "due_date": "2024-05-01", "outstanding_amount": owed, "creation": f"2024-04-{day:02}T00:00:00"}
    for batch in ([row("B", 1, 0), row("C", 2, 0)], [row("D", 3, 5)], [row("D", 3, 4), row("E", 4, 0)], [row("A", 5, 1), row("F", 6, 1)]):
        add(spark, root, "sales_invoice", batch)
        found = jobs.overdue_alert_changes(spark, root, run)
    assert [(r.invoice, r.fingerprint) for r in found.orderBy("notice_time").collect()] == [("B", "C|"), ("D", "C|D"), ("A", "C|A,D"), ("F", "C|A,D,F")]


def test_alerts_of_a_large_customer_are_stored_without_their_lists(spark, tmp_path):
    """Lists of n invoices in n notices are long to read but must not fill the working folder."""
    root, run, n = str(tmp_path / "books"), tmp_path / "run", 1200
    names = [f"{i * 7919 % n:04}-{os.urandom(8).hex()}" for i in range(n)]
    add(spark, root, "sales_invoice", [
        {"name": name, "customer": "C", "docstatus": 1, "due_date": "2024-05-01", "outstanding_amount": 1, "creation": f"2024-04-01T{i // 60:02}:{i % 60:02}:00"}
        for i, name in enumerate(names)])
    found = {r.invoice: r.fingerprint for r in jobs.overdue_alert_changes(spark, root, str(run)).collect()}
    assert found == {name: "C|" + ",".join(sorted(names[: i + 1])) for i, name in enumerate(names)}
    assert sum(f.stat().st_size for f in run.rglob("*.parquet")) < 200_000
