"""Typed loading, validation, reruns and restarts on small hand-made rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import receivables
from ledgerline.sources.tables import SCHEMAS, MissingColumnError, conform, frame, read_table, table_path
from ledgerline.sources.validate import classify_rows
from tests.conftest import data_dir, rows_of_spark, sort_key


@pytest.mark.parametrize("table,a,b", [("gl_entry", "debit", "credit"), ("stock_ledger_entry", "actual_qty", "stock_value_difference")])
def test_rows_that_differ_in_which_column_is_null_conflict(spark, table, a, b):
    rows = frame(spark, table, [{"name": "X", a: 5}, {"name": "X", b: 5}])
    assert [r.reason for r in classify_rows(rows, table).collect()] == ["conflicting_name"] * 2


def test_nested_fields_are_taken_by_name(spark):
    items = "array<struct<amount:decimal(18,2),name:string,idx:int,item_code:string,qty:int,uom:string,rate:int,against_sales_order:string,cost_center:string>>"
    full = frame(spark, "delivery_note", [{"name": "D"}])
    stored = full.drop("items").selectExpr("*", f"from_json('[{{\"amount\":7.5,\"name\":\"L\",\"item_code\":\"I\",\"cost_center\":\"C\"}}]', '{items}') AS items")
    line = conform(stored, SCHEMAS["delivery_note"]).first()["items"][0]
    assert (line["name"], line["item_code"], float(line["amount"]), line["cost_center"]) == ("L", "I", 7.5, "C")
    short = full.drop("items").selectExpr("*", "array(named_struct('name', 'L')) AS items")
    with pytest.raises(MissingColumnError):
        conform(short, SCHEMAS["delivery_note"])


def test_missing_column_is_an_error(spark, tmp_path):
    frame(spark, "gl_entry", [{"name": "G"}]).drop("is_cancelled").write.parquet(str(tmp_path / "gl_entry.parquet"))
    with pytest.raises(MissingColumnError, match="is_cancelled"):
        read_table(spark, str(tmp_path), "gl_entry")


def test_remote_roots_have_one_path():
    assert table_path("s3a://bucket/books", "gl_entry") == "s3a://bucket/books/gl_entry.parquet"


STREAMS = [
    (jobs.invoice_stream_gate, "sales_invoice", ["customer_master", "item_master", "item_group"]),
    (jobs.stock_movement_stream, "stock_ledger_entry", []),
]


@pytest.mark.parametrize("job,table,others", STREAMS)
def test_stream_job_goes_on_where_it_stopped(spark, tmp_path, job, table, others):
    """The second half of a table arrives after the first run has ended."""
    root, run = tmp_path / "books", str(tmp_path / "run")
    for name in others:
        read_table(spark, data_dir("sf0.001"), name).write.parquet(str(root / f"{name}.parquet"))
    first, second = read_table(spark, data_dir("sf0.001"), table).randomSplit([0.5, 0.5], seed=1)
    first.coalesce(1).write.parquet(str(root / f"{table}.parquet"))
    before = job(spark, str(root), run).count()
    second.coalesce(1).write.mode("append").parquet(str(root / f"{table}.parquet"))
    resumed = rows_of_spark(job(spark, str(root), run))
    again = rows_of_spark(job(spark, str(root), run))
    assert 0 < before <= len(resumed) and sorted(resumed, key=sort_key) == sorted(again, key=sort_key)
    keys = read_table(spark, str(root), table).select("name" if table == "sales_invoice" else "item_code").distinct().count()
    assert len(resumed) == keys


def test_notice_items_and_aging_by_hand(spark):
    day = datetime.date.fromisoformat
    rows = [
        {"name": "A", "customer": "C1", "due_date": "2024-12-30", "custom_grace_days": 2, "outstanding_amount": 10},
        {"name": "B", "customer": "C1", "due_date": "2024-11-01", "custom_grace_days": -3, "outstanding_amount": 20},
        {"name": "C", "customer": "C1", "due_date": None, "outstanding_amount": 5},
        {"name": "D", "customer": "", "due_date": "2024-09-01", "outstanding_amount": 7},
        {"name": "E", "customer": "C1", "due_date": "2025-01-01", "outstanding_amount": 1},
    ]
    invoices = frame(spark, "sales_invoice", [{"docstatus": 1, "company": "H", **r} for r in rows])
    customers = frame(spark, "customer_master", [{"name": "C1", "customer_name": "One"}])
    items = [tuple(r) for r in receivables.overdue_notice_items(invoices, customers, "2025-01-01").orderBy("line_no").collect()]
    assert [(*r[:4], float(r[4]), *r[5:]) for r in items] == [
        ("C1", 1, "One", "B", 20.0, day("2024-11-01"), 0, day("2024-11-01"), True),
        ("C1", 2, "One", "A", 10.0, day("2024-12-30"), 2, day("2025-01-01"), False)]
    aged = {r.customer: [float(x) for x in r[2:]] for r in receivables.receivables_aging(invoices, "2025-01-01").collect()}
    assert aged == {"C1": [6, 10, 0, 20, 0, 36, 20], "": [0, 0, 0, 0, 7, 7, 7]}


def test_notice_items_of_one_customer_are_numbered_in_several_tasks(spark):
    rows = [{"name": f"I{i:04}", "customer": "C1", "docstatus": 1, "due_date": f"2024-{i % 12 + 1:02}-01", "outstanding_amount": 1} for i in range(600)]
    customers = F.broadcast(frame(spark, "customer_master", [{"name": "C1", "customer_name": "One"}]))
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        items = receivables.overdue_notice_items(frame(spark, "sales_invoice", rows), customers, "2025-01-01")
        found = items.select("line_no", "due_date", "invoice", F.spark_partition_id().alias("task")).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert [r.line_no for r in found] == list(range(1, 601)) and len({r.task for r in found}) > 1
    assert [r.invoice for r in found] == [r.invoice for r in sorted(found, key=lambda r: (r.due_date, r.invoice))]


def test_notices_add_up_to_the_digest(spark):
    root = data_dir()
    items = jobs.overdue_notice_items(spark, root).groupBy("customer").count().withColumnRenamed("count", "n")
    digest = jobs.overdue_digest(spark, root).select("customer", "invoice_count")
    assert os.path.isdir(root) and digest.join(items, "customer", "full").where("n is distinct from invoice_count").count() == 0
