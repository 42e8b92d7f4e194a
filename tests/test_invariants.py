"""Invariants that hold whatever the data: gap-free numbering, book totals, one decision per
document, counts that add up, and results independent of the partition count."""

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import terms
from ledgerline.operators.numbering import number_rows
from ledgerline.sources.tables import Books
from tests.conftest import data_dir, rows_of_spark, sort_key


@pytest.mark.parametrize("name", ["journal_day_book", "sales_day_book", "purchase_day_book",
                                  "sales_day_book_inline", "purchase_broker_register", "periodic_pnl_statement"])
def test_line_numbers_have_no_gaps(spark, name):
    df = getattr(jobs, name)(spark, data_dir())
    n, lo, hi, distinct = df.agg(F.count(F.lit(1)), F.min("line_no"), F.max("line_no"),
                                 F.count_distinct("line_no")).collect()[0]
    assert (lo, hi, distinct) == (1, n, n)


@pytest.mark.parametrize("name,table", [("invoice_overdue_gate", "sales_invoice"),
                                        ("delivery_overdue_gate", "delivery_note"),
                                        ("delivery_credit_check", "delivery_note"),
                                        ("order_overdue_warning", "sales_order")])
def test_one_decision_per_document(spark, name, table):
    df = getattr(jobs, name)(spark, data_dir())
    docs = spark.read.parquet(f"{data_dir()}/{table}.parquet")
    assert df.count() == df.select("name").distinct().count() == docs.count()


def test_gate_counts_add_up(spark):
    df = jobs.invoice_overdue_gate(spark, data_dir())
    assert df.filter(F.col("overdue_count") != F.col("beyond_count") + F.col("within_count")).count() == 0


@pytest.mark.parametrize("name", ["journal_day_book", "sales_day_book", "invoice_overdue_gate", "monthly_pnl_series"])
def test_partition_count_changes_nothing(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(rows_of_spark(getattr(jobs, name)(spark, data_dir())), key=sort_key))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["journal_day_book", "sales_day_book", "purchase_day_book", "sales_day_book_inline"])
def test_book_total_equals_its_ledger_rows(spark, name):
    df = getattr(jobs, name)(spark, data_dir())
    sums = df.filter(F.col("row_kind") == "ledger").agg(F.sum("debit"), F.sum("credit")).collect()[0]
    totals = df.filter(F.col("row_kind") == "total").select("line_no", "debit", "credit").collect()
    assert len(totals) == 1
    assert (totals[0].debit, totals[0].credit) == (sums[0], sums[1])
    assert totals[0].line_no == df.agg(F.max("line_no")).collect()[0][0]


def test_assigning_payment_terms_twice_changes_nothing_more(spark):
    t = Books(spark, data_dir())
    once = terms.assign_payment_terms(t.sales_invoice, t.item_master, t.item_group)
    assert once.count() == t.sales_invoice.count()
    twice = terms.assign_payment_terms(once.drop("changed"), t.item_master, t.item_group)
    assert twice.filter("changed").count() == 0


def test_numbering_splits_a_hot_key_and_matches_python_order(spark):
    # 900 of 1000 rows share one day; the name breaks ties, and some names are null.
    rows = [("2025-01-01" if i % 10 else f"2025-01-{2 + i % 7:02d}", None if i % 97 == 0 else f"N{i:04d}", i)
            for i in range(1000)]
    df = spark.createDataFrame(rows, "day string, name string, id int").repartition(5)
    order = [F.col("day"), F.col("name").asc_nulls_first(), F.col("id")]
    got = [(r.line_no, r.id) for r in number_rows(df, order, partitions=6).collect()]
    want = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    assert sorted(got) == [(i + 1, r[2]) for i, r in enumerate(want)]
