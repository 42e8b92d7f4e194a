"""Tables bucketed by voucher: reports equal those from plain tables and join without a shuffle."""

import re

import pytest

from ledgerline.operators import daybooks, ledger
from ledgerline.plans import books
from ledgerline.sources.layout import store_by_voucher, stored_books
from ledgerline.sources.tables import Books, frame
from tests.conftest import data_dir, rows_of_spark

PERIOD = ("2024-06-10", "2024-08-05")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("layout")
    spark.sql(f"CREATE DATABASE by_voucher LOCATION '{folder}/catalog'")
    store_by_voucher(Books(spark, data_dir()), "by_voucher", str(folder), 4)
    yield stored_books(spark, "by_voucher", *PERIOD, root=data_dir())
    spark.sql("DROP DATABASE by_voucher CASCADE")


def test_day_books_equal_those_of_plain_tables(spark, stored):
    for book in ("journal", "sales", "purchase"):
        assert rows_of_spark(books.day_book(stored, book, *PERIOD).orderBy("line_no")) == rows_of_spark(
            books.day_book(Books(spark, data_dir()), book, *PERIOD).orderBy("line_no"))


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_postings_join_their_documents_without_a_shuffle(stored, large_tables, capsys):
    rows = daybooks.book_ledger_rows(stored.gl_entry, "sales", *PERIOD, stored.sales_invoice)
    remarks = daybooks.journal_remarks(stored.gl_entry, stored.journal_entry, *PERIOD)
    for joined in (rows, remarks):
        joined.explain("formatted")
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    # Only the three months of the period are read.
    ledger.live_ledger(stored.gl_entry, *PERIOD).collect()
    assert re.search(r"PartitionFilters: \[.*posting_month.*2024-06-01.*2024-08-05", plan)


def test_new_postings_are_added(spark, tmp_path):
    spark.sql(f"CREATE DATABASE added LOCATION '{tmp_path}/catalog'")
    for day in ("2025-01-31", "2025-02-01"):
        rows = frame(spark, "gl_entry", [{"name": day, "voucher_no": "V", "posting_date": day}])
        store_by_voucher(Books(spark).with_table("gl_entry", rows), "added", str(tmp_path), 2, ("gl_entry",))
    assert [r.name for r in stored_books(spark, "added", "2025-02-01").gl_entry.collect()] == ["2025-02-01"]
    assert stored_books(spark, "added").gl_entry.count() == 2
    spark.sql("DROP DATABASE added CASCADE")
