"""Statements from stored monthly sums equal those from all rows. Added postings are made up for the tests."""

import datetime
import os

import pytest

from ledgerline import jobs
from ledgerline.plans import months, pnl
from ledgerline.sources.tables import Books, frame, read_table
from tests.conftest import data_dir, rows_of_spark

ROOTS = (jobs.INCOME_ROOT, jobs.EXPENSE_ROOT)


def test_part_months():
    day = datetime.date.fromisoformat
    assert months.part_months(day("2024-02-01"), day("2024-02-29")) == []
    assert months.part_months(day("2024-02-02"), day("2024-02-28")) == [(day("2024-02-01"), day("2024-02-29"))]
    assert months.part_months(day("2023-12-31"), day("2025-01-01")) == [(day("2023-12-01"), day("2023-12-31")), (day("2025-01-01"), day("2025-01-31"))]


@pytest.fixture(scope="module")
def summed(spark, tmp_path_factory):
    t = Books(spark, data_dir())
    return t, months.stored_months(t, str(tmp_path_factory.mktemp("months")))


@pytest.mark.parametrize("period,centres", [
    (("2023-04-15", "2025-03-20"), None), (("2024-04-01", "2025-03-31"), list(jobs.COST_CENTERS)), (("2024-05-07", "2024-05-07"), None)])
def test_any_period_equals_the_statement_from_rows(summed, period, centres):
    t, sums = summed
    stored = months.with_months(t, sums, *period)
    assert rows_of_spark(pnl.pnl_summary(stored, *period, *ROOTS, centres)) == rows_of_spark(pnl.pnl_summary(t, *period, *ROOTS, centres))


def test_only_part_months_are_scanned(spark, summed, capsys):
    """The dates of both part-months reach the ledger's Parquet scan."""
    t, sums = summed
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        months.with_months(t, sums, "2023-04-15", "2025-03-20").gl_entry.explain("formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line and "posting_date" in line]
    assert any(all(f"posting_date,{day}" in line for day in ("2023-04-01", "2023-04-30", "2025-03-01", "2025-03-31")) for line in pushed)


def test_late_postings_reach_the_stored_months(spark, tmp_path):
    root, run = str(tmp_path / "books"), str(tmp_path / "run")
    for table in ("gl_entry", "stock_ledger_entry", "ledger_account", "delivery_note", "sales_invoice", "purchase_receipt", "purchase_invoice", "item_master"):
        read_table(spark, data_dir("sf0.001"), table).coalesce(1).write.parquet(os.path.join(root, f"{table}.parquet"))
    before = rows_of_spark(jobs.long_period_pnl(spark, root, run))
    account = spark.read.parquet(os.path.join(root, "gl_entry.parquet")).where("account like 'Sales%HLT'").first()["account"]
    late = {"name": "LATE", "posting_date": "2023-06-10", "account": account, "voucher_no": "X", "voucher_type": "Journal Entry", "credit": 5, "is_cancelled": False}
    frame(spark, "gl_entry", [late]).coalesce(1).write.mode("append").parquet(os.path.join(root, "gl_entry.parquet"))
    after = rows_of_spark(jobs.long_period_pnl(spark, root, run))
    assert after != before and sorted(after) == sorted(rows_of_spark(pnl.periodic_pnl(Books(spark, root), *jobs.LONG_PERIOD, *ROOTS)))
