"""The account tree walk on hand-built charts and on the tables."""

import pytest

from ledgerline.operators import accounts as acc
from ledgerline.sources.tables import frame
from tests.conftest import rows_of_spark


def _walk(spark, chart):
    return rows_of_spark(acc.account_ancestors(frame(spark, "ledger_account", chart), "Income", "Expenses"))


def test_walk_on_hand_built_chart(spark):
    found = _walk(spark, [
        {"name": "Income"}, {"name": "Direct", "parent_account": "Income"},
        {"name": "Sales", "parent_account": "Direct"}, {"name": "Retail", "parent_account": "Sales"},
        {"name": "Expenses", "parent_account": "Top"}, {"name": "Top"},
        {"name": "Rent", "parent_account": "Expenses"}, {"name": "Blank", "parent_account": ""},
        {"name": "Orphan", "parent_account": "Nowhere"}, {"name": "Deep", "parent_account": "Orphan"}, {"name": "Alone"},
    ])
    assert sorted((r for r in found if r[0] == "Retail"), key=lambda r: r[2]) == [
        ("Retail", "Income", "1.000000", "income"), ("Retail", "Direct", "2.000000", "income"),
        ("Retail", "Sales", "3.000000", "income")]
    assert sorted((r for r in found if r[0] == "Deep"), key=lambda r: r[2]) == [
        ("Deep", "Nowhere", "1.000000", None), ("Deep", "Orphan", "2.000000", None)]
    assert [r for r in found if r[0] == "Rent"] == [("Rent", "Expenses", "1.000000", "expense")]
    assert not [r for r in found if r[0] in ("Blank", "Alone", "Top")]


def test_long_chain_gives_all_ancestors(spark):
    chart = [{"name": f"N{i}", "parent_account": f"N{i + 1}" if i < 200 else None} for i in range(201)]
    found = _walk(spark, chart)
    assert len(found) == sum(range(201)) and sum(r[0] == "N0" for r in found) == 200


@pytest.mark.parametrize("length", [1, 2, 5])
def test_cycle_is_an_error(spark, length):
    chart = [{"name": f"C{i}", "parent_account": f"C{(i + 1) % length}"} for i in range(length)]
    with pytest.raises(ValueError, match="cyclic"):
        _walk(spark, [*chart, {"name": "Below", "parent_account": "C0"}])
