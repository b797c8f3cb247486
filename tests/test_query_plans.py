"""Tests for physical plan properties that determine query cost at scale."""

import re

import pytest

from tests.support import GL, TXN_COLUMNS, day, values
from tieout.operators.ledger_items import build_ledger_items
from tieout.operators.open_items import clear_items
from tieout.queries.catalog import get_all_queries
from tieout.schemas import GL_ENTRIES, TRANSACTIONS


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(name):
        get_all_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("budget_variance", 0),
        ("header_check", 0),
        ("department_variance", 1),
        ("match_items", 1),
        ("match_waterfall", 1),
        ("duplicate_items", 1),
        ("rejected_values", 1),
        ("ledger_report", 1),
        ("break_aging", 1),
        ("break_episodes", 2),
        ("price_coverage", 2),
        ("stale_prices", 2),
        ("price_issue_streaks", 2),
        ("price_move_bands", 2),
        ("budget_pace", 2),
        ("active_counts_approx", 2),
        ("price_daily_summary", 3),
        ("price_moves", 3),
        ("price_detail", 4),
        ("off_market_trades", 4),
    ],
)
def test_no_extra_shuffle_forced_broadcast_or_row_wise_python_udf(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Cartesian|Broadcast|BatchEvalPython|SinglePartition", plan)


def test_ledger_report_prunes_unused_columns(plan_of):
    assert not re.search("description|txn_type|security_id", plan_of("ledger_report"))


@pytest.mark.parametrize(
    "name", ["missing_prices", "price_exceptions", "price_detail", "break_aging"]
)
def test_unneeded_full_outer_joins_are_eliminated(plan_of, name):
    assert "FullOuter" not in plan_of(name)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(r"PushedFilters: .*In\(txn_type", plan_of("off_market_trades"))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_overspenders"))


def test_cleared_items_can_be_reread_without_recomputation(make, capsys):
    txn_row = (1, 1, "X", "A", 5)
    gl_row = (2, 2, "X", "A", 5, 0)
    items = build_ledger_items(
        make(TRANSACTIONS, TXN_COLUMNS, txn_row), make(GL_ENTRIES, GL, gl_row)
    )
    result = clear_items(items, day(20))
    result.explain()
    assert not re.search("Exchange|Python|InMemoryTableScan", capsys.readouterr().out)
    assert values(result, "rule") == ["LATE", "LATE"]
