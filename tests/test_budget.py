"""Tests for budget variance thresholds and for calendar versus label month ordering."""

from decimal import Decimal

from tests.support import BUDGET_COLUMNS, values
from tieout.functions.periods import MonthOrder
from tieout.limits import BudgetLimits
from tieout.operators import budget, budget_outlook
from tieout.schemas import BUDGET, VARIANCE_LIMITS


def spent(make, *actuals, planned=100):
    return make(
        BUDGET,
        BUDGET_COLUMNS,
        *[("Jan-25", "Ops", "Rent", planned, actual) for actual in actuals]
    )


def make_monthly_budget(make, amounts_by_month):
    """Build one budget row per month from a mapping of month to (budget, actual)."""
    return make(
        BUDGET,
        BUDGET_COLUMNS,
        *[(month, "Ops", "Rent", *pair) for month, pair in amounts_by_month.items()]
    )


def test_variance_at_threshold_gets_lower_materiality(make):
    report_df = budget.budget_report(
        spent(make, 100, 105, 115, "115.01", 80, None), ordered=True
    )
    assert values(report_df, "variance_pct type materiality") == [
        (-20, "Favorable", "MATERIAL"),
        (15, "Unfavorable", "MATERIAL"),
        (15, "Unfavorable", "NOTABLE"),
        (5, "Unfavorable", "OK"),
        (0, "Favorable", "OK"),
        (None, "Unfavorable", "OK"),
    ]


def test_spend_against_zero_budget_is_within_tolerance(make):
    variance_df = budget.budget_variance(spent(make, 1, planned=0))
    assert values(variance_df, "variance_pct materiality") == [
        (None, "Within tolerance")
    ]


def test_overrun_threshold_is_exclusive(make):
    budget_df = spent(make, 110, "110.01")
    assert values(budget.category_variance(budget_df), "instances_over_10pct") == [1]
    stricter_limits = BudgetLimits(overrun_pct=Decimal("9.5"))
    assert values(
        budget.category_variance(budget_df, stricter_limits), "instances_over_10pct"
    ) == [2]


def test_total_variance_skips_rows_with_null_amounts(make):
    totals_df = budget.department_variance(spent(make, 130, None))
    assert values(totals_df) == [("Jan-25", "Ops", 200, 130, 30, 15, 1, 0)]


def test_ytd_totals_reset_only_in_calendar_order(make):
    budget_df = make_monthly_budget(
        make, {"Dec-24": (1, 0), "Jan-25": (2, 0), "Apr-25": (4, 0), "JAN-25": (8, 0)}
    )
    calendar_df, label_df = (
        budget.budget_ytd(budget_df, order, ordered=True) for order in MonthOrder
    )
    assert values(calendar_df, "month ytd_budget") == [
        ("Dec-24", 1),
        ("Jan-25", 2),
        ("Apr-25", 6),
    ]
    assert values(label_df, "month ytd_budget") == [
        ("Apr-25", 4),
        ("Dec-24", 5),
        ("JAN-25", 13),
        ("Jan-25", 15),
    ]


def test_trend_depends_on_month_order(make):
    budget_df = make_monthly_budget(
        make, {"Jan-25": (10, 11), "Feb-25": (10, 12), "Apr-25": (10, 12)}
    )
    calendar_df, label_df = (
        budget.variance_trend(budget_df, order, ordered=True) for order in MonthOrder
    )
    assert values(calendar_df, "trend") == ["Stable", "Worsening", "Stable"]
    assert values(label_df, "trend") == ["Stable", "Stable", "Improving"]


def test_departments_and_categories_are_sorted_in_report_order(make):
    rows = [
        ("Feb-25", "a", "x", 9, 10),
        ("Jan-25", "b", "y", 9, 1),
        ("Jan-25", "c", "z", 9, 12),
    ]
    budget_df = make(BUDGET, BUDGET_COLUMNS, *rows)
    calendar_df, label_df = (
        budget.department_variance(budget_df, order, ordered=True)
        for order in MonthOrder
    )
    assert values(calendar_df, "department") == ["c", "b", "a"]
    assert values(label_df, "department") == ["a", "c", "b"]
    assert values(budget.category_variance(budget_df, ordered=True), "category") == [
        "y",
        "z",
        "x",
    ]


def test_null_category_limits_fall_back_to_defaults(make):
    limits_df = make(
        VARIANCE_LIMITS, "category notable_pct material_pct", ("Rent", None, 2)
    )
    flagged_df = budget.budget_custom_limits(spent(make, 102, 97), limits_df)
    assert values(flagged_df, "variance notable_pct materiality") == [
        (-3, 5, "MATERIAL")
    ]


def test_pace_projects_spend_from_reported_months(make):
    budget_df = make_monthly_budget(
        make, {"Jan-25": (10, 30), "Feb-25": (10, "0.01"), "Mar-25": (10, None)}
    )
    pace_df = budget_outlook.budget_pace(budget_df)
    assert values(pace_df, "projected_spend over_pace") == [(Decimal("45.02"), True)]
    assert values(pace_df, "exhausted_month") == [2]


def test_top_overspenders_breaks_ties_by_name(make):
    rows = [
        ("Jan-25", department, category, 0, 5)
        for department in "cab"
        for category in "yx"
    ]
    top_df = budget_outlook.top_overspenders(make(BUDGET, BUDGET_COLUMNS, *rows), top=2)
    assert sorted(values(top_df, "place department top_category")) == [
        (1, "a", "x"),
        (2, "b", "x"),
    ]
