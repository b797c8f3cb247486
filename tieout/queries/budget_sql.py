"""DuckDB reference SQL for the ``budget`` queries, over views named after the input tables."""

from tieout.queries.common_sql import exact_percent_sql, exact_quotient_sql

BUDGET_LINES = """(
    SELECT month, department, category, budget_amount AS budget, actual_amount AS actual,
           actual - budget AS over_by,
           if(regexp_full_match(month, '[A-Z][a-z][a-z]-[0-9][0-9]'),
              try_strptime(replace(month, '-', ' 20'), '%b %Y'), NULL) AS month_start,
           year(month_start) AS budget_year
    FROM budget_vs_actuals
)"""

_CALENDAR_LINES = f"(FROM {BUDGET_LINES} WHERE month_start IS NOT NULL)"

_TOTALS = f"""
    sum(budget) AS total_budget, sum(actual) AS total_actual, sum(over_by) AS total_variance,
    {exact_percent_sql("sum(over_by)", "sum(budget)", 1)} AS variance_pct
"""


def _exceeds_limit_sql(limit: str) -> str:
    return f"budget <> 0 AND abs(over_by) * 100 > abs(budget)::DECIMAL(30,2) * {limit}"


def _line_variance_sql(
    variance_alias: str, direction_alias: str, material_label: str, ok_label: str
) -> str:
    return f"""
        SELECT month, department, category, budget, actual, over_by AS {variance_alias},
               {exact_percent_sql("over_by", "budget", 1)} AS variance_pct,
               if(actual <= budget, 'Favorable', 'Unfavorable') AS {direction_alias},
               CASE WHEN {_exceeds_limit_sql("15")} THEN '{material_label}' WHEN {_exceeds_limit_sql("5")} THEN 'NOTABLE'
                    ELSE '{ok_label}' END AS materiality
        FROM {BUDGET_LINES}
    """


BUDGET_VARIANCE = _line_variance_sql(
    "variance_amount", "variance_type", "MATERIAL — EXPLAIN", "Within tolerance"
)

BUDGET_REPORT = _line_variance_sql("variance", "type", "MATERIAL", "OK")

DEPARTMENT_VARIANCE = f"""
SELECT month, department, {_TOTALS},
       count(*) FILTER (actual > budget) AS categories_over_budget,
       count(*) FILTER (actual <= budget) AS categories_under_budget
FROM {BUDGET_LINES} GROUP BY month, department
"""

CATEGORY_VARIANCE = f"""
SELECT category, {_TOTALS}, count(DISTINCT department) AS departments_affected,
       count(*) FILTER (actual > budget * 1.10) AS instances_over_10pct
FROM {BUDGET_LINES} GROUP BY category
"""


def _ytd_sql(source: str, group_keys: str, window_spec: str) -> str:
    return f"""
        SELECT month, department, sum(budget) AS monthly_budget, sum(actual) AS monthly_actual,
               sum(sum(budget)) OVER so_far AS ytd_budget,
               sum(sum(actual)) OVER so_far AS ytd_actual,
               ytd_actual - ytd_budget AS ytd_variance
        FROM {source} GROUP BY {group_keys} WINDOW so_far AS ({window_spec})
    """


BUDGET_YTD = _ytd_sql(
    _CALENDAR_LINES,
    "month, department, budget_year, month_start",
    "PARTITION BY department, budget_year ORDER BY month_start",
)

BUDGET_YTD_LABEL_ORDER = _ytd_sql(
    BUDGET_LINES,
    "month, department",
    "PARTITION BY department ORDER BY month NULLS FIRST",
)


def _trend_sql(source: str, sort_key: str) -> str:
    return f"""
        SELECT month, total_budget, total_actual, total_variance AS variance, variance_pct,
               step AS variance_change_vs_prior_month,
               CASE sign(step) WHEN -1 THEN 'Improving' WHEN 1 THEN 'Worsening'
                    ELSE 'Stable' END AS trend
        FROM (
            SELECT month, {_TOTALS},
                   sum(over_by) - lag(sum(over_by)) OVER (ORDER BY {sort_key} NULLS FIRST) AS step
            FROM {source} GROUP BY month, month_start
        )
    """


VARIANCE_TREND = _trend_sql(_CALENDAR_LINES, "month_start")

VARIANCE_TREND_LABEL_ORDER = _trend_sql(BUDGET_LINES, "month")

BUDGET_CUSTOM_LIMITS = f"""
SELECT month, department, category, over_by AS variance,
       {exact_percent_sql("over_by", "budget", 1)} AS variance_pct, notable_pct, material_pct,
       if({_exceeds_limit_sql("material_pct")}, 'MATERIAL', 'NOTABLE') AS materiality
FROM (
    SELECT l.*, ifnull(notable_pct, 5) AS notable_pct, ifnull(material_pct, 15) AS material_pct
    FROM {BUDGET_LINES} l LEFT JOIN variance_limits USING (category)
)
WHERE {_exceeds_limit_sql("least(notable_pct, material_pct)")}
"""

BUDGET_SUBTOTALS = f"""
WITH totals AS (
    SELECT CASE grouping(department, category) WHEN 0 THEN 'CATEGORY' WHEN 1 THEN 'DEPARTMENT'
                ELSE 'YEAR' END AS level,
           budget_year, department, category,
           sum(ifnull(budget, 0)) AS total_budget, sum(ifnull(actual, 0)) AS total_actual,
           total_actual - total_budget AS variance
    FROM {_CALENDAR_LINES} GROUP BY budget_year, ROLLUP (department, category)
)
SELECT this.*, earlier.total_actual AS prior_year_actual
FROM totals this
LEFT JOIN totals earlier
  ON earlier.level = this.level AND earlier.budget_year = this.budget_year - 1
 AND earlier.department IS NOT DISTINCT FROM this.department
 AND earlier.category IS NOT DISTINCT FROM this.category
"""

BUDGET_PACE = f"""
SELECT budget_year, department, year_budget, sum(ifnull(actual, 0)) AS spent,
       count(DISTINCT month) AS months_planned,
       count(DISTINCT month) FILTER (actual IS NOT NULL) AS months_reported,
       {exact_quotient_sql("spent * months_planned", "months_reported", 2)} AS projected_spend,
       ifnull(projected_spend > year_budget, false) AS over_pace,
       min(month(month_start)) FILTER (spent_so_far > year_budget) AS exhausted_month
FROM (
    SELECT *, sum(ifnull(budget, 0)) OVER whole_year AS year_budget,
           sum(ifnull(actual, 0)) OVER (whole_year ORDER BY month_start) AS spent_so_far
    FROM {_CALENDAR_LINES} WINDOW whole_year AS (PARTITION BY budget_year, department)
)
GROUP BY budget_year, department, year_budget
"""

TOP_OVERSPENDERS = f"""
SELECT month, row_number() OVER (PARTITION BY month ORDER BY overspend DESC, department) AS place,
       department, overspend, top_category, top_category_overspend
FROM (
    SELECT month, department, sum(total) AS overspend, max(total) AS top_category_overspend,
           first(category ORDER BY total DESC, category) AS top_category
    FROM (SELECT month, department, category, sum(over_by) AS total FROM {BUDGET_LINES} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
WHERE overspend > 0 QUALIFY place <= 10
"""
