"""DuckDB SQL equivalents of the ``reporting`` queries, over views named after the input tables."""

from tieout.queries import budget_sql, ledger_sql, pricing_sql
from tieout.queries.budget_sql import BUDGET_REPORT
from tieout.queries.ledger_sql import BREAK_SUMMARY, LEDGER_REPORT
from tieout.queries.matching_sql import MATCH_ITEMS
from tieout.queries.pricing_sql import (
    PRICE_DAILY_SUMMARY,
    PRICE_DETAIL,
    PRICE_DETAIL_SIGNED,
)


def _dashboard_sql(detail_sql: str) -> str:
    return f"""
        SELECT *, if(n_issues = 0, '✓ CLEAN', '⚠ NEEDS REVIEW') AS status
        FROM (
            SELECT 'Pricing – Total Issues', count(*) FROM ({detail_sql}) WHERE severity <> 'OK'
            UNION ALL
            SELECT 'Pricing – Critical', count(*) FROM ({detail_sql}) WHERE severity = 'CRITICAL'
            UNION ALL
            SELECT 'GL Breaks', count(*) FROM ({LEDGER_REPORT}) WHERE status LIKE '%BREAK'
            UNION ALL
            SELECT 'Budget Material Variances', count(*) FROM ({BUDGET_REPORT})
            WHERE materiality = 'MATERIAL'
        ) checks(check_name, n_issues)
    """


def _report_summary_sql(detail_sql: str) -> str:
    return f"""
        SELECT 'Pricing Summary' AS dataset, NULL::VARCHAR AS label, count(*) AS n
        FROM ({PRICE_DAILY_SUMMARY}) HAVING count(*) > 0
        UNION ALL SELECT 'Pricing Detail', severity, count(*) FROM ({detail_sql}) GROUP BY 2
        UNION ALL SELECT 'GL Reconciliation', status, count(*) FROM ({LEDGER_REPORT}) GROUP BY 2
        UNION ALL SELECT 'Budget Variance', materiality, count(*) FROM ({BUDGET_REPORT}) GROUP BY 2
        UNION ALL SELECT 'Dashboard', check_name, n_issues FROM ({_dashboard_sql(detail_sql)})
    """


def _label_totals_sql(**datasets: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS dataset, label, count(*) AS n_rows, sum(summed)::DECIMAL(28,4) AS total
        FROM (SELECT {label_expr}::VARCHAR AS label, {value_expr} AS summed FROM ({query})) GROUP BY label
        """ for name, (query, label_expr, value_expr) in datasets.items())


END_OF_DAY = _report_summary_sql(PRICE_DETAIL_SIGNED)

WRITE_REPORT = _report_summary_sql(PRICE_DETAIL)

PRICE_QA_RUN = _label_totals_sql(
    price_coverage=(pricing_sql.PRICE_COVERAGE, "status", "vendor_price"),
    missing_prices=(pricing_sql.MISSING_PRICES, "issue", "vendor_price"),
    price_exceptions=(pricing_sql.PRICE_EXCEPTIONS, "severity", "price_diff"),
    price_daily_summary=(PRICE_DAILY_SUMMARY, "NULL", "price_discrepancies"),
    price_moves=(pricing_sql.PRICE_MOVES, "flag", "day_over_day_chg_pct"),
)

LEDGER_RECON_RUN = _label_totals_sql(
    txn_daily_totals=(ledger_sql.TXN_DAILY_TOTALS, "NULL", "net_flow"),
    gl_daily_totals=(ledger_sql.GL_DAILY_TOTALS, "NULL", "net_gl_flow"),
    ledger_recon=(ledger_sql.LEDGER_RECON, "recon_status", "break_amount"),
    break_summary=(BREAK_SUMMARY, "NULL", "total_break_amount"),
    break_aging=(ledger_sql.BREAK_AGING, "aging_status", "break_amount"),
)

BUDGET_ANALYSIS_RUN = _label_totals_sql(
    budget_variance=(budget_sql.BUDGET_VARIANCE, "materiality", "variance_amount"),
    department_variance=(budget_sql.DEPARTMENT_VARIANCE, "NULL", "total_variance"),
    budget_ytd_label_order=(budget_sql.BUDGET_YTD_LABEL_ORDER, "NULL", "ytd_variance"),
    category_variance=(budget_sql.CATEGORY_VARIANCE, "NULL", "total_variance"),
    variance_trend_label_order=(
        budget_sql.VARIANCE_TREND_LABEL_ORDER,
        "trend",
        "variance",
    ),
)

_FLAGGED_BALANCES = f"""
SELECT difference, EXISTS (
    FROM ({MATCH_ITEMS}) items
    WHERE status <> 'MATCHED' AND items.account_id IS NOT DISTINCT FROM balances.account_id
) AS flagged
FROM ({ledger_sql.ACCOUNT_BALANCES}) balances
"""

REVIEW_REPORT_RUN = _label_totals_sql(
    Summary=(_FLAGGED_BALANCES, "if(flagged, 'FLAGGED', 'CLEAN')", "difference"),
    Pricing=(pricing_sql.PRICE_EXCEPTIONS, "severity", "price_diff"),
    Reconciliation=(MATCH_ITEMS, "status", "amount"),
    Variance=(budget_sql.BUDGET_CUSTOM_LIMITS, "materiality", "variance"),
)

DASHBOARD = _dashboard_sql(PRICE_DETAIL)

DASHBOARD_SIGNED = _dashboard_sql(PRICE_DETAIL_SIGNED)

RUN_TOTALS = f"""
SELECT max(n_issues) FILTER (check_name = 'Pricing – Total Issues') AS pricing_issues,
       max(n_issues) FILTER (check_name = 'GL Breaks') AS gl_breaks,
       max(n_issues) FILTER (check_name = 'Budget Material Variances') AS budget_material
FROM ({DASHBOARD_SIGNED})
"""

TAG_HIGHLIGHTS = f"""
SELECT column_name, value,
       CASE WHEN value ILIKE '%CRITICAL%' THEN 'FF0000'
            WHEN value ILIKE '%MISSING PRICE%' THEN 'FF6600'
            WHEN value ILIKE '%HIGH%' THEN 'FF9900'
            WHEN value ILIKE '%MEDIUM%' THEN 'FFFF00'
            WHEN value ILIKE '%BREAK%' THEN 'FF9900'
            WHEN value ILIKE '%MATERIAL%' THEN 'FF6600'
            WHEN value ILIKE '%UNFAVORABLE%' THEN 'FFE0E0' END AS highlight,
       count(*) AS n_rows
FROM (
    SELECT 'severity', severity FROM ({PRICE_DETAIL_SIGNED})
    UNION ALL SELECT 'status', status FROM ({LEDGER_REPORT})
    UNION ALL SELECT 'type', type FROM ({BUDGET_REPORT})
    UNION ALL SELECT 'materiality', materiality FROM ({BUDGET_REPORT})
) tagged(column_name, value)
GROUP BY column_name, value
"""

EXCEPTION_QUEUE = f"""
SELECT 'PRICE' AS area, price_date::VARCHAR AS period, security_id AS subject,
       NULL::VARCHAR AS detail, severity AS finding,
       (internal_price - vendor_price)::DECIMAL(26,4) AS difference
FROM ({PRICE_DETAIL}) WHERE severity <> 'OK'
UNION ALL
SELECT 'LEDGER', recon_date::VARCHAR, account_id, NULL, status, break_amount::DECIMAL(26,4)
FROM ({LEDGER_REPORT}) WHERE status <> 'RECONCILED'
UNION ALL
SELECT 'BUDGET', month, department, category, materiality, variance::DECIMAL(26,4)
FROM ({BUDGET_REPORT}) WHERE materiality = 'MATERIAL'
"""

DAILY_CONTROL_SCORECARD = f"""
SELECT *, (sum(price_issues) OVER last_week)::BIGINT AS price_issues_7d,
       (sum(breaks) OVER last_week)::BIGINT AS breaks_7d
FROM (
    SELECT coalesce(price_date, recon_date) AS control_date,
           ifnull(total_securities, 0) AS prices_checked,
           ifnull(missing_prices + price_discrepancies, 0) AS price_issues,
           ifnull(total_accounts, 0) AS cells_checked, ifnull(breaks, 0) AS breaks,
           ifnull(total_break_amount, 0) AS break_amount
    FROM ({PRICE_DAILY_SUMMARY}) FULL JOIN ({BREAK_SUMMARY}) ON price_date = recon_date
)
WHERE control_date IS NOT NULL
WINDOW last_week AS (ORDER BY control_date RANGE INTERVAL 6 DAY PRECEDING)
"""
