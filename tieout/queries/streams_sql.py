"""DuckDB SQL for the final results of ``streams``, over views named after the input tables."""

from tieout.queries.common_sql import exact_percent_sql
from tieout.queries.ledger_sql import LEDGER_REPORT
from tieout.queries.loading_sql import parse_files_sql
from tieout.queries.pricing_sql import (
    CLOSES,
    GAP_PERCENT,
    CLOSES_WITH_LATEST_INTERNAL,
    severity_sql,
)

STREAM_FILE_INGEST = f"""
WITH deliveries AS (
    SELECT file_name, content, min(file_id) AS file_id, min(received_at) AS received_at,
           count(*) AS n_copies
    FROM feed_files GROUP BY ALL
), {parse_files_sql("deliveries")}
SELECT file_name, count(*) AS n_deliveries, sum(n_copies - 1)::BIGINT AS n_skipped,
       count(*) FILTER (status <> 'LOADED') AS n_refused, sum(n_accepted)::BIGINT AS n_accepted,
       sum(n_lines - n_accepted)::BIGINT AS n_rejected
FROM deliveries JOIN outcomes USING (file_id, file_name) GROUP BY file_name
"""

STREAM_PRICE_CHECK = f"""
SELECT price_date, security_id, vendor_price, internal_price, {GAP_PERCENT} AS pct_diff,
       {severity_sql("abs(pct_diff)")} AS severity
FROM {CLOSES_WITH_LATEST_INTERNAL} WHERE severity <> 'OK'
"""

STREAM_LATEST_MOVES = f"""
SELECT security_id, price_date, vendor_price AS current_price, prev_date, prev_close,
       {exact_percent_sql("vendor_price - prev_close", "prev_close", 2)} AS change_pct,
       CASE WHEN abs(vendor_price - prev_close) * 10 > prev_close
                 THEN 'CRITICAL MOVE — VERIFY SOURCE'
            WHEN abs(vendor_price - prev_close) * 20 > prev_close THEN 'LARGE MOVE — REVIEW'
            ELSE 'NORMAL' END AS flag
FROM {CLOSES} QUALIFY price_date = max(price_date) OVER (PARTITION BY security_id)
"""

STREAM_LEDGER_RECON = f"""
FROM ({LEDGER_REPORT}) WHERE recon_date IS NOT NULL AND account_id IS NOT NULL
"""

STREAM_TRANSACTION_DEDUP = "SELECT DISTINCT * FROM trade_transactions"

STREAM_BUDGET_MONITOR = """
SELECT month, department, count(*) AS n_lines, sum(budget_amount) AS total_budget,
       sum(actual_amount) AS total_actual, total_actual - total_budget AS variance,
       CASE WHEN total_budget = 0 THEN 'OK'
            WHEN abs(variance) * 100 > abs(total_budget) * 15 THEN 'MATERIAL'
            WHEN abs(variance) * 100 > abs(total_budget) * 5 THEN 'NOTABLE'
            ELSE 'OK' END AS materiality
FROM budget_vs_actuals WHERE COLUMNS(* EXCLUDE (category)) IS NOT NULL
GROUP BY month, department
"""
