"""DuckDB SQL equivalents of the ``pricing`` queries, run on views named after the input tables."""

from tieout.queries.common_sql import exact_percent_sql

PRICE_COMPARISONS = """(
    SELECT price_date, security_id, source, security_name, asset_class,
           m.security_id IS NOT NULL AS is_known,
           v.close_price AS vendor_price, i.close_price AS internal_price,
           vendor_price > 0 AND abs(internal_price - vendor_price) * 100 > vendor_price AS over_1,
           vendor_price > 0 AND abs(internal_price - vendor_price) * 10 > vendor_price AS over_10
    FROM vendor_prices v
    LEFT JOIN internal_prices i USING (price_date, security_id)
    LEFT JOIN securities_master m USING (security_id)
)"""

UNFILTERED_CLOSES = """(
    SELECT price_date, security_id, max(close_price) AS vendor_price
    FROM vendor_prices
    WHERE price_date IS NOT NULL AND security_id IS NOT NULL AND close_price IS NOT NULL
    GROUP BY ALL
)"""

CLOSES = f"""(
    SELECT *, lag(price_date) OVER history AS prev_date,
           lag(vendor_price) OVER history AS prev_close,
           (vendor_price - prev_close) * 100 / prev_close AS return_pct
    FROM {UNFILTERED_CLOSES} WHERE vendor_price > 0
    WINDOW history AS (PARTITION BY security_id ORDER BY price_date)
)"""

CLOSES_WITH_LATEST_INTERNAL = f"""(
    SELECT *, abs(internal_price - vendor_price) * 100 > vendor_price AS mispriced
    FROM {CLOSES}
    LEFT JOIN (
        SELECT DISTINCT ON (price_date, security_id)
               price_date, security_id, close_price AS internal_price
        FROM internal_prices WHERE close_price IS NOT NULL
        ORDER BY loaded_at DESC NULLS LAST, close_price DESC
    ) USING (price_date, security_id)
)"""

GAP_PERCENT = exact_percent_sql("internal_price - vendor_price", "vendor_price", 4)

PRICE_COVERAGE = """
SELECT price_date, security_id, v.close_price AS vendor_price, i.close_price AS internal_price,
       CASE WHEN v.present AND internal_price IS NULL THEN 'MISSING IN INTERNAL'
            WHEN vendor_price IS NOT NULL THEN 'MATCHED'
            ELSE 'MISSING IN VENDOR' END AS status
FROM (SELECT *, true AS present FROM vendor_prices) v
FULL JOIN internal_prices i USING (price_date, security_id)
"""

MISSING_PRICES = f"""
SELECT price_date, security_id, security_name, asset_class, vendor_price,
       'MISSING - NOT LOADED IN INTERNAL SYSTEM' AS issue
FROM {PRICE_COMPARISONS} WHERE internal_price IS NULL
"""

PRICE_EXCEPTIONS = f"""
SELECT * EXCLUDE (source, is_known, over_1, over_10),
       internal_price - vendor_price AS price_diff, abs({GAP_PERCENT}) AS pct_diff,
       CASE WHEN pct_diff > 10 THEN 'CRITICAL — ESCALATE IMMEDIATELY'
            WHEN pct_diff > 5 THEN 'HIGH — REVIEW TODAY'
            ELSE 'MEDIUM — INVESTIGATE' END AS severity
FROM {PRICE_COMPARISONS} WHERE is_known AND vendor_price > 0 AND pct_diff > 1
"""

PRICE_DAILY_SUMMARY = f"""
SELECT *,
       {exact_percent_sql("missing_prices + price_discrepancies", "total_securities", 2)}
       AS error_rate_pct
FROM (
    SELECT price_date, count(*) AS total_securities,
           count(*) - count(internal_price) AS missing_prices,
           count(*) FILTER (over_1) AS price_discrepancies,
           count(*) FILTER (over_10) AS critical_issues
    FROM {PRICE_COMPARISONS} GROUP BY ALL
)
"""

PRICE_REPORT_SUMMARY = f"""
SELECT * RENAME (price_discrepancies AS discrepancies) FROM ({PRICE_DAILY_SUMMARY})
"""

PRICE_MOVES = f"""
SELECT price_date, security_id, security_name, prev_close, close_price AS current_price,
       {exact_percent_sql("close_price - prev_close", "prev_close", 2)} AS day_over_day_chg_pct,
       if(abs(close_price - prev_close) * 10 > abs(prev_close),
          'CRITICAL MOVE — VERIFY SOURCE', 'LARGE MOVE — REVIEW') AS flag
FROM (
    SELECT *, lag(close_price) OVER history AS prev_close
    FROM vendor_prices JOIN securities_master USING (security_id)
    WINDOW history AS (
        PARTITION BY security_id ORDER BY price_date NULLS FIRST, close_price NULLS FIRST
    )
)
WHERE prev_close <> 0 AND abs(close_price - prev_close) * 20 > abs(prev_close)
"""


def severity_sql(pct_diff_expr: str) -> str:
    """Return a CASE expression that maps a percentage difference to its short severity label."""
    return f"""CASE WHEN internal_price IS NULL THEN 'MISSING PRICE'
        WHEN {pct_diff_expr} > 10 THEN 'CRITICAL' WHEN {pct_diff_expr} > 5 THEN 'HIGH'
        WHEN {pct_diff_expr} > 1 THEN 'MEDIUM' ELSE 'OK' END"""


_PRICE_GAPS = f"""(
    SELECT * EXCLUDE (source, is_known, over_1, over_10), {GAP_PERCENT} AS pct_diff
    FROM {PRICE_COMPARISONS}
)"""

PRICE_DETAIL = (
    f"SELECT *, {severity_sql('abs(pct_diff)')} AS severity FROM {_PRICE_GAPS}"
)

PRICE_DETAIL_SIGNED = (
    f"SELECT *, {severity_sql('pct_diff')} AS severity FROM {_PRICE_GAPS}"
)

PRICE_QUALITY_ROLLUP = f"""
SELECT ['BOTH', 'ASSET CLASS', 'SOURCE', 'ALL'][grouping(asset_class, source) + 1] AS level,
       asset_class, source, count(*) AS n_prices, count(*) - count(internal_price) AS n_missing,
       count(*) FILTER (over_1) AS n_discrepancies, count(*) FILTER (over_10) AS n_critical
FROM {PRICE_COMPARISONS} GROUP BY CUBE (asset_class, source) HAVING count(*) > 0
"""

PRICE_LOAD_TIMELINESS = """
SELECT price_date, count(*) AS n_prices, count(*) FILTER (late_by <= 0) AS n_on_time,
       count(*) FILTER (late_by > 0) AS n_late, count(*) - count(late_by) AS n_undated,
       greatest(max(late_by) // 1000000, 0) AS max_late_seconds
FROM (
    SELECT price_date,
           epoch_us(min(loaded_at)) - epoch_us(price_date + INTERVAL 18 HOUR) AS late_by
    FROM internal_prices
    WHERE price_date IS NOT NULL AND security_id IS NOT NULL AND close_price IS NOT NULL
    GROUP BY price_date, security_id
)
GROUP BY price_date
"""

PRICE_RESTATEMENTS = """
SELECT price_date, security_id, len(loads) AS n_loads,
       loads[1].price AS first_price, loads[1].loaded_at AS first_loaded_at,
       loads[-1].price AS last_price, loads[-1].loaded_at AS last_loaded_at,
       last_price - first_price AS price_change
FROM (
    SELECT price_date, security_id,
           list({'price': close_price, 'loaded_at': loaded_at}
                ORDER BY loaded_at NULLS FIRST, close_price NULLS FIRST) AS loads
    FROM (SELECT DISTINCT * FROM internal_prices)
    WHERE price_date IS NOT NULL AND security_id IS NOT NULL
    GROUP BY price_date, security_id
    HAVING count(DISTINCT coalesce(close_price::VARCHAR, 'none')) > 1
)
"""


def _consecutive_runs_sql(closes_sql: str, value_expr: str) -> str:
    return f"""(
        SELECT *,
               row_number() OVER (PARTITION BY security_id ORDER BY price_date)
               - row_number() OVER (PARTITION BY security_id, {value_expr} ORDER BY price_date) AS run,
               price_date = max(price_date) OVER (PARTITION BY security_id) AS is_last
        FROM {closes_sql}
    )"""


STALE_PRICES = f"""
SELECT security_id, min(price_date) AS first_date, max(price_date) AS last_date,
       vendor_price AS close_price, count(*) AS n_closes, bool_or(is_last) AS is_open
FROM {_consecutive_runs_sql(UNFILTERED_CLOSES, "vendor_price")}
GROUP BY security_id, vendor_price, run HAVING count(*) >= 3
"""

PRICE_ISSUE_STREAKS = f"""
SELECT security_id, min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) AS n_days, count(*) - count(internal_price) AS n_missing,
       bool_or(is_last) AS is_open
FROM {_consecutive_runs_sql(CLOSES_WITH_LATEST_INTERNAL, "mispriced IS NOT false")} WHERE mispriced IS NOT false
GROUP BY security_id, run HAVING count(*) >= 3
"""

VENDOR_FEED_GAPS = f"""
SELECT security_id, min(business_day) AS gap_start, max(business_day) AS gap_end,
       count(*) AS n_days, last_close, vendor_price AS next_close
FROM (
    SELECT *, lag(price_date) OVER history AS last_date,
           lag(vendor_price) OVER history AS last_close
    FROM {UNFILTERED_CLOSES} WINDOW history AS (PARTITION BY security_id ORDER BY price_date)
)
JOIN (SELECT DISTINCT price_date AS business_day FROM vendor_prices)
  ON business_day > last_date AND business_day < price_date
GROUP BY security_id, price_date, last_close, vendor_price
"""


def _near_any_factor_sql(*factors: str) -> str:
    scaled_price_template = "vendor_price::DECIMAL(30,4) * {}"
    return " OR ".join(
        f"abs(internal_price - {scaled_price_template.format(factor)}) * 50 <= {scaled_price_template.format(factor)}"
        for factor in factors
    )


PRICE_ERROR_CAUSES = f"""
SELECT price_date, security_id, vendor_price, internal_price,
       CASE WHEN internal_price = prev_close THEN 'PRIOR CLOSE'
            WHEN {_near_any_factor_sql("0.01", "0.1", "10", "100")} THEN 'DECIMAL SHIFT'
            WHEN {_near_any_factor_sql("0.5", "2")} THEN 'HALVED OR DOUBLED'
            ELSE 'OTHER' END AS cause
FROM {CLOSES_WITH_LATEST_INTERNAL} WHERE mispriced
"""

PRICE_ROLLING_OUTLIERS = f"""
SELECT price_date, security_id, return_pct,
       list_stddev_samp(recent) AS volatility_pct,
       (return_pct - list_avg(recent)) / volatility_pct AS z_score
FROM (
    SELECT *, list(return_pct) OVER (
        PARTITION BY security_id ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    ) AS recent
    FROM {CLOSES} WHERE return_pct IS NOT NULL
)
WHERE len(recent) = 20 AND volatility_pct > 0.0001 AND abs(z_score) > 4
"""

PRICE_MOVE_BANDS = f"""
WITH RECURSIVE passes AS (
    SELECT security_id, 0 AS n_rounds, count(*) OVER (PARTITION BY security_id) AS n_moves,
           ({exact_percent_sql("vendor_price - prev_close", "prev_close", 2)} * 100)::HUGEINT AS size
    FROM {CLOSES} WHERE prev_close IS NOT NULL
    UNION ALL
    SELECT security_id, n_rounds + 1, n_moves, size
    FROM (
        SELECT *, (n * size - total) * (n * size - total) > 9 * (n * squares - total * total) AS far
        FROM (
            SELECT *, count(*) OVER left_over AS n, sum(size) OVER left_over AS total,
                   sum(size * size) OVER left_over AS squares
            FROM passes WINDOW left_over AS (PARTITION BY security_id)
        )
    )
    QUALIFY bool_or(far) OVER (PARTITION BY security_id) AND NOT far
)
SELECT security_id, n_moves, count(*) AS n_kept, min(size)::DECIMAL(30,0) * 0.01 AS low_pct,
       max(size)::DECIMAL(30,0) * 0.01 AS high_pct, n_rounds
FROM (SELECT * FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY security_id))
GROUP BY security_id, n_moves, n_rounds
"""

OFF_MARKET_TRADES = f"""
SELECT txn_id, txn_date, t.security_id, price, price_date AS close_date, vendor_price,
       {exact_percent_sql("price - vendor_price", "vendor_price", 4)} AS pct_diff,
       if(vendor_price IS NULL, 'NO CLOSE', 'OFF MARKET') AS finding
FROM trade_transactions t
ASOF LEFT JOIN {CLOSES} c ON t.security_id = c.security_id AND txn_date >= price_date
WHERE txn_type IN ('BUY', 'SELL') AND txn_date IS NOT NULL AND t.security_id IS NOT NULL
  AND price IS NOT NULL AND (vendor_price IS NULL OR abs(pct_diff) > 5)
"""

MISPRICING_EXPOSURE = f"""
SELECT price_date, account_id, count(*) AS n_securities,
       sum(held * gap) AS net_error, sum(abs(held * gap)) AS gross_error
FROM (
    SELECT price_date, account_id, security_id, internal_price - vendor_price AS gap,
           sum(if(txn_type = 'BUY', quantity, -quantity))::DECIMAL(24,0) AS held
    FROM {CLOSES_WITH_LATEST_INTERNAL} JOIN trade_transactions USING (security_id)
    WHERE mispriced AND txn_type IN ('BUY', 'SELL') AND txn_date <= price_date
    GROUP BY ALL
)
WHERE held <> 0 AND account_id IS NOT NULL
GROUP BY ALL
"""
