"""DuckDB reference SQL for the only ``insights`` query with a closed-form solution."""

from tieout.queries.pricing_sql import CLOSES

PRICE_MARKET_MODEL = f"""
WITH kept AS (
    SELECT security_id, return_pct, avg(return_pct) OVER (PARTITION BY price_date) AS market
    FROM {CLOSES} WHERE abs(vendor_price - prev_close) * 10 <= prev_close
), fitted AS (
    SELECT security_id, count(*) AS n_returns, regr_intercept(return_pct, market) AS alpha,
           regr_slope(return_pct, market) AS beta
    FROM kept GROUP BY ALL HAVING n_returns >= 20 AND var_pop(market) > 0.000001
)
SELECT security_id, n_returns, alpha, beta,
       sqrt(sum((return_pct - alpha - beta * market) ** 2) / (n_returns - 2)) AS residual_sd
FROM kept JOIN fitted USING (security_id) GROUP BY security_id, n_returns, alpha, beta
"""
