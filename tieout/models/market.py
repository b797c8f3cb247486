"""Per-security market model, used to distinguish market-wide moves from suspect prices."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_percent
from tieout.operators.closes import compute_daily_returns

_MIN_MARKET_VARIANCE = 1e-6


def price_market_model(
    vendor_prices: DataFrame,
    max_return_pct: Decimal = Decimal(10),
    min_returns: int = 20,
) -> DataFrame:
    """Regress each security's daily return on the market's, giving alpha, beta and residual SD.

    The market return is the daily mean across securities. Returns beyond ``max_return_pct`` are
    treated as bad ticks and excluded from both the market return and the least-squares fit.
    """
    prev_close = F.col("prev_close")
    returns = compute_daily_returns(vendor_prices).filter(
        ~exceeds_percent(
            F.col("current_price") - prev_close, prev_close, max_return_pct
        )
    )
    market_returns = returns.groupBy("price_date").agg(
        F.avg("return_pct").alias("market_pct")
    )
    regr_cols = ("return_pct", "market_pct")
    residual_sum_squares = F.regr_syy(*regr_cols) - F.regr_slope(
        *regr_cols
    ) * F.regr_sxy(*regr_cols)
    residual_variance = F.try_divide(
        F.greatest(residual_sum_squares, F.lit(0.0)), F.count("*") - 2
    )
    # Market returns have one row per date, so they are small enough to broadcast at any scale.
    return (
        returns.join(F.broadcast(market_returns), "price_date")
        .groupBy("security_id")
        .agg(
            F.count("*").alias("n_returns"),
            F.regr_intercept(*regr_cols).alias("alpha"),
            F.regr_slope(*regr_cols).alias("beta"),
            F.sqrt(residual_variance).alias("residual_sd"),
            F.var_pop("market_pct").alias("market_variance"),
        )
        .filter(F.col("n_returns") >= min_returns)
        .filter(F.col("market_variance") > _MIN_MARKET_VARIANCE)
        .drop("market_variance")
    )
