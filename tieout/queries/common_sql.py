"""Shared DuckDB SQL fragments."""


def exact_quotient_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for a quotient rounded half away from zero.

    Uses integer arithmetic because DuckDB's division operator returns doubles.
    """
    numerator, denominator = (
        f"(({operand})::DECIMAL(30,4) * 10000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    unscaled_value = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({unscaled_value}))::DECIMAL(30,0) * {10**-scale:.{scale}f})"


def exact_percent_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a percentage rounded half away from zero."""
    return exact_quotient_sql(f"({numerator})::DECIMAL(30,4) * 100", denominator, scale)


LEDGER_ITEMS = """(
    SELECT 'TRANSACTION' AS side, txn_id AS item_id, txn_date AS item_date, account_id,
           security_id, amount::DECIMAL(15,2) AS amount,
           coalesce(amount, 0) AS booked, 0 AS posted
    FROM trade_transactions
    UNION ALL
    SELECT 'GL', gl_id, entry_date, account_id,
           security_id, coalesce(debit, 0) - coalesce(credit, 0),
           0, coalesce(debit, 0) - coalesce(credit, 0)
    FROM gl_entries
)"""
