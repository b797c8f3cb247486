"""DuckDB SQL equivalents of the ``merges`` queries, run on views named after the input tables."""

from tieout.queries.ledger_sql import LEDGER_REPORT, ledger_cells_sql, ledger_report_sql
from tieout.queries.loading_sql import PARSED_FEED_CTES, accepted_rows_sql
from tieout.queries.pricing_sql import UNFILTERED_CLOSES
from tieout.schemas import SECURITIES_MASTER, GL_ENTRIES, TRANSACTIONS, VENDOR, Table


def _latest_records_sql(table: Table, *extra_keys: str) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    return f"""(
        FROM ({accepted_rows_sql(table)}) WHERE {key_not_null}
        QUALIFY arrival = max(arrival) OVER (PARTITION BY {", ".join(table.key + extra_keys)})
    )"""


def _upsert_sql(table: Table) -> str:
    return f"""(
        FROM {table.name} ANTI JOIN {_latest_records_sql(table)} USING ({", ".join(table.key)})
        UNION ALL SELECT * EXCLUDE (arrival) FROM {_latest_records_sql(table)}
    )"""


VENDOR_PRICE_UPSERT = f"""
WITH {PARSED_FEED_CTES}, winners AS (SELECT * EXCLUDE (arrival) FROM {_latest_records_sql(VENDOR)})
SELECT *, 'KEPT' AS origin FROM vendor_prices ANTI JOIN winners USING (price_date, security_id)
UNION ALL SELECT *, 'REPLACED' FROM winners SEMI JOIN vendor_prices USING (price_date, security_id)
UNION ALL SELECT *, 'INSERTED' FROM winners ANTI JOIN vendor_prices USING (price_date, security_id)
"""

MASTER_HISTORY = f"""
WITH {PARSED_FEED_CTES}, states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM securities_master
    UNION ALL SELECT * EXCLUDE (arrival), arrival[1] FROM {_latest_records_sql(SECURITIES_MASTER, "arrival[1]")}
), starts AS (
    FROM states
    QUALIFY [security_name, asset_class, currency, exchange] IS DISTINCT FROM
            lag([security_name, asset_class, currency, exchange])
            OVER (PARTITION BY security_id ORDER BY valid_from NULLS FIRST)
)
SELECT security_id, row_number() OVER history AS version_no, * EXCLUDE (security_id),
       lead(valid_from) OVER history AS valid_to
FROM starts WINDOW history AS (PARTITION BY security_id ORDER BY valid_from NULLS FIRST)
"""

MISSING_PRICE_BACKFILL = f"""
SELECT price_date, security_id, vendor_price AS close_price,
       TIMESTAMP '2025-03-22 00:00:00' AS loaded_at,
       if(count(i.security_id) > 0, 'UPDATED', 'INSERTED') AS action
FROM {UNFILTERED_CLOSES} LEFT JOIN internal_prices i USING (price_date, security_id)
GROUP BY price_date, security_id, vendor_price HAVING count(i.close_price) = 0
"""

LEDGER_RECON_INCREMENTAL = f"""
WITH {PARSED_FEED_CTES}
SELECT recon_date, account_id, earlier.status AS old_status, earlier.break_amount AS old_break,
       later.status AS new_status, later.break_amount AS new_break
FROM ({LEDGER_REPORT}) earlier
FULL JOIN ({ledger_report_sql(ledger_cells_sql(_upsert_sql(TRANSACTIONS), _upsert_sql(GL_ENTRIES)))}) later
USING (recon_date, account_id)
WHERE recon_date IS NOT NULL AND account_id IS NOT NULL
  AND (old_status IS DISTINCT FROM new_status OR old_break IS DISTINCT FROM new_break)
"""
