"""DuckDB SQL equivalents of the ``loading`` queries, run on views named after the input tables."""

from pyspark.sql.types import DecimalType

from tieout.queries.budget_sql import BUDGET_LINES
from tieout.schemas import INPUT_TABLES, Table

_DECLARED_COLUMNS = ", ".join(
    f"('{table.file_name}', {position}, '{column.name}', '{column.dataType.typeName()}', "
    + (
        f"{column.dataType.precision - column.dataType.scale}, {column.dataType.scale})"
        if isinstance(column.dataType, DecimalType)
        else "1, 1)"
    )
    for table in INPUT_TABLES
    for position, column in enumerate(table.schema, start=1)
)


def parse_files_sql(files_table: str) -> str:
    """Return CTEs that parse delivered CSV files and validate their headers, rows and values."""
    return rf"""
    declared AS (
        SELECT *, '-?0*[0-9]{{1,' || digits || '}}(\.[0-9]{{1,' || places || '}})?' AS number_shape
        FROM (VALUES {_DECLARED_COLUMNS}) c(file_name, column_no, column_name, kind, digits, places)
    ), lines AS (
        SELECT *, if(
            regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'),
            [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
            NULL
        ) AS fields
        FROM (
            SELECT file_id, file_name, received_at,
                   unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
            FROM (
                SELECT *, regexp_split_to_array(
                    if(content[1] = chr(65279), content[2:], content), '\r?\n'
                ) AS texts
                FROM {files_table}
            )
        )
    ), headers AS (
        SELECT file_id, file_name, ifnull(fields, []) AS names, expected,
               CASE WHEN expected IS NULL THEN 'UNKNOWN FILE'
                    WHEN fields = expected THEN 'LOADED' ELSE 'BAD HEADER' END AS status
        FROM lines
        LEFT JOIN (
            SELECT file_name, list(column_name ORDER BY column_no) AS expected
            FROM declared GROUP BY ALL
        ) USING (file_name)
        WHERE line_no = 1
    ), records AS (
        SELECT lines.*, status, ifnull(len(fields) = len(expected), false) AS well_formed
        FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND text <> ''
    ), bad_values AS (
        SELECT file_id, line_no, column_name, fields[column_no] AS raw_value, kind, number_shape
        FROM records JOIN declared USING (file_name)
        WHERE status = 'LOADED' AND well_formed AND raw_value <> '' AND CASE kind
            WHEN 'string' THEN true
            WHEN 'decimal' THEN regexp_full_match(raw_value, number_shape)
            WHEN 'long' THEN regexp_full_match(raw_value, '-?[0-9]+')
                             AND try_cast(raw_value AS BIGINT) IS NOT NULL
            WHEN 'date' THEN length(raw_value) = 10
                             AND try_cast(raw_value AS DATE)::VARCHAR = raw_value
            ELSE length(raw_value) = 19 AND try_cast(raw_value AS TIMESTAMP)::VARCHAR = raw_value
        END IS NOT true
    ), accepted AS (
        FROM records ANTI JOIN bad_values USING (file_id, line_no)
        WHERE status = 'LOADED' AND well_formed
    ), outcomes AS (
        SELECT file_id, file_name, status,
               (SELECT count(*) FROM accepted a WHERE a.file_id = h.file_id) AS n_accepted,
               (SELECT count(*) FROM records r WHERE r.file_id = h.file_id) AS n_lines
        FROM headers h
    )
    """


def accepted_rows_sql(table: Table) -> str:
    """Return SQL for a table's accepted rows from ``parse_files_sql``, cast to its schema."""
    typed_columns = ", ".join(
        f"nullif(fields[{position}], '')::{column.dataType.simpleString().removesuffix('_ntz')}"
        f" AS {column.name}"
        for position, column in enumerate(table.schema, start=1)
    )
    return f"""
        SELECT {typed_columns}, (received_at, file_id, line_no) AS arrival
        FROM (SELECT * REPLACE (if(file_name = '{table.file_name}', fields, NULL) AS fields)
              FROM accepted)
        WHERE file_name = '{table.file_name}'
    """


PARSED_FEED_CTES = parse_files_sql("feed_files")


def _load_counts_sql(table: Table) -> str:
    key = ", ".join(table.key) or "NULL"
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key) or "false"
    duplicate_count = f"count(*) FILTER ({key_not_null}) - count(DISTINCT ({key})) FILTER ({key_not_null})"
    return f"""
        SELECT '{table.name}' AS tbl, count(*) - ({duplicate_count}) AS n_rows, {duplicate_count} AS n_refused
        FROM {table.name}
    """


SETUP_TABLES = " UNION ALL ".join(_load_counts_sql(table) for table in INPUT_TABLES)

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS tbl, count(*) AS n_rows FROM {table.name}"
    for table in INPUT_TABLES
)

REFRESH_TABLES = """
SELECT tbl, business_date, count(*) AS n_rows, sum(ifnull(amount, 0)) AS control_total
FROM (
    SELECT 'securities_master', NULL::DATE, 0::DECIMAL(28,4) FROM securities_master
    UNION ALL SELECT 'vendor_prices', price_date, close_price FROM vendor_prices
    UNION ALL SELECT 'internal_prices', price_date, close_price FROM internal_prices
    UNION ALL SELECT 'trade_transactions', txn_date, amount FROM trade_transactions
    UNION ALL SELECT 'gl_entries', entry_date, ifnull(debit, 0) - ifnull(credit, 0) FROM gl_entries
    UNION ALL SELECT 'budget_vs_actuals', NULL, actual_amount FROM budget_vs_actuals
) amounts(tbl, business_date, amount)
GROUP BY ALL
"""


def _key_violations_sql(table: Table) -> str:
    key = ", ".join(table.key)
    key_projection = f"{key} AS row_id" if key in ("txn_id", "gl_id") else key
    return f"""(
        SELECT '{table.name}' AS tbl, {key_projection}, count(*) AS n_rows, count(DISTINCT r) AS n_versions
        FROM {table.name} r GROUP BY {key}
        HAVING count(*) > 1 OR {" OR ".join(f"{name} IS NULL" for name in table.key)}
    )"""


KEY_VIOLATIONS = f"""
SELECT tbl, price_date, security_id, row_id, n_rows, n_versions
FROM ({" UNION ALL BY NAME ".join(_key_violations_sql(table) for table in INPUT_TABLES if table.key)})
"""

UNKNOWN_SECURITIES = """
SELECT security_id, count(*) FILTER (feed = 1) AS vendor_rows,
       count(*) FILTER (feed = 2) AS internal_rows, count(*) FILTER (feed = 3) AS txn_rows,
       count(*) FILTER (feed = 4) AS gl_rows, min(seen) AS first_seen, max(seen) AS last_seen,
       (SELECT min(m.security_id) FROM securities_master m
        WHERE upper(trim(m.security_id, ' ')) = upper(trim(used.security_id, ' '))) AS likely_id
FROM (
    SELECT 1, security_id, price_date FROM vendor_prices
    UNION ALL SELECT 2, security_id, price_date FROM internal_prices
    UNION ALL SELECT 3, security_id, txn_date FROM trade_transactions
    UNION ALL SELECT 4, security_id, entry_date FROM gl_entries
) used(feed, security_id, seen)
ANTI JOIN securities_master USING (security_id)
WHERE security_id IS NOT NULL GROUP BY security_id
"""

LEDGER_ROW_CHECKS = """
SELECT 'TRANSACTION' AS side, txn_id AS item_id, 'MISSING FIELD' AS rule FROM trade_transactions
WHERE txn_date IS NULL OR account_id IS NULL OR amount IS NULL
UNION ALL SELECT 'TRANSACTION', txn_id, 'UNKNOWN TYPE' FROM trade_transactions
WHERE ifnull(txn_type, '') NOT IN ('BUY', 'SELL', 'DIVIDEND', 'COUPON')
UNION ALL SELECT 'TRANSACTION', txn_id, 'WRONG SIGN' FROM trade_transactions
WHERE txn_type = 'SELL' AND amount > 0 OR txn_type IN ('BUY', 'DIVIDEND', 'COUPON') AND amount < 0
UNION ALL SELECT 'TRANSACTION', txn_id, 'AMOUNT MISMATCH' FROM trade_transactions
WHERE abs(abs(amount) - abs(quantity::DECIMAL(20,0) * price)) > 0.01
UNION ALL SELECT 'GL', gl_id, 'MISSING FIELD' FROM gl_entries
WHERE entry_date IS NULL OR account_id IS NULL OR debit IS NULL OR credit IS NULL
UNION ALL SELECT 'GL', gl_id, 'WRONG SIGN' FROM gl_entries WHERE debit < 0 OR credit < 0
UNION ALL SELECT 'GL', gl_id, 'BOTH SIDES' FROM gl_entries WHERE debit <> 0 AND credit <> 0
"""

PRICE_ROW_CHECKS = """
SELECT feed, price_date, security_id, close_price, unnest(
    if(price_date IS NULL OR security_id IS NULL, ['MISSING KEY'], [])
    || if(close_price IS NULL, ['NO PRICE'], [])
    || if(close_price <= 0, ['NOT POSITIVE'], [])
    || if(loaded_at < price_date, ['LOADED EARLY'], [])
) AS rule
FROM (
    SELECT 'VENDOR' AS feed, * FROM vendor_prices
    UNION ALL BY NAME SELECT 'INTERNAL' AS feed, * FROM internal_prices
)
"""

BUDGET_ROW_CHECKS = f"""
SELECT month, department, budget AS budget_amount, actual AS actual_amount, category, unnest(
    if(month_start IS NULL, ['UNREADABLE MONTH'], [])
    || if(department IS NULL OR category IS NULL OR budget IS NULL, ['MISSING FIELD'], [])
    || if(ifnull(budget, 0) = 0 AND actual > 0, ['UNBUDGETED SPEND'], [])
    || if(budget < 0, ['NEGATIVE BUDGET'], [])
) AS rule
FROM {BUDGET_LINES}
"""

LOAD_TYPED = f"""
WITH {PARSED_FEED_CTES}
SELECT file_id, file_name, status, n_accepted, n_lines - n_accepted AS n_rejected FROM outcomes
"""

HEADER_CHECK = f"""
WITH {PARSED_FEED_CTES}
SELECT file_id, file_name,
       CASE WHEN expected IS NULL THEN 'UNKNOWN FILE'
            WHEN NOT list_has_any(names, expected) THEN 'NO HEADER'
            WHEN NOT list_has_all(names, expected) THEN 'MISSING COLUMNS'
            WHEN len(names) > len(expected) THEN 'EXTRA COLUMNS'
            ELSE 'WRONG ORDER' END AS problem,
       nullif(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], ','), '')
       AS missing_columns
FROM headers WHERE status <> 'LOADED'
"""

REJECTED_VALUES = f"""
WITH {PARSED_FEED_CTES}
SELECT file_id, line_no, column_name, raw_value, 'BAD VALUE' AS reason FROM bad_values
UNION ALL
SELECT file_id, line_no, '*', text, 'BAD LINE' FROM records
WHERE status = 'LOADED' AND NOT well_formed
"""

REPAIR_AMOUNTS = f"""
WITH {PARSED_FEED_CTES}
SELECT file_id, line_no, column_name, raw_value,
       if(regexp_full_match(signed, number_shape), signed, NULL)::DECIMAL(16,4) AS repaired_value
FROM (
    SELECT *, regexp_replace(raw_value, '[$€£•, ]', '', 'g') AS bare,
           if(bare LIKE '(%)', '-' || bare[2:-2], bare) AS signed
    FROM bad_values WHERE kind = 'decimal'
)
"""

CLEAN_INPUT_FOLDER = f"""
WITH {PARSED_FEED_CTES}, repairs AS ({REPAIR_AMOUNTS}), mended AS (
    SELECT file_id, line_no FROM bad_values LEFT JOIN repairs USING (file_id, line_no, column_name)
    GROUP BY ALL HAVING count(repaired_value) = count(*)
), kept_values AS (
    SELECT file_id, line_no, column_name, try_cast(fields[column_no] AS DECIMAL(16,4)) AS as_sent
    FROM records JOIN declared USING (file_name)
    SEMI JOIN (SELECT file_id, line_no FROM accepted UNION ALL FROM mended) USING (file_id, line_no)
    WHERE kind = 'decimal'
), counted AS (
    SELECT file_id, file_name, n_accepted AS n_sound,
           (SELECT count(*) FROM mended m WHERE m.file_id = o.file_id) AS n_repaired, n_lines
    FROM outcomes o
)
SELECT file_id, file_name,
       CASE WHEN problem IS NOT NULL THEN 'REFUSED'
            WHEN n_lines > n_sound + n_repaired THEN 'INCOMPLETE'
            WHEN n_repaired > 0 THEN 'REPAIRED' ELSE 'CLEAN' END AS verdict,
       problem, n_sound, n_repaired, n_lines - n_sound - n_repaired AS n_lost,
       ifnull(total, 0)::DECIMAL(28,4) AS control_total
FROM counted LEFT JOIN ({HEADER_CHECK}) USING (file_id, file_name)
LEFT JOIN (
    SELECT file_id, sum(coalesce(repaired_value, as_sent)) AS total
    FROM kept_values LEFT JOIN repairs USING (file_id, line_no, column_name) GROUP BY file_id
) USING (file_id)
"""
