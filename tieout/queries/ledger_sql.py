"""DuckDB reference SQL for the ``ledger`` queries, over views named after the input tables."""

from tieout.queries.common_sql import LEDGER_ITEMS


def ledger_cells_sql(transactions_source: str, postings_source: str) -> str:
    """Build SQL that aggregates transaction and GL flows by date and account.

    Rows with a null key are grouped separately for each side, so they never match.
    """
    return f"""(
        SELECT coalesce(txn_date, entry_date) AS recon_date, account_id,
               sum(amount) AS txn_flow, sum(debit) - sum(credit) AS gl_flow,
               ifnull(txn_flow, 0) - ifnull(gl_flow, 0) AS gap
        FROM (FROM {transactions_source} UNION ALL BY NAME FROM {postings_source})
        GROUP BY recon_date, account_id,
                 (coalesce(txn_date, entry_date) IS NULL OR account_id IS NULL) AND gl_id IS NULL
    )"""


def _status(
    no_transactions_label: str, no_postings_label: str, break_label: str
) -> str:
    return f"""CASE WHEN txn_flow IS NULL THEN '{no_transactions_label}'
        WHEN gl_flow IS NULL THEN '{no_postings_label}'
        WHEN gap = 0 THEN 'RECONCILED'
        ELSE if(abs(gap) > 10000, 'CRITICAL BREAK', '{break_label}') END"""


def ledger_report_sql(cells_source: str) -> str:
    """Build the end-of-day ledger report SQL over the given ledger cells."""
    return f"""
        SELECT recon_date, account_id, txn_flow, gl_flow, gap AS break_amount,
               {_status("NO TRANSACTIONS", "NO GL ENTRY", "BREAK")} AS status
        FROM {cells_source}
    """


LEDGER_CELLS = ledger_cells_sql("trade_transactions", "gl_entries")

_DATED_ITEMS = (
    f"(FROM {LEDGER_ITEMS} WHERE item_date IS NOT NULL AND account_id IS NOT NULL)"
)

_SECURITY_GAPS = f"""(
    SELECT item_date, account_id, security_id, sum(booked) AS txn_flow, sum(posted) AS gl_flow,
           sum(booked) - sum(posted) AS gap
    FROM {_DATED_ITEMS} GROUP BY item_date, account_id, security_id
)"""

_DAILY_GAPS = f"""(
    SELECT item_date, account_id, sum(booked) AS booked, sum(posted) AS posted,
           sum(sum(booked) - sum(posted)) OVER (PARTITION BY account_id ORDER BY item_date)
           AS difference
    FROM {_DATED_ITEMS} GROUP BY item_date, account_id
)"""

TXN_DAILY_TOTALS = """
SELECT txn_date, account_id, count(*) AS trade_count,
       sum(if(txn_type = 'BUY', amount, 0)) AS total_buys,
       sum(if(txn_type = 'SELL', amount, 0)) AS total_sells,
       sum(if(txn_type IN ('DIVIDEND', 'COUPON'), amount, 0)) AS income,
       sum(amount) AS net_flow
FROM trade_transactions GROUP BY ALL
"""

GL_DAILY_TOTALS = """
SELECT *, total_debits - total_credits AS net_gl_flow
FROM (
    SELECT entry_date, account_id, count(*), sum(debit), sum(credit) FROM gl_entries GROUP BY ALL
) totals(entry_date, account_id, gl_entry_count, total_debits, total_credits)
"""

LEDGER_RECON = f"""
SELECT recon_date, account_id, txn_flow AS txn_net_flow, gl_flow AS gl_net_flow,
       txn_flow - gl_flow AS break_amount,
       {_status("NO TRANSACTIONS FOUND", "NO GL ENTRIES FOUND", "BREAK — INVESTIGATE")}
       AS recon_status
FROM {LEDGER_CELLS}
"""

BREAK_SUMMARY = f"""
SELECT recon_date, count(*) AS total_accounts, count(*) FILTER (gap = 0) AS reconciled,
       count(*) FILTER (gap <> 0) AS breaks, sum(abs(gap)) AS total_break_amount
FROM {LEDGER_CELLS} GROUP BY ALL
"""

BREAK_AGING = f"""
SELECT * EXCLUDE (recon_status), DATE '2025-03-20' - recon_date AS days_outstanding,
       CASE WHEN days_outstanding > 5 THEN 'AGED — ESCALATE'
            WHEN days_outstanding > 2 THEN 'AGING — PRIORITY'
            ELSE 'RECENT' END AS aging_status
FROM ({LEDGER_RECON}) WHERE abs(break_amount) > 0.01
"""

LEDGER_REPORT = ledger_report_sql(LEDGER_CELLS)

ACCOUNT_BALANCES = f"""
SELECT account_id, ifnull(sum(txn_flow), 0) AS txn_balance, ifnull(sum(gl_flow), 0) AS gl_balance,
       txn_balance - gl_balance AS difference,
       count(*) FILTER (status <> 'RECONCILED') AS flagged_days
FROM ({LEDGER_REPORT}) GROUP BY account_id
"""

BREAK_DRILLDOWN = f"""
SELECT item_date AS recon_date, account_id,
       row_number() OVER (cell ORDER BY abs(gap) DESC, security_id NULLS FIRST) AS place,
       security_id, txn_flow, gl_flow, gap AS break_amount, sum(gap) OVER cell AS cell_break
FROM {_SECURITY_GAPS} WHERE gap <> 0
WINDOW cell AS (PARTITION BY item_date, account_id)
QUALIFY cell_break <> 0
"""

BREAK_EPISODES = f"""
SELECT account_id, min(item_date) AS opened_on, cleared_on,
       arg_min(difference, item_date) AS opening_difference,
       max(abs(difference)) AS peak_difference, cleared_on - min(item_date) AS days_to_clear
FROM (
    SELECT *, min(item_date) FILTER (difference = 0)
              OVER (PARTITION BY account_id ORDER BY item_date DESC) AS cleared_on
    FROM {_DAILY_GAPS}
)
WHERE difference <> 0 GROUP BY account_id, cleared_on
"""

MONTH_END_ROLLFORWARD = f"""
SELECT account_id, date_trunc('month', item_date)::DATE AS month_start,
       arg_min(difference - booked + posted, item_date) AS opening_difference,
       sum(booked) AS txn_flow, sum(posted) AS gl_flow,
       arg_max(difference, item_date) AS closing_difference,
       count(*) FILTER (booked <> posted) AS break_days
FROM {_DAILY_GAPS} GROUP BY ALL
"""

MISPOSTING_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT item_date, security_id, a.account_id, b.account_id AS other
    FROM {_SECURITY_GAPS} a JOIN {_SECURITY_GAPS} b USING (item_date, security_id)
    WHERE a.gap = -b.gap AND abs(a.gap) > 0.01
), reach AS (
    SELECT account_id, account_id AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (account_id) WHERE origin < other
)
SELECT account_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, n_offsets
FROM (SELECT account_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
JOIN (
    SELECT account_id, count(DISTINCT (item_date, security_id)) AS n_offsets FROM links GROUP BY ALL
) USING (account_id)
"""

AUDIT_SAMPLE = """
WITH line AS (
    SELECT gl_id, max(abs(ifnull(debit, 0)) + abs(ifnull(credit, 0))) AS weight,
           sum(weight) OVER (ORDER BY gl_id) AS cumulative_weight,
           ((cumulative_weight + 500000) * 100)::HUGEINT // 100000000 AS points_so_far
    FROM gl_entries GROUP BY gl_id
)
SELECT gl_id, weight, cumulative_weight,
       (points_so_far - lag(points_so_far, 1, 0) OVER (ORDER BY gl_id))::BIGINT AS n_hits
FROM line QUALIFY n_hits > 0
"""
