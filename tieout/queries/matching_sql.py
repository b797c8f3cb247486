"""DuckDB SQL equivalents of the ``matching`` queries, run on views named after the input tables."""

from tieout.queries.common_sql import LEDGER_ITEMS

_RANKED_ITEMS = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY side, item_date, account_id, security_id, amount ORDER BY item_id
    ) AS turn
    FROM {LEDGER_ITEMS}
)"""

_PAIRED_ITEMS = f"""(
    SELECT mine.*, theirs.side IS NOT NULL AS paired
    FROM {_RANKED_ITEMS} mine
    LEFT JOIN {_RANKED_ITEMS} theirs
      ON mine.side <> theirs.side AND mine.turn = theirs.turn AND mine.amount = theirs.amount
     AND mine.item_date = theirs.item_date AND mine.account_id = theirs.account_id
     AND mine.security_id = theirs.security_id
)"""

DUPLICATE_ITEMS = f"""
SELECT side, item_date, account_id, security_id, amount,
       count(*) AS copies, count(DISTINCT item_id) AS n_ids, min(item_id) AS first_id
FROM {LEDGER_ITEMS} GROUP BY ALL HAVING copies > 1
"""

MATCH_ITEMS = f"""
SELECT item_date, account_id, security_id, amount, t.item_id AS txn_id, g.item_id AS gl_id,
       CASE WHEN gl_id IS NULL THEN 'TRANSACTION ONLY' WHEN txn_id IS NULL THEN 'GL ONLY'
            ELSE 'MATCHED' END AS status
FROM (FROM {_RANKED_ITEMS} WHERE side = 'TRANSACTION') t
FULL JOIN (FROM {_RANKED_ITEMS} WHERE side = 'GL') g
USING (item_date, account_id, security_id, amount, turn)
"""

MATCH_WATERFALL = f"""
WITH after_second AS (
    SELECT *, item_date IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL AS enters,
           security_id IS NOT NULL AND min(side) OVER rest <> max(side) OVER rest
           AND sum(booked - posted) OVER rest = 0 AS by_security
    FROM {_PAIRED_ITEMS}
    WINDOW rest AS (PARTITION BY item_date, account_id, security_id, paired, amount IS NULL)
)
SELECT side, item_id, amount,
       CASE WHEN paired THEN 'ONE TO ONE'
            WHEN enters AND by_security THEN 'SECURITY TOTAL'
            WHEN enters AND min(side) OVER rest <> max(side) OVER rest
                 AND sum(booked - posted) OVER rest = 0 THEN 'DAY TOTAL'
            ELSE 'UNMATCHED' END AS rule
FROM after_second
WINDOW rest AS (PARTITION BY item_date, account_id, paired, by_security, enters)
"""

POSTING_ERROR_CAUSES = f"""
WITH unpaired AS (
    FROM {_PAIRED_ITEMS}
    WHERE NOT paired AND item_date IS NOT NULL AND account_id IS NOT NULL
      AND security_id IS NOT NULL AND amount IS NOT NULL
)
SELECT t.item_id AS txn_id, t.item_date, t.account_id, t.security_id, t.amount,
       CASE WHEN bool_or(g.account_id = t.account_id AND g.amount = t.amount
                         AND g.item_date - t.item_date BETWEEN 1 AND 5) THEN 'POSTED LATE'
            WHEN bool_or(g.item_date = t.item_date AND g.amount = t.amount
                         AND g.account_id <> t.account_id) THEN 'WRONG ACCOUNT'
            WHEN bool_or(g.item_date = t.item_date AND g.account_id = t.account_id
                         AND g.amount = -t.amount) THEN 'WRONG SIDE'
            WHEN bool_or(g.item_date = t.item_date AND g.account_id = t.account_id)
                 THEN 'OTHER AMOUNT'
            ELSE 'NO CANDIDATE' END AS cause
FROM (FROM unpaired WHERE side = 'TRANSACTION') t
LEFT JOIN (FROM unpaired WHERE side = 'GL') g ON g.security_id = t.security_id
GROUP BY t.item_id, t.item_date, t.account_id, t.security_id, t.amount, t.turn
"""

HEAVY_BREAK_ACCOUNTS = f"""
SELECT account_id, count(*) AS est_items, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM {_PAIRED_ITEMS} WHERE NOT paired AND account_id IS NOT NULL
GROUP BY account_id QUALIFY est_items * 100 >= total_items
"""
