"""Reference SQL (DuckDB dialect) stating what the account-risk queries return."""

_CLOCK_OK = """(regexp_full_match(txn_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
     AND TRY_CAST(substr(txn_time, 1, 2) AS INT) <= 23 AND TRY_CAST(substr(txn_time, 4, 2) AS INT) <= 59
     AND TRY_CAST(substr(txn_time, 7, 2) AS INT) <= 59)"""

LEDGER_INGEST_SQL = f"""
SELECT DISTINCT txn_id, account_id, counterparty, direction, amount, balance, counterparty_bank, txn_date,
       (TRY_CAST(substr(txn_time, 1, 2) AS INT) * 3600 + TRY_CAST(substr(txn_time, 4, 2) AS INT) * 60 + TRY_CAST(substr(txn_time, 7, 2) AS INT))::INTEGER AS txn_second,
       channel, summary_code, counterparty_name_len
FROM ledger
WHERE amount IS NOT NULL AND txn_time IS NOT NULL AND {_CLOCK_OK}
"""

ACCOUNT_FLOW_TOTALS_SQL = """
WITH f AS (
  SELECT account_id,
         CASE WHEN count(*) FILTER (WHERE direction = 1) > 0
              THEN coalesce(sum(amount) FILTER (WHERE direction = 1), 0.0) END AS inflow_total,
         CASE WHEN count(*) FILTER (WHERE direction = 0) > 0
              THEN coalesce(sum(amount) FILTER (WHERE direction = 0), 0.0) END AS outflow_total
  FROM ledger GROUP BY account_id
)
SELECT a.account_id, f.inflow_total, f.outflow_total,
       CASE WHEN f.outflow_total <> 0 THEN f.inflow_total / f.outflow_total END AS flow_ratio,
       f.inflow_total - f.outflow_total AS flow_diff
FROM accounts a LEFT JOIN f ON f.account_id = a.account_id
"""

MONTHLY_ACCOUNT_FLOWS_SQL = """
WITH m AS (SELECT DISTINCT strftime(txn_date, '%Y-%m') AS version FROM ledger),
f AS (
  SELECT m.version, account_id,
         CASE WHEN count(*) FILTER (WHERE direction = 1) > 0
              THEN coalesce(sum(amount) FILTER (WHERE direction = 1), 0.0) END AS inflow_total,
         CASE WHEN count(*) FILTER (WHERE direction = 0) > 0
              THEN coalesce(sum(amount) FILTER (WHERE direction = 0), 0.0) END AS outflow_total
  FROM m JOIN ledger ON strftime(txn_date, '%Y-%m') <= m.version GROUP BY m.version, account_id
)
SELECT m.version, a.account_id, f.inflow_total, f.outflow_total,
       CASE WHEN f.outflow_total <> 0 THEN f.inflow_total / f.outflow_total END AS flow_ratio,
       f.inflow_total - f.outflow_total AS flow_diff
FROM m CROSS JOIN accounts a LEFT JOIN f ON f.version = m.version AND f.account_id = a.account_id
"""

ACCOUNT_CHANNEL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT channel FROM ledger WHERE channel IS NOT NULL),
k AS (SELECT DISTINCT account_id FROM ledger),
c AS (SELECT account_id, channel, count(*) AS n FROM ledger WHERE channel IS NOT NULL GROUP BY 1, 2)
SELECT k.account_id, d.channel, coalesce(c.n, 0)::BIGINT AS n_txn
FROM k CROSS JOIN d LEFT JOIN c ON c.account_id = k.account_id AND c.channel = d.channel
"""

ACCOUNT_COLUMN_PROFILE_SQL = """
WITH l AS (
  SELECT account_id, 'amount' AS column_name, amount::DOUBLE AS value FROM ledger
  UNION ALL SELECT account_id, 'balance', balance::DOUBLE FROM ledger
  UNION ALL SELECT account_id, 'counterparty_name_len', counterparty_name_len::DOUBLE FROM ledger
)
SELECT account_id, column_name, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       median(value) AS median_value, count(DISTINCT value) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value
FROM l GROUP BY account_id, column_name
"""

LEDGER_TIME_PARTS_SQL = f"""
SELECT txn_id,
       CASE WHEN {_CLOCK_OK} THEN TRY_CAST(substr(txn_time, 1, 2) AS INTEGER) END AS txn_hour,
       CASE WHEN {_CLOCK_OK} THEN TRY_CAST(substr(txn_time, 4, 2) AS INTEGER) END AS txn_minute,
       CASE WHEN {_CLOCK_OK} THEN TRY_CAST(substr(txn_time, 7, 2) AS INTEGER) END AS txn_second,
       month(txn_date)::INTEGER AS txn_month, day(txn_date)::INTEGER AS txn_day,
       (isodow(txn_date) - 1)::INTEGER AS txn_weekday
FROM ledger
"""

CATEGORY_CODES_SQL = """
WITH v AS (
  SELECT 'channel' AS column_name, channel AS value FROM ledger
  UNION ALL SELECT 'summary_code', summary_code FROM ledger
  UNION ALL SELECT 'counterparty_bank', counterparty_bank FROM ledger
  UNION ALL SELECT 'branch', branch FROM accounts
), d AS (SELECT DISTINCT column_name, value FROM v WHERE value IS NOT NULL)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code FROM d
"""


def _downcast(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, min({col})::BIGINT AS min_value, max({col})::BIGINT AS max_value,
       CASE WHEN min({col}) IS NULL THEN NULL
            WHEN min({col}) > -128 AND max({col}) < 127 THEN 'tinyint'
            WHEN min({col}) > -32768 AND max({col}) < 32767 THEN 'smallint'
            WHEN min({col}) > -2147483648 AND max({col}) < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM {table}"""


INTEGER_DOWNCAST_REPORT_SQL = " UNION ALL ".join(
    [_downcast("ledger", "direction"), _downcast("ledger", "counterparty_name_len"),
     _downcast("accounts", "gender"), _downcast("accounts", "age")]
)

TABLE_PREVIEW_SQL = """
WITH h AS (SELECT * FROM accounts ORDER BY account_id LIMIT 5),
t AS (SELECT * FROM accounts WHERE account_id NOT IN (SELECT account_id FROM h) ORDER BY account_id DESC LIMIT 5),
n AS (SELECT count(*) AS n_rows FROM accounts)
SELECT h.*, n.n_rows, 5 AS n_cols, 'head' AS "end" FROM h, n
UNION ALL
SELECT t.*, n.n_rows, 5 AS n_cols, 'tail' AS "end" FROM t, n
"""

ACCOUNT_SPINE_SQL = """
WITH ids AS (
  SELECT account_id FROM accounts UNION SELECT account_id FROM ledger UNION SELECT account_id FROM account_flags
)
SELECT i.account_id,
       EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = i.account_id) AS in_accounts,
       EXISTS (SELECT 1 FROM ledger l WHERE l.account_id = i.account_id) AS in_ledger,
       EXISTS (SELECT 1 FROM account_flags f WHERE f.account_id = i.account_id) AS in_flags,
       f.label
FROM ids i LEFT JOIN account_flags f ON f.account_id = i.account_id
WHERE i.account_id IS NOT NULL
"""

_CODED = "".join(
    f"UNION ALL SELECT account_id, '{c}', CASE WHEN {v} IS NOT NULL THEN dense_rank() OVER (ORDER BY {v} NULLS LAST) - 1 END FROM ledger\n"
    for c, v in [("counterparty", "counterparty"), ("counterparty_bank", "counterparty_bank"), ("summary_code", "summary_code"),
                 ("txn_date", "txn_date"), ("txn_time", f"(CASE WHEN {_CLOCK_OK} THEN txn_time END)")]
)

ACCOUNT_CODE_PROFILE_SQL = f"""
WITH t AS (SELECT account_id, txn_date, CASE WHEN {_CLOCK_OK} THEN txn_time END AS t FROM ledger),
l AS (
  SELECT account_id, 'txn_hour' AS column_name, TRY_CAST(substr(t, 1, 2) AS DOUBLE) AS value FROM t
  UNION ALL SELECT account_id, 'txn_minute', TRY_CAST(substr(t, 4, 2) AS DOUBLE) FROM t
  UNION ALL SELECT account_id, 'txn_second', TRY_CAST(substr(t, 7, 2) AS DOUBLE) FROM t
  UNION ALL SELECT account_id, 'txn_month', month(txn_date) FROM t
  UNION ALL SELECT account_id, 'txn_day', day(txn_date) FROM t
  UNION ALL SELECT account_id, 'txn_weekday', isodow(txn_date) - 1 FROM t
  {_CODED}
)
SELECT account_id, column_name, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       median(value) AS median_value, count(DISTINCT value) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value
FROM l GROUP BY account_id, column_name
"""

FLAGGED_COUNTERPARTY_EXPOSURE_SQL = """
WITH t AS (SELECT txn_id, any_value(account_id) AS account_id, any_value(counterparty) AS party,
                  any_value(direction) AS direction, coalesce(any_value(amount), 0) AS amount FROM ledger GROUP BY txn_id),
x AS (SELECT *, party <> account_id AND party IN (SELECT account_id FROM account_flags WHERE label = 1) AS exposed FROM t),
s AS (SELECT account_id, coalesce(sum(amount) FILTER (WHERE exposed AND direction = 1), 0) AS i,
             coalesce(sum(amount) FILTER (WHERE exposed AND direction = 0), 0) AS o,
             count(DISTINCT party) FILTER (WHERE exposed) AS n, sum(amount) AS total FROM x GROUP BY account_id)
SELECT a.account_id, coalesce(i, 0) AS flagged_in, coalesce(o, 0) AS flagged_out, coalesce(n, 0) AS n_flagged_parties,
       (i + o) / nullif(total, 0) AS flagged_share
FROM accounts a LEFT JOIN s ON s.account_id = a.account_id
"""
