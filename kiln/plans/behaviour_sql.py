"""Reference SQL (DuckDB dialect) stating what the customer-behaviour queries return.

Each constant runs over the raw tables registered as views under their own names; the tests
compare the Spark jobs with them.
"""

# Views whose acs_tm is exactly 'yyyy-MM-dd HH:mm' and a real date and time.
_VALID_VIEWS = """
    SELECT cust_wid, page_id, acs_tm, try_strptime(acs_tm, '%Y-%m-%d %H:%M') AS ts
    FROM page_views
    WHERE regexp_full_match(acs_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
      AND try_strptime(acs_tm, '%Y-%m-%d %H:%M') IS NOT NULL
"""

CUSTOMER_VIEW_FEATURES_SQL = f"""
WITH v AS ({_VALID_VIEWS}),
g AS (
  SELECT cust_wid, page_id, day(ts) AS d,
         epoch(ts)::BIGINT - lag(epoch(ts)::BIGINT) OVER (PARTITION BY cust_wid ORDER BY ts, page_id NULLS LAST) AS gap
  FROM v
),
per_day AS (SELECT cust_wid, d, count(*) AS n FROM g GROUP BY cust_wid, d),
day_stats AS (
  SELECT cust_wid, avg(n) AS day_mean, max(n) AS day_max, stddev_samp(n) AS day_std
  FROM per_day GROUP BY cust_wid
),
agg AS (
  SELECT cust_wid,
         count(*) AS n_views,
         count(DISTINCT page_id) AS n_pages,
         count(DISTINCT d) AS n_days,
         nullif(count(*) FILTER (WHERE gap > 3600), 0) AS gap1h_views,
         CASE WHEN count(*) FILTER (WHERE gap > 3600) > 0
              THEN count(DISTINCT page_id) FILTER (WHERE gap > 3600) END AS gap1h_pages,
         nullif(count(*) FILTER (WHERE d > 15), 0) AS late_views,
         CASE WHEN count(*) FILTER (WHERE d > 15) > 0
              THEN count(DISTINCT page_id) FILTER (WHERE d > 15) END AS late_pages,
         avg(gap) AS gap_mean,
         max(gap) AS gap_max,
         stddev_samp(gap) AS gap_std,
         CASE WHEN count(gap) < 3 THEN NULL WHEN stddev_pop(gap) = 0 THEN 0.0 ELSE skewness(gap) END AS gap_skew
  FROM g GROUP BY cust_wid
)
SELECT c.cust_wid, a.n_views, a.n_pages, a.n_days, s.day_mean, s.day_max, s.day_std,
       a.gap1h_views, a.gap1h_pages, a.late_views, a.late_pages,
       a.gap_mean, a.gap_max, a.gap_std, a.gap_skew
FROM bank_customers c
LEFT JOIN agg a ON a.cust_wid = c.cust_wid
LEFT JOIN day_stats s ON s.cust_wid = c.cust_wid
"""

CUSTOMER_PAYMENT_FEATURES_SQL = """
WITH p AS (
  SELECT cust_wid, trx_cd, trx_amt,
         CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M') END AS ts
  FROM payments
),
g AS (
  SELECT cust_wid, epoch(ts)::BIGINT - lag(epoch(ts)::BIGINT) OVER (PARTITION BY cust_wid ORDER BY ts) AS gap
  FROM p WHERE ts IS NOT NULL
),
gs AS (
  SELECT cust_wid, stddev_samp(gap) AS gap_std,
         CASE WHEN count(gap) < 3 THEN NULL WHEN stddev_pop(gap) = 0 THEN 0.0 ELSE skewness(gap) END AS gap_skew
  FROM g GROUP BY cust_wid
),
a AS (
  SELECT cust_wid, count(*) AS n_trx, count(DISTINCT trx_cd) AS n_codes,
         coalesce(sum(trx_amt), 0.0) AS amt_sum, avg(trx_amt) AS amt_mean, min(trx_amt) AS amt_min,
         max(trx_amt) AS amt_max, stddev_samp(trx_amt) AS amt_std,
         CASE WHEN count(*) FILTER (WHERE trx_amt >= 0) > 0 THEN sum(trx_amt) FILTER (WHERE trx_amt >= 0) END AS pos_sum,
         CASE WHEN count(*) FILTER (WHERE trx_amt < 0) > 0 THEN sum(trx_amt) FILTER (WHERE trx_amt < 0) END AS neg_sum
  FROM p GROUP BY cust_wid
)
SELECT c.cust_wid, a.n_trx, a.n_codes, a.amt_sum, a.amt_mean, a.amt_min, a.amt_max, a.amt_std,
       gs.gap_std, gs.gap_skew, a.pos_sum, a.neg_sum
FROM bank_customers c
LEFT JOIN a ON a.cust_wid = c.cust_wid
LEFT JOIN gs ON gs.cust_wid = c.cust_wid
"""

VIEW_GAPS_SQL = f"""
WITH v AS ({_VALID_VIEWS})
SELECT cust_wid, page_id, ts::TIMESTAMP AS view_ts,
       epoch(ts)::BIGINT - lag(epoch(ts)::BIGINT) OVER (PARTITION BY cust_wid ORDER BY ts, page_id NULLS LAST) AS gap_seconds
FROM v
"""

DAYPART_VIEW_COUNTS_SQL = f"""
WITH v AS ({_VALID_VIEWS})
SELECT cust_wid,
       nullif(count(*) FILTER (WHERE hour(ts) >= 21 OR hour(ts) <= 7), 0) AS night_views,
       nullif(count(*) FILTER (WHERE hour(ts) BETWEEN 8 AND 11), 0) AS morning_views,
       nullif(count(*) FILTER (WHERE hour(ts) BETWEEN 12 AND 14), 0) AS noon_views,
       nullif(count(*) FILTER (WHERE hour(ts) BETWEEN 15 AND 20), 0) AS afternoon_views
FROM v GROUP BY cust_wid
"""

VIEW_ACTIVITY_GRID_SQL = f"""
WITH v AS ({_VALID_VIEWS})
SELECT cust_wid, day(ts)::INTEGER AS day_of_month, hour(ts)::INTEGER AS hour, count(*) AS n_views
FROM v GROUP BY 1, 2, 3
"""

VIEW_SEQUENCES_SQL = f"""
WITH v AS ({_VALID_VIEWS})
SELECT cust_wid,
       list(page_id ORDER BY ts, page_id) AS pages,
       string_agg(page_id, ' ' ORDER BY ts, page_id) AS page_text
FROM v WHERE page_id IS NOT NULL
GROUP BY cust_wid
"""

CUSTOMER_LABEL_SPLIT_SQL = """
SELECT cust_wid,
       CASE WHEN label IS NULL THEN NULL WHEN label = 0 THEN 0 ELSE 1 END::INTEGER AS target,
       CASE WHEN label IS NULL THEN 'score' ELSE 'train' END AS split
FROM bank_customers
"""

CUSTOMER_SAMPLE_SQL = """
WITH s AS (SELECT cust_wid FROM bank_customers ORDER BY md5(cust_wid) LIMIT 1000)
SELECT v.cust_wid, v.page_id, v.acs_tm FROM page_views v JOIN s ON s.cust_wid = v.cust_wid
"""

CUSTOMER_INDEX_SQL = """
SELECT cust_wid, (row_number() OVER (ORDER BY cust_wid) - 1)::BIGINT AS idx FROM bank_customers
"""

CUSTOMER_DAY_COUNTS_SQL = f"""
WITH v AS ({_VALID_VIEWS})
SELECT cust_wid, page_id, acs_tm, day(ts)::INTEGER AS day,
       count(*) OVER (PARTITION BY cust_wid, day(ts)) AS day_views
FROM v
"""

FIRST_VIEW_PER_CUSTOMER_DAY_SQL = f"""
WITH v AS ({_VALID_VIEWS}),
r AS (
  SELECT cust_wid, ts, page_id,
         row_number() OVER (PARTITION BY cust_wid, ts::DATE ORDER BY ts, page_id NULLS LAST) AS rn
  FROM v
)
SELECT cust_wid, ts::DATE AS view_date, ts::TIMESTAMP AS first_tm, page_id FROM r WHERE rn = 1
"""

PAGE_VIEW_INGEST_SQL = f"""
WITH v AS ({_VALID_VIEWS})
SELECT cust_wid, page_id, ts::TIMESTAMP AS view_ts, ts::DATE AS view_date FROM v
"""

VIEW_SESSIONS_SQL = f"""
WITH v AS ({_VALID_VIEWS}),
g AS (SELECT cust_wid, page_id, ts, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY cust_wid ORDER BY ts) > 3600 AS opens FROM v),
s AS (SELECT cust_wid, page_id, ts, count(*) FILTER (WHERE opens) OVER (PARTITION BY cust_wid ORDER BY ts) AS session_no FROM g)
SELECT cust_wid, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_views, count(DISTINCT page_id) AS n_pages
FROM s GROUP BY cust_wid, session_no
"""

PAGE_TRANSITIONS_SQL = f"""
WITH v AS ({_VALID_VIEWS}),
g AS (SELECT cust_wid, page_id, ts, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY cust_wid ORDER BY ts) > 3600 AS opens FROM v),
s AS (SELECT cust_wid, page_id, ts, count(*) FILTER (WHERE opens) OVER (PARTITION BY cust_wid ORDER BY ts) AS session_no FROM g),
m AS (SELECT cust_wid, page_id, lead(page_id) OVER (PARTITION BY cust_wid, session_no ORDER BY ts, page_id) AS next_page_id
      FROM s WHERE page_id IS NOT NULL)
SELECT page_id, next_page_id, count(*) AS n_moves, count(DISTINCT cust_wid) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS move_share
FROM m WHERE next_page_id IS NOT NULL GROUP BY page_id, next_page_id
"""

CUSTOMER_FEATURE_DRIFT_SQL = f"""
WITH wide_views AS ({CUSTOMER_VIEW_FEATURES_SQL}), wide_payments AS ({CUSTOMER_PAYMENT_FEATURES_SQL}),
long AS (
  SELECT 'views' AS source, cust_wid, feature, value FROM (SELECT cust_wid, CAST(COLUMNS(* EXCLUDE (cust_wid)) AS DOUBLE) FROM wide_views)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cust_wid))))
  UNION ALL
  SELECT 'payments', cust_wid, feature, value FROM (SELECT cust_wid, CAST(COLUMNS(* EXCLUDE (cust_wid)) AS DOUBLE) FROM wide_payments)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cust_wid))))
),
v AS (SELECT source, feature, round(value, 6) AS value, label IS NOT NULL AS train FROM long JOIN bank_customers USING (cust_wid)),
n AS (
  SELECT source, feature, count(value) FILTER (WHERE train) AS n_train, count(value) FILTER (WHERE NOT train) AS n_score,
         count(*) FILTER (WHERE train) AS all_train, count(*) FILTER (WHERE NOT train) AS all_score
  FROM v GROUP BY source, feature
),
c AS (
  SELECT source, feature, abs(
           sum(count(*) FILTER (WHERE train)) OVER w / nullif(max(n_train), 0)
           - sum(count(*) FILTER (WHERE NOT train)) OVER w / nullif(max(n_score), 0)) AS gap
  FROM v JOIN n USING (source, feature) WHERE value IS NOT NULL GROUP BY source, feature, value
  WINDOW w AS (PARTITION BY source, feature ORDER BY value)
)
SELECT source, feature, n_train, n_score, 1 - n_train / nullif(all_train, 0) AS null_share_train,
       1 - n_score / nullif(all_score, 0) AS null_share_score, max_gap
FROM n LEFT JOIN (SELECT source, feature, max(gap) AS max_gap FROM c GROUP BY source, feature) USING (source, feature)
"""
