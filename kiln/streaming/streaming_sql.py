"""Reference SQL (DuckDB dialect): the batch results the maintained streaming tables must equal."""

DAILY_VIEW_STREAM_SQL = """
SELECT cust_wid, try_strptime(acs_tm, '%Y-%m-%d %H:%M')::DATE AS view_date, count(*) AS n_views, count(DISTINCT page_id) AS n_pages
FROM page_views
WHERE regexp_full_match(acs_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(acs_tm, '%Y-%m-%d %H:%M') IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_BALANCE_STREAM_SQL = """
SELECT cust_wid, count(*) AS n_trx,
       sum(trx_amt) FILTER (WHERE trx_amt >= 0) AS pos_sum,
       sum(trx_amt) FILTER (WHERE trx_amt < 0) AS neg_sum,
       max(CASE WHEN regexp_full_match(trx_tm, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(trx_tm, '%Y-%m-%d %H:%M') END)::TIMESTAMP AS last_tm
FROM payments GROUP BY cust_wid
"""
