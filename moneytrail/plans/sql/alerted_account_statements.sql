-- Every leg of the alerted accounts, with running totals over all legs up to its second.
WITH rates AS (
    SELECT * FROM (VALUES ('TWD', 1.0::DOUBLE), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46), ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94), ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78), ('MXN', 1.85)) AS r(code, rate)
),
txn AS (
    SELECT t.*, txn_amt * rate::DOUBLE AS txn_amt_twd, txn_date::BIGINT * 86400 + date_diff('second', TIME '00:00:00', txn_time::TIME) AS txn_timestamp
    FROM transfers t LEFT JOIN rates ON currency_type = code
),
legs AS (
    SELECT from_acct AS acct, to_acct AS peer, TRUE AS is_out, * FROM txn
    UNION ALL
    SELECT to_acct, from_acct, FALSE, * FROM txn
)
SELECT acct, txn_timestamp, is_out, peer, coalesce(peer IN (SELECT acct FROM alerts WHERE acct IS NOT NULL), FALSE) AS peer_alerted, txn_amt, currency_type, txn_amt_twd,
    sum(CASE WHEN is_out THEN 0 ELSE coalesce(txn_amt_twd, 0) END) OVER upto AS received_so_far_twd,
    sum(CASE WHEN is_out THEN coalesce(txn_amt_twd, 0) ELSE 0 END) OVER upto AS sent_so_far_twd,
    first_alert_date
FROM legs JOIN (SELECT acct, min(event_date) AS first_alert_date FROM alerts GROUP BY acct) USING (acct)
WINDOW upto AS (PARTITION BY acct ORDER BY txn_timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
