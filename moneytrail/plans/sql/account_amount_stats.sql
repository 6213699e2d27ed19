WITH rates(code, rate) AS (
  -- TWD exchange rates of the sixteen priced currencies
  VALUES ('TWD', 1.0), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46),
         ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94),
         ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78),
         ('MXN', 1.85)
),
txn AS (
  SELECT t.from_acct, t.to_acct,
         CASE t.is_self_txn WHEN 'Y' THEN 1 WHEN 'N' THEN 0 WHEN 'UNK' THEN -1 END AS is_self_txn_enc,
         t.txn_amt * CAST(r.rate AS DOUBLE) AS txn_amt_twd,
         t.txn_date,
         CAST(split_part(t.txn_time, ':', 1) AS INTEGER) * 3600
           + CAST(split_part(t.txn_time, ':', 2) AS INTEGER) * 60
           + CAST(split_part(t.txn_time, ':', 3) AS INTEGER) AS txn_time_seconds,
         CAST(split_part(t.txn_time, ':', 1) AS INTEGER) AS txn_hour,
         t.currency_type,
         CASE WHEN t.channel_type = 'UNK' THEN -1 ELSE CAST(t.channel_type AS INTEGER) END AS channel_type,
         CAST(t.txn_date AS BIGINT) * 86400
           + CAST(split_part(t.txn_time, ':', 1) AS INTEGER) * 3600
           + CAST(split_part(t.txn_time, ':', 2) AS INTEGER) * 60
           + CAST(split_part(t.txn_time, ':', 3) AS INTEGER) AS txn_timestamp
  FROM transfers t LEFT JOIN rates r ON r.code = t.currency_type
),
bounds AS (
  SELECT max(txn_date) AS t, min(txn_date) AS first_day,
         CASE WHEN max(txn_date) = min(txn_date) THEN 31536000
              ELSE CAST(max(txn_date) - min(txn_date) AS BIGINT) * 86400 END AS span
  FROM transfers
),
accounts AS (
  SELECT from_acct AS acct FROM txn WHERE from_acct IS NOT NULL
  UNION SELECT to_acct FROM txn WHERE to_acct IS NOT NULL
),
sends AS (SELECT from_acct AS acct, to_acct AS peer, * FROM txn WHERE from_acct IS NOT NULL),
receipts AS (SELECT to_acct AS acct, from_acct AS peer, * FROM txn WHERE to_acct IS NOT NULL),
legs AS (SELECT acct, peer, txn_date, txn_hour, txn_timestamp FROM sends
         UNION ALL SELECT acct, peer, txn_date, txn_hour, txn_timestamp FROM receipts),
sent AS (SELECT acct, count(*) AS sent_count, sum(coalesce(txn_amt_twd, 0)) AS total_sent_twd FROM sends GROUP BY acct),
received AS (SELECT acct, count(*) AS received_count, sum(coalesce(txn_amt_twd, 0)) AS total_received_twd FROM receipts GROUP BY acct),
pt AS (
  SELECT s.acct, count(*) AS pass_through_day_count
  FROM (SELECT DISTINCT acct, txn_date FROM sends) s
  JOIN (SELECT DISTINCT acct, txn_date FROM receipts) r ON s.acct = r.acct AND s.txn_date = r.txn_date
  GROUP BY s.acct
),
ss AS (SELECT acct, avg(txn_amt_twd) a, stddev_samp(txn_amt_twd) sd, max(txn_amt_twd) mx, min(txn_amt_twd) mn FROM sends GROUP BY acct),
rs AS (SELECT acct, avg(txn_amt_twd) a, stddev_samp(txn_amt_twd) sd, max(txn_amt_twd) mx, min(txn_amt_twd) mn FROM receipts GROUP BY acct)
SELECT a.acct,
       coalesce(ss.a, 0) AS avg_sent, coalesce(ss.sd, 0) AS std_sent,
       coalesce(ss.mx, 0) AS max_sent, coalesce(ss.mn, 0) AS min_sent,
       coalesce(rs.a, 0) AS avg_received, coalesce(rs.sd, 0) AS std_received,
       coalesce(rs.mx, 0) AS max_received, coalesce(rs.mn, 0) AS min_received
FROM accounts a LEFT JOIN ss USING (acct) LEFT JOIN rs USING (acct)
