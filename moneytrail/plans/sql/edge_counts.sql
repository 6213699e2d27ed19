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
)
SELECT from_acct, to_acct, count(*) AS txn_count, sum(txn_amt_twd) AS total_twd
FROM txn WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL
GROUP BY from_acct, to_acct
