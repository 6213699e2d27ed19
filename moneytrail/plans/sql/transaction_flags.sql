WITH rates(code, rate) AS (
  -- TWD exchange rates of the sixteen priced currencies
  VALUES ('TWD', 1.0), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46),
         ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94),
         ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78),
         ('MXN', 1.85)
)
SELECT t.from_acct, t.to_acct, t.txn_date, t.txn_time,
       t.txn_amt * CAST(r.rate AS DOUBLE) AS txn_amt_twd,
       CAST(split_part(t.txn_time, ':', 1) AS INTEGER) BETWEEN 1 AND 5 AS is_night_txn,
       coalesce(t.txn_amt * CAST(r.rate AS DOUBLE) % 1000 = 0, false) AS is_round_amount,
       CAST(((t.txn_date % 7) + 7) % 7 AS INTEGER) AS day_of_week,
       ((t.txn_date % 7) + 7) % 7 IN (5, 6) AS is_weekend
FROM transfers t LEFT JOIN rates r ON r.code = t.currency_type
