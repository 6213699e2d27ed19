-- Transfers from or to an account that was alerted by their day.
WITH rates AS (
    SELECT * FROM (VALUES ('TWD', 1.0::DOUBLE), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46), ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94), ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78), ('MXN', 1.85)) AS r(code, rate)
),
screened AS (
    SELECT from_acct, to_acct, txn_date::BIGINT * 86400 + date_diff('second', TIME '00:00:00', txn_time::TIME) AS txn_timestamp, txn_amt * rate::DOUBLE AS txn_amt_twd,
        (SELECT max(event_date) FROM alerts WHERE acct = from_acct AND event_date <= txn_date) AS from_alert_date,
        (SELECT max(event_date) FROM alerts WHERE acct = to_acct AND event_date <= txn_date) AS to_alert_date
    FROM transfers LEFT JOIN rates ON currency_type = code
)
SELECT * FROM screened WHERE from_alert_date IS NOT NULL OR to_alert_date IS NOT NULL
