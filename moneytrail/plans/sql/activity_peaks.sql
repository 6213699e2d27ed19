-- The last 24 hours of every leg, added up anew for each.
WITH rates(code, rate) AS (
    VALUES ('TWD', 1.0), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46),
           ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94),
           ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78),
           ('MXN', 1.85)
),
txn AS (
    SELECT from_acct, to_acct, coalesce(txn_amt * CAST(rate AS DOUBLE), 0) AS twd,
           CAST(txn_date AS BIGINT) * 86400 + date_part('epoch', CAST(txn_time AS TIME))::BIGINT AS clock
    FROM transfers LEFT JOIN rates ON code = currency_type
),
legs AS (
    SELECT from_acct AS acct, 1 AS sent, 0 AS received, twd, clock FROM txn
    UNION ALL
    SELECT to_acct, 0, 1, twd, clock FROM txn WHERE to_acct IS NOT NULL
),
recent AS (
    SELECT acct, sum(received) OVER w AS r, sum(sent) OVER w AS s, sum(received * twd) OVER w AS rt, sum(sent * twd) OVER w AS st
    FROM legs WINDOW w AS (PARTITION BY acct ORDER BY clock RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
)
SELECT acct, max(r)::BIGINT AS peak_received_24h, max(s)::BIGINT AS peak_sent_24h, max(rt) AS peak_received_24h_twd, max(st) AS peak_sent_24h_twd
FROM recent GROUP BY acct
