-- Every day after a silence of 30 days, with the week from it on added up anew.
WITH rates(code, rate) AS (
    VALUES ('TWD', 1.0), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46),
           ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94),
           ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78),
           ('MXN', 1.85)
),
txn AS (
    SELECT from_acct, to_acct, txn_date AS day, coalesce(txn_amt * CAST(rate AS DOUBLE), 0) AS twd
    FROM transfers LEFT JOIN rates ON code = currency_type
),
legs AS (
    SELECT from_acct AS acct, to_acct AS peer, day, 1 AS sent, twd FROM txn
    UNION ALL
    SELECT to_acct, from_acct, day, 0, twd FROM txn WHERE to_acct IS NOT NULL
),
woken AS (
    SELECT acct, day, (SELECT max(day) FROM legs b WHERE b.acct = a.acct AND b.day < a.day) AS before
    FROM (SELECT DISTINCT acct, day FROM legs) a
)
SELECT w.acct, w.day AS txn_date, w.day - before - 1 AS quiet_days,
       sum(1 - sent)::BIGINT AS received, sum(sent)::BIGINT AS sent, sum((1 - sent) * twd) AS received_twd, sum(sent * twd) AS sent_twd,
       count(DISTINCT peer) FILTER (peer <> w.acct AND NOT EXISTS (
           SELECT 1 FROM legs o WHERE o.acct = w.acct AND o.peer = l.peer AND o.day < w.day)) AS new_peers,
       (SELECT min(event_date) FROM alerts x WHERE x.acct = w.acct AND event_date >= w.day) AS next_alert_date
FROM woken w JOIN legs l ON l.acct = w.acct AND l.day BETWEEN w.day AND w.day + 6
WHERE w.day - before - 1 >= 30
GROUP BY w.acct, w.day, before
