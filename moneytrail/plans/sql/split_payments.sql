-- The last 24 hours of every transfer below 500,000 TWD, added up anew for each.
WITH rates(code, rate) AS (
    VALUES ('TWD', 1.0), ('USD', 32.42), ('JPY', 0.20), ('AUD', 21.55), ('CNY', 4.46),
           ('EUR', 34.71), ('SEK', 2.91), ('GBP', 41.23), ('HKD', 4.15), ('THB', 0.94),
           ('CAD', 23.51), ('NZD', 20.15), ('CHF', 35.60), ('SGD', 24.08), ('ZAR', 1.78),
           ('MXN', 1.85)
),
txn AS (
    SELECT from_acct, to_acct, txn_date, txn_amt * CAST(rate AS DOUBLE) AS amount,
           CAST(txn_date AS BIGINT) * 86400 + date_part('epoch', CAST(txn_time AS TIME))::BIGINT AS clock
    FROM transfers JOIN rates ON code = currency_type
    WHERE from_acct IS DISTINCT FROM to_acct
),
small AS (
    SELECT from_acct AS acct, true AS is_out, to_acct AS peer, txn_date, clock, CAST(amount AS DECIMAL(24, 6)) AS twd
    FROM txn WHERE amount > 0 AND amount < 500000
    UNION ALL
    SELECT to_acct, false, from_acct, txn_date, clock, CAST(amount AS DECIMAL(24, 6))
    FROM txn WHERE amount > 0 AND amount < 500000 AND to_acct IS NOT NULL
),
recent AS (
    SELECT acct, is_out, txn_date, clock, count(*) OVER w AS n, sum(twd) OVER w AS total
    FROM small WINDOW w AS (PARTITION BY acct, is_out ORDER BY clock RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
),
reached AS (
    SELECT acct, is_out, count(DISTINCT txn_date) AS days, max(total) AS total FROM recent WHERE total >= 500000 GROUP BY acct, is_out
),
peaks AS (
    SELECT acct, is_out, days, total, min(clock) AS clock, arg_min(n, clock) AS n
    FROM reached JOIN recent USING (acct, is_out, total) GROUP BY acct, is_out, days, total
),
peers AS (
    SELECT p.acct, p.is_out, count(DISTINCT peer) AS peers
    FROM peaks p JOIN small s ON s.acct = p.acct AND s.is_out = p.is_out AND s.clock BETWEEN p.clock - 86399 AND p.clock
    GROUP BY p.acct, p.is_out
)
SELECT acct, is_out, days, n AS peak_transfers, peers AS peak_peers, CAST(total AS DOUBLE) AS peak_twd, clock AS peak_time
FROM peaks JOIN peers USING (acct, is_out)
