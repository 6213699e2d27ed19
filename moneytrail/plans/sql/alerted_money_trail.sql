-- Every trail out of an alerted account, extended by later transfers of the same day.
WITH RECURSIVE moves AS (
    SELECT DISTINCT from_acct, to_acct, txn_date,
           CAST(txn_date AS BIGINT) * 86400 + date_part('epoch', CAST(txn_time AS TIME))::BIGINT AS clock
    FROM transfers
), trail AS (
    SELECT to_acct, txn_date, clock, 1 AS hops
    FROM moves WHERE from_acct IN (SELECT acct FROM alerts WHERE acct IS NOT NULL)
    UNION
    SELECT m.to_acct, m.txn_date, m.clock, t.hops + 1
    FROM trail t JOIN moves m ON m.from_acct = t.to_acct AND m.txn_date = t.txn_date AND m.clock > t.clock
)
SELECT to_acct AS acct, txn_date, min(hops) AS hops, min(clock) AS first_arrival
FROM trail WHERE to_acct IS NOT NULL
GROUP BY to_acct, txn_date
