-- Every chain by its first and last transfer, then the longest per account and day.
WITH RECURSIVE moves AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT from_acct, to_acct, txn_date,
               CAST(txn_date AS BIGINT) * 86400 + date_part('epoch', CAST(txn_time AS TIME))::BIGINT AS clock
        FROM transfers
    )
), chain AS (
    SELECT id AS first, id AS last, 1 AS n FROM moves
    UNION
    SELECT c.first, m.id, c.n + 1
    FROM chain c JOIN moves l ON l.id = c.last
    JOIN moves m ON m.from_acct = l.to_acct AND m.txn_date = l.txn_date AND m.clock > l.clock
), ending AS (SELECT last AS id, max(n) AS n FROM chain GROUP BY last
), starting AS (SELECT first AS id, max(n) AS n FROM chain GROUP BY first
), sides AS (
    SELECT to_acct AS acct, txn_date, e.n AS up, 0 AS down, e.n + s.n - 1 AS length
    FROM moves JOIN ending e USING (id) JOIN starting s USING (id)
    UNION ALL
    SELECT from_acct, txn_date, 0, s.n, e.n + s.n - 1
    FROM moves JOIN ending e USING (id) JOIN starting s USING (id)
)
SELECT acct, txn_date, max(up) AS upstream, max(down) AS downstream, max(length) AS longest_chain
FROM sides WHERE acct IS NOT NULL
GROUP BY acct, txn_date
