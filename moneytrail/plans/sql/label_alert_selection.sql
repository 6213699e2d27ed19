WITH b AS (SELECT max(txn_date) AS t FROM transfers),
later AS (SELECT count(*) > 0 AS any_later FROM alerts, b WHERE event_date > t),
kept AS (
  SELECT a.acct, CASE WHEN l.any_later THEN 'future' ELSE 'all' END AS label_mode
  FROM alerts a, b, later l
  WHERE a.acct IS NOT NULL
    AND (NOT l.any_later OR (a.event_date > b.t AND a.event_date <= b.t + 31))
)
SELECT acct, count(*) AS alert_rows, any_value(label_mode) AS label_mode FROM kept GROUP BY acct
