WITH b AS (SELECT max(txn_date) AS t FROM transfers),
later AS (SELECT count(*) > 0 AS any_later FROM alerts, b WHERE event_date > t),
kept AS (
  SELECT DISTINCT a.acct FROM alerts a, b, later l
  WHERE a.acct IS NOT NULL AND (NOT l.any_later OR (a.event_date > b.t AND a.event_date <= b.t + 31))
)
SELECT (SELECT count(*) FROM transfers) AS transfer_rows,
       (SELECT min(txn_date) FROM transfers) AS first_txn_date,
       (SELECT max(txn_date) FROM transfers) AS last_txn_date,
       (SELECT count(*) FROM alerts) AS alert_rows,
       (SELECT min(event_date) FROM alerts) AS first_event_date,
       (SELECT max(event_date) FROM alerts) AS last_event_date,
       (SELECT count(DISTINCT acct) FROM alerts) AS alerted_accounts,
       (SELECT count(*) FROM (SELECT from_acct FROM transfers WHERE from_acct IS NOT NULL
                              UNION SELECT to_acct FROM transfers WHERE to_acct IS NOT NULL)) AS accounts,
       (SELECT count(DISTINCT currency_type) FROM transfers) AS currencies,
       (SELECT count(*) FROM transfers, b WHERE txn_date <= b.t) AS rows_up_to_t,
       (SELECT count(*) FROM kept) AS labelled_accounts,
       (SELECT CASE WHEN any_later THEN 'future' ELSE 'all' END FROM later) AS label_mode
