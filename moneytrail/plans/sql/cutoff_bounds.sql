SELECT max(txn_date) AS t, max(txn_date) - 7 AS t_minus_7, max(txn_date) - 30 AS t_minus_30,
       max(txn_date) + 31 AS t_plus_31, min(txn_date) AS first_day,
       CASE WHEN max(txn_date) = min(txn_date) THEN 31536000
            ELSE CAST(max(txn_date) - min(txn_date) AS BIGINT) * 86400 END AS span_seconds,
       count(*) AS rows_up_to_t
FROM transfers
