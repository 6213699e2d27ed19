WITH checks AS (
  SELECT
    count(*) FILTER (WHERE to_acct IS NULL) AS null_to_acct,
    count(*) FILTER (WHERE from_acct = to_acct) AS self_loop,
    count(*) FILTER (WHERE is_self_txn IS NULL) AS null_self_flag,
    count(*) FILTER (WHERE is_self_txn NOT IN ('Y', 'N', 'UNK')) AS unknown_self_flag,
    count(*) FILTER (WHERE currency_type IS NULL) AS null_currency,
    count(*) FILTER (WHERE currency_type NOT IN ('TWD', 'USD', 'JPY', 'AUD', 'CNY', 'EUR', 'SEK', 'GBP',
                                                 'HKD', 'THB', 'CAD', 'NZD', 'CHF', 'SGD', 'ZAR', 'MXN'))
      AS unrated_currency,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(txn_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false))
      AS bad_time,
    count(*) FILTER (WHERE NOT (coalesce(channel_type = 'UNK', false)
                                OR coalesce(regexp_full_match(channel_type, '[+-]?[0-9]+'), false)))
      AS bad_channel,
    count(*) FILTER (WHERE txn_amt = 0) AS zero_amount,
    count(*) FILTER (WHERE txn_amt < 0) AS negative_amount,
    count(*) AS total_rows
  FROM transfers
),
repeats AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row
  FROM (SELECT count(*) AS n FROM transfers
        GROUP BY from_acct, from_acct_type, to_acct, to_acct_type, is_self_txn, txn_amt, txn_date,
                 txn_time, currency_type, channel_type)
)
SELECT c."check", CAST(c.failing_rows AS BIGINT) AS failing_rows, CAST(k.total_rows AS BIGINT) AS total_rows
FROM checks k, repeats r,
LATERAL (VALUES ('null_to_acct', k.null_to_acct), ('self_loop', k.self_loop),
                ('null_self_flag', k.null_self_flag), ('unknown_self_flag', k.unknown_self_flag),
                ('null_currency', k.null_currency), ('unrated_currency', k.unrated_currency),
                ('bad_time', k.bad_time), ('bad_channel', k.bad_channel),
                ('zero_amount', k.zero_amount), ('negative_amount', k.negative_amount),
                ('repeated_row', r.repeated_row)) AS c("check", failing_rows)
