SELECT from_acct AS acct FROM transfers WHERE from_acct IS NOT NULL
UNION SELECT to_acct FROM transfers WHERE to_acct IS NOT NULL
