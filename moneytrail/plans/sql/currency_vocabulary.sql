SELECT currency_type, CAST(row_number() OVER (ORDER BY currency_type) AS INTEGER) AS position
FROM (SELECT DISTINCT currency_type FROM transfers WHERE currency_type IS NOT NULL)
