SELECT nullif(c.country, '') AS country, count(*) AS row_count, count(DISTINCT c.id) AS client_count
FROM client_records c JOIN financial_records f ON c.id = f.id
GROUP BY 1
