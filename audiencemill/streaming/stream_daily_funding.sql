SELECT CAST(added_at AS DATE) AS added_on, country, count(*) AS record_count,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount
FROM financial_records JOIN (SELECT DISTINCT id, country FROM client_records) USING (id)
WHERE country IN ('Netherlands', 'United Kingdom') AND added_at IS NOT NULL
GROUP BY ALL
