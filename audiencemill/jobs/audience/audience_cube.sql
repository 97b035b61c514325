SELECT CASE grouping(country, cc_t)
           WHEN 0 THEN 'country_card' WHEN 1 THEN 'country' WHEN 2 THEN 'card' ELSE 'total'
       END AS grain,
       country, cc_t AS credit_card_type, count(*) AS row_count, count(DISTINCT id) AS client_count
FROM client_records JOIN financial_records USING (id)
GROUP BY CUBE (country, cc_t)
