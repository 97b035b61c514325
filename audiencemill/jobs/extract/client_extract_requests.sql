WITH listed AS (
    SELECT DISTINCT request_id, unnest(countries) AS country FROM extract_requests
), pairs AS (
    SELECT request_id, id
    FROM listed JOIN client_records USING (country) JOIN financial_records USING (id)
)
SELECT request_id, count(id) AS row_count, count(DISTINCT id) AS client_count
FROM extract_requests LEFT JOIN pairs USING (request_id)
GROUP BY request_id
