WITH reached AS (
    SELECT DISTINCT request_id, id
    FROM (SELECT request_id, unnest(countries) AS country FROM extract_requests)
    JOIN client_records USING (country)
    WHERE id IN (SELECT id FROM financial_records)
), pairs AS (
    SELECT a.request_id AS request_a, b.request_id AS request_b
    FROM extract_requests a JOIN extract_requests b ON a.request_id < b.request_id
), counted AS (
    SELECT request_a, request_b, count(id) - count(DISTINCT id) AS shared_clients,
           count(DISTINCT id) AS either_clients
    FROM (SELECT *, unnest([request_a, request_b]) AS request_id FROM pairs)
    LEFT JOIN reached USING (request_id)
    GROUP BY request_a, request_b
)
SELECT *, shared_clients / nullif(either_clients, 0) AS jaccard FROM counted
