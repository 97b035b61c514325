WITH judged AS (
    SELECT c.id,
           CASE WHEN c.country IN ('Netherlands', 'United Kingdom') THEN 'chosen'
                WHEN coalesce(trim(c.country, ' '), '') = '' THEN 'no_country'
                WHEN a.country IS NULL THEN 'unknown_spelling'
                WHEN a.country IN ('Netherlands', 'United Kingdom') THEN 'other_spelling'
                ELSE 'other_country' END AS verdict,
           (SELECT count(*) FROM financial_records f WHERE f.id = c.id) AS records
    FROM client_records c LEFT JOIN country_aliases a ON a.spelling = lower(trim(c.country, ' '))
)
SELECT verdict, count(*) AS client_rows,
       count(*) FILTER (id IS NULL) AS without_id,
       count(*) FILTER (id IS NOT NULL AND records = 0) AS without_record,
       sum(records)::BIGINT AS extract_rows
FROM judged GROUP BY verdict
