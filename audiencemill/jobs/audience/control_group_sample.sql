WITH audience AS (
    SELECT id, email, country, nullif(lower(trim(email, ' ')), '') AS mailbox
    FROM client_records
    WHERE country IN ('Netherlands', 'United Kingdom') AND id IN (SELECT id FROM financial_records)
)
SELECT id AS client_identifier, country,
       if(row_number() OVER (PARTITION BY country ORDER BY sha256('control:' || id))
              <= ceil(count(*) OVER (PARTITION BY country) / 10),
          'control', 'mail') AS arm
FROM (SELECT id, min(country) AS country FROM audience GROUP BY id)
