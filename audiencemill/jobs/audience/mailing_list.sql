WITH audience AS (
    SELECT id, email, country, nullif(lower(trim(email, ' ')), '') AS mailbox
    FROM client_records
    WHERE country IN ('Netherlands', 'United Kingdom') AND id IN (SELECT id FROM financial_records)
)
SELECT mailbox, min(id) AS client_identifier, first(country ORDER BY id, country) AS country,
       count(DISTINCT id) AS client_count
FROM audience ANTI JOIN opt_outs o ON mailbox = lower(trim(o.email, ' '))
WHERE regexp_full_match(mailbox, '[^@ ]+@[^@ ]+\.[^@ ]+')
GROUP BY mailbox
