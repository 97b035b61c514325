WITH records AS (
    SELECT row_number() OVER () AS record_no, id, btc_a, added_at FROM financial_records
), snapshot AS (
    SELECT id, min(country) AS country FROM client_records GROUP BY id
)
SELECT r.id, r.btc_a, r.added_at,
       CASE WHEN u.id IS NULL THEN s.country WHEN u.change_type <> 'delete' THEN u.country END AS country,
       CASE WHEN u.change_type = 'delete' THEN 'closed'
            WHEN u.id IS NOT NULL THEN 'feed'
            WHEN s.id IS NOT NULL THEN 'snapshot'
            ELSE 'unknown' END AS origin
FROM records r
LEFT JOIN client_updates u ON u.id = r.id AND u.changed_at <= r.added_at
LEFT JOIN snapshot s ON s.id = r.id
QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY u.changed_at DESC, u.change_id DESC) = 1
