WITH latest AS (
    SELECT * FROM client_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), current_clients AS (
    SELECT id, email, country FROM client_records ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, email, country FROM latest WHERE change_type <> 'delete'
), both_versions AS (
    SELECT id, email, country, true AS is_old FROM client_records
    UNION ALL
    SELECT id, email, country, false FROM current_clients
)
SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM both_versions c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
GROUP BY ALL
HAVING old_count <> new_count
