WITH RECURSIVE latest AS (
    SELECT * FROM client_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), current_clients AS (
    SELECT id, email, country FROM client_records ANTI JOIN latest USING (id)
    UNION ALL
    SELECT id, email, country FROM latest WHERE change_type <> 'delete'
), accounts AS (
    -- Each client's own id, and every id that was merged into one of its accounts.
    SELECT DISTINCT id, id AS paid_under FROM current_clients
    UNION ALL
    SELECT a.id, l.id
    FROM accounts a JOIN latest l ON l.merged_into = a.paid_under AND l.change_type = 'delete'
)
SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type, a.paid_under
FROM current_clients c
JOIN accounts a ON a.id = c.id
JOIN financial_records f ON f.id = a.paid_under
WHERE c.country IN ('Netherlands', 'United Kingdom')
