WITH latest AS (
    SELECT * FROM client_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, email, country, changed_at, change_id FROM latest WHERE change_type <> 'delete'
