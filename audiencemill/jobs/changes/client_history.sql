WITH changes AS (
    SELECT DISTINCT change_id, id, email, country, changed_at, change_type <> 'delete' AS is_open
    FROM client_updates
), turns AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)
    QUALIFY is_open <> lag(is_open, 1, false) OVER w
         OR is_open AND (email IS DISTINCT FROM lag(email) OVER w
                         OR country IS DISTINCT FROM lag(country) OVER w)
)
SELECT change_id, id, email, country, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
FROM turns
QUALIFY is_open
