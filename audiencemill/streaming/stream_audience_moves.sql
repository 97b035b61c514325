WITH changes AS (
    SELECT DISTINCT change_id, id, changed_at, received_at,
           coalesce(change_type <> 'delete' AND country IN ('Netherlands', 'United Kingdom'), false) AS inside
    FROM client_updates
), fresh AS (
    SELECT *, EXISTS (SELECT 1 FROM client_records r
                      WHERE r.id = c.id AND r.country IN ('Netherlands', 'United Kingdom')) AS starts_inside
    FROM changes c
    WHERE NOT EXISTS (
        SELECT 1 FROM changes e
        WHERE e.id = c.id
          AND (e.received_at, e.change_id) < (c.received_at, c.change_id)
          AND (e.changed_at, e.change_id) > (c.changed_at, c.change_id))
)
SELECT change_id, id, changed_at, if(inside, 'enter', 'leave') AS movement
FROM fresh
QUALIFY inside <> coalesce(lag(inside) OVER (PARTITION BY id ORDER BY received_at, change_id),
                           starts_inside)
