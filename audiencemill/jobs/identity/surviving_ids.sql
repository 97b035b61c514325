WITH RECURSIVE latest AS (
    SELECT * FROM client_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), merges AS (
    SELECT id, merged_into FROM latest WHERE change_type = 'delete' AND merged_into IS NOT NULL
), ends AS (
    -- Walks back from the ends of the chains, which never reaches a loop.
    SELECT id, merged_into AS survivor_id, 1 AS hops
    FROM merges WHERE merged_into NOT IN (SELECT id FROM merges)
    UNION ALL
    SELECT m.id, e.survivor_id, e.hops + 1 FROM merges m JOIN ends e ON m.merged_into = e.id
)
SELECT id, survivor_id, hops FROM merges LEFT JOIN ends USING (id)
