WITH lines AS (
    SELECT 'clients' AS dataset, * FROM client_csv_lines
    UNION ALL
    SELECT 'financials', * FROM financial_csv_lines
), files AS (
    SELECT dataset, file_name, min(delivered_at) AS file_time FROM lines GROUP BY 1, 2
), fields AS (
    SELECT dataset, file_name, file_time,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM lines JOIN files USING (dataset, file_name)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), records AS (
    SELECT dataset, file_name, file_time, f[3] AS cc_t,
           if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id
    FROM fields
), known AS (
    SELECT id, min(file_time) AS known_since FROM records WHERE dataset = 'clients' GROUP BY id
), cards AS MATERIALIZED (
    SELECT file_name, file_time, cc_t, count(*) AS n,
           count(*) - count(*) FILTER (known_since <= file_time) AS orphans
    FROM records LEFT JOIN known USING (id)
    WHERE dataset = 'financials'
    GROUP BY 1, 2, 3
), sizes AS (
    SELECT file_name, file_time, sum(n) AS line_count, sum(orphans) / sum(n) AS orphan_share
    FROM cards GROUP BY 1, 2
), sides AS (
    SELECT s.file_name, c.cc_t,
           coalesce(sum(n) FILTER (c.file_name = s.file_name), 0) AS own,
           coalesce(sum(n) FILTER (c.file_time < s.file_time), 0) AS earlier
    FROM sizes s JOIN cards c ON c.file_name = s.file_name OR c.file_time < s.file_time
    GROUP BY 1, 2
), gaps AS (
    SELECT file_name, abs(own / sum(own) OVER file - earlier / nullif(sum(earlier) OVER file, 0)) AS gap
    FROM sides
    WINDOW file AS (PARTITION BY file_name)
), drifts AS (
    SELECT file_name, sum(gap) / 2 AS card_drift FROM gaps GROUP BY 1
)
SELECT file_name, coalesce(line_count, 0)::BIGINT AS line_count, orphan_share, card_drift,
       if(line_count IS NULL OR orphan_share > 0.25 OR round(card_drift, 12) > 0.15, 'hold', 'publish') AS verdict
FROM files LEFT JOIN sizes USING (file_name) LEFT JOIN drifts USING (file_name)
WHERE dataset = 'financials'
