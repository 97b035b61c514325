WITH headers AS (
    SELECT file_name, delivered_at,
           list_transform(string_split(line_text, ','),
                          lambda x: lower(trim(x, ' ' || chr(65279)))) AS names
    FROM branch_csv_lines WHERE line_no = 1
)
SELECT file_name, CAST(len(names) AS INT) AS column_count,
       list_filter(['country', 'email', 'id'], lambda x: NOT list_contains(names, x)) AS missing,
       list_sort(list_distinct(
           list_filter(names, lambda x: x NOT IN ('id', 'email', 'country')))) AS extra,
       list_sort(list_distinct(
           list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1))) AS repeated,
       coalesce(names <> lag(names) OVER (ORDER BY delivered_at, file_name), false) AS changed
FROM headers
