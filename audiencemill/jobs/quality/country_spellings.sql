WITH spellings AS (
    SELECT country AS raw_country, count(*) AS row_count, lower(trim(country, ' ')) AS form
    FROM client_records WHERE country IS NOT NULL GROUP BY country
), distances AS (
    -- levenshtein() counts bytes, so each code point of a pair is first spelt as one byte.
    SELECT form, spelling, country,
           array_to_string(list_distinct(string_split(form || spelling, '')), '') AS letters,
           levenshtein(translate(form, letters, bytes), translate(spelling, letters, bytes)) AS typos
    FROM (SELECT DISTINCT form, (SELECT string_agg(chr(CAST(n AS INT)), '') FROM range(1, 128) t(n)) AS bytes
          FROM spellings)
    JOIN country_aliases ON abs(length(form) - length(spelling)) <= 2
), nearest AS (
    SELECT form, country FROM distances WHERE typos <= 2 AND length(form) >= 4
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY typos, spelling) = 1
)
SELECT raw_country, row_count, a.country, if(a.country IS NULL, n.country, NULL) AS suggestion
FROM spellings s
LEFT JOIN country_aliases a ON a.spelling = s.form
LEFT JOIN nearest n ON n.form = s.form
