WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
                        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM pieces, range(1, 6) sizes(size)
), frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM occurrences GROUP BY lang, phrase HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM frequent own
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent longer
        WHERE longer.lang = own.lang AND longer.f >= own.f AND len(longer.words) > len(own.words)
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))
), scored AS (
    SELECT c.lang, c.phrase, a, l.f AS l, r.f AS r, n,
           (1000::HUGEINT * a * n // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts c
    JOIN totals t ON t.lang = c.lang
    JOIN frequent l ON l.lang = c.lang AND l.words = c.words[:cut]
    JOIN frequent r ON r.lang = c.lang AND r.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
