WITH cards AS (
    SELECT id, cc_t AS card FROM financial_records WHERE cc_t IS NOT NULL GROUP BY id, cc_t
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, cc_t) = 1
), clients AS (
    SELECT id, country, card, strftime(signed_up_at, '%Y-%m') AS month,
           strftime(signed_up_at, '%Y') AS year, amount
    FROM (SELECT id, min(country) AS country, min(signed_up_at) AS signed_up_at
          FROM client_records GROUP BY id)
    JOIN (SELECT id, sum(amount) AS amount FROM financial_records GROUP BY id) USING (id)
    LEFT JOIN cards USING (id)
), level_1 AS (
    SELECT *, count(*) OVER (PARTITION BY country, card, month) AS peers FROM clients
), level_2 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY country, card, year) AS peers)
    FROM level_1 WHERE peers < 10
), level_3 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY country, card) AS peers)
    FROM level_2 WHERE peers < 10
), level_4 AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY country) AS peers) FROM level_3 WHERE peers < 10
), placed(level, country, credit_card_type, signed_up, amount) AS (
    SELECT 1, country, card, month, amount FROM level_1
    UNION ALL SELECT 2, country, card, year, amount FROM level_2
    UNION ALL SELECT 3, country, card, NULL, amount FROM level_3
    UNION ALL SELECT 4, country, NULL, NULL, amount FROM level_4
    UNION ALL SELECT 5, NULL, NULL, NULL, amount FROM level_4 WHERE peers < 10
)
SELECT level, country, credit_card_type, signed_up, count(*) AS client_count,
       sum(amount)::DECIMAL(24, 2) AS total_amount
FROM placed GROUP BY ALL HAVING count(*) >= 10
