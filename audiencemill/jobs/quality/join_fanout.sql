WITH repeated AS (
    SELECT id, count(*) AS client_rows, count(DISTINCT (email, country)) AS variants,
           (SELECT count(*) FROM financial_records f WHERE f.id = c.id) AS financial_rows
    FROM client_records c WHERE id IS NOT NULL
    GROUP BY id HAVING count(*) > 1
)
SELECT *, (client_rows - 1) * financial_rows AS surplus_rows FROM repeated
