SELECT 'clients' AS side, id, count(*) AS row_count
FROM client_records ANTI JOIN financial_records USING (id) GROUP BY id
UNION ALL
SELECT 'financials', id, count(*)
FROM financial_records ANTI JOIN client_records USING (id) GROUP BY id
