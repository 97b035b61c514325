WITH filtered AS (SELECT * FROM client_records WHERE country IN ('Netherlands', 'United Kingdom'))
SELECT 'clients' AS stage, count(*) AS row_count FROM client_records
UNION ALL SELECT 'financials', count(*) FROM financial_records
UNION ALL SELECT 'filtered', count(*) FROM filtered
UNION ALL SELECT 'joined', count(*) FROM filtered JOIN financial_records USING (id)
