WITH audience AS (
    SELECT id, email, country, nullif(lower(trim(email, ' ')), '') AS mailbox
    FROM client_records
    WHERE country IN ('Netherlands', 'United Kingdom') AND id IN (SELECT id FROM financial_records)
)
SELECT mailbox, row_number() OVER (ORDER BY mailbox) AS seq_no, (seq_no + 999) // 1000 AS batch_no
FROM (SELECT DISTINCT mailbox FROM audience WHERE mailbox IS NOT NULL)
