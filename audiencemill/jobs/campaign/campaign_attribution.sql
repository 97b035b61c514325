WITH credited AS (
    SELECT m.request_id, f.id, f.amount
    FROM (SELECT row_number() OVER () AS record_no, * FROM financial_records) f
    JOIN campaign_mails m
      ON m.id = f.id AND m.sent_at BETWEEN f.added_at - INTERVAL 168 HOUR AND f.added_at
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY m.sent_at DESC, m.mail_id DESC) = 1
)
SELECT request_id, count(*) AS record_count, count(DISTINCT id) AS client_count,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount
FROM credited
GROUP BY request_id
