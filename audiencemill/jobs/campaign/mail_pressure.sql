WITH sent AS (
    SELECT DISTINCT mail_id, lower(trim(email, ' ')) AS mailbox, sent_at
    FROM campaign_mails WHERE trim(email, ' ') <> ''
), counted AS (
    SELECT mailbox, count(*) OVER (PARTITION BY mailbox) AS mail_count,
           count(*) OVER (
               PARTITION BY mailbox ORDER BY sent_at
               RANGE BETWEEN INTERVAL 168 HOURS - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW
           ) AS peak_mails,
           sent_at AS peak_at
    FROM sent
)
SELECT * FROM counted WHERE peak_mails > 1
QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY peak_mails DESC, peak_at) = 1
