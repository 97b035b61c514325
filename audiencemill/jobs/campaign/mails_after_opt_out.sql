WITH first_opt_outs AS (
    SELECT nullif(lower(trim(email, ' ')), '') AS mailbox, min(opted_out_at) AS opted_out_at
    FROM opt_outs GROUP BY 1
)
SELECT DISTINCT mail_id, mailbox, sent_at, opted_out_at
FROM campaign_mails JOIN first_opt_outs ON mailbox = lower(trim(email, ' '))
WHERE sent_at > opted_out_at
