WITH asking AS (
    SELECT DISTINCT lower(trim(email, ' ')) AS mailbox FROM opt_outs
    WHERE lower(trim(email, ' ')) NOT IN ('', 'none@unknown.example')
), named AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, kind, id, lower(trim(email, ' ')) AS mailbox
    FROM (
        SELECT 'client' AS kind, id, email FROM client_records
        UNION ALL SELECT 'change', id, email FROM (SELECT DISTINCT * FROM client_updates)
        UNION ALL SELECT 'mail', id, email FROM (SELECT DISTINCT * FROM campaign_mails)
    )
), owners AS (
    SELECT DISTINCT mailbox, id FROM asking JOIN named USING (mailbox)
    WHERE kind <> 'mail' AND id IS NOT NULL
), held AS (
    SELECT mailbox, kind, row_no FROM asking JOIN named USING (mailbox)
    UNION
    SELECT o.mailbox, kind, row_no FROM owners o JOIN named USING (id)
), counts AS (
    SELECT mailbox, count(*) FILTER (kind = 'client') AS clients,
           count(*) FILTER (kind = 'change') AS changes, count(*) FILTER (kind = 'mail') AS mails
    FROM held GROUP BY 1
), money AS (
    SELECT mailbox, count(*) AS records, sum(amount) AS amount
    FROM owners JOIN financial_records USING (id) GROUP BY 1
), ids AS (
    SELECT mailbox, list(id ORDER BY id) AS client_ids FROM owners GROUP BY 1
)
SELECT mailbox, coalesce(client_ids, []) AS client_ids, coalesce(clients, 0) AS client_rows,
       coalesce(changes, 0) AS change_count, coalesce(mails, 0) AS mail_count,
       coalesce(records, 0) AS financial_rows, amount::DECIMAL(24, 2) AS total_amount
FROM asking LEFT JOIN ids USING (mailbox) LEFT JOIN counts USING (mailbox) LEFT JOIN money USING (mailbox)
