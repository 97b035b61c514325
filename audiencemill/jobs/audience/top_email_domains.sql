WITH mailboxes AS (
    SELECT DISTINCT country, lower(trim(email, ' ')) AS mailbox
    FROM client_records
    WHERE country IS NOT NULL AND id IN (SELECT id FROM financial_records)
), domains AS (
    SELECT country, split_part(mailbox, '@', 2) AS domain, count(*) AS mailbox_count
    FROM mailboxes WHERE regexp_full_match(mailbox, '[^@ ]+@[^@ ]+\.[^@ ]+')
    GROUP BY ALL
)
SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY mailbox_count DESC, domain) AS INT) AS place,
       domain, mailbox_count, mailbox_count / sum(mailbox_count) OVER (PARTITION BY country) AS share
FROM domains
QUALIFY place <= 5
