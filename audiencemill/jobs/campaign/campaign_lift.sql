WITH members AS (
    SELECT DISTINCT request_id, requested_at, id
    FROM extract_requests JOIN client_records ON list_contains(countries, country)
    WHERE signed_up_at < requested_at AND id IS NOT NULL
), changes AS (
    SELECT request_id,
           EXISTS (FROM campaign_mails s
                   WHERE s.id = m.id AND s.request_id = m.request_id AND sent_at >= requested_at
                     AND sent_at < requested_at + INTERVAL 60 DAY) AS mailed,
           EXISTS (FROM financial_records f
                   WHERE f.id = m.id AND amount > 0 AND added_at >= requested_at
                     AND added_at < requested_at + INTERVAL 60 DAY)::INT
           - EXISTS (FROM financial_records f
                     WHERE f.id = m.id AND amount > 0 AND added_at < requested_at
                       AND added_at >= requested_at - INTERVAL 60 DAY)::INT AS change
    FROM members m
)
SELECT request_id,
       count(change) FILTER (mailed) AS mailed_count,
       count(change) FILTER (NOT mailed) AS other_count,
       avg(change) FILTER (mailed) - avg(change) FILTER (NOT mailed) AS lift,
       sqrt(var_samp(change) FILTER (mailed) / mailed_count
            + var_samp(change) FILTER (NOT mailed) / other_count) AS std_error
FROM extract_requests LEFT JOIN changes USING (request_id)
GROUP BY request_id
