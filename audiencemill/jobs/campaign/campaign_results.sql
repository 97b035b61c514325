SELECT request_id, country, count(*) AS mail_count, count(responded) AS known_count,
       count(*) FILTER (responded) AS response_count,
       response_count / nullif(known_count, 0) AS response_rate
FROM (SELECT DISTINCT * FROM campaign_mails)
LEFT JOIN (SELECT id, min(country) AS country FROM client_records GROUP BY id) USING (id)
GROUP BY request_id, country
