WITH members AS (
    SELECT id, date_trunc('month', min(signed_up_at))::DATE AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', min(signed_up_at))) AS cohort_size
    FROM client_records
    WHERE country IN ('Netherlands', 'United Kingdom')
      AND id IS NOT NULL AND signed_up_at IS NOT NULL
    GROUP BY id
), activity AS (
    SELECT cohort, date_diff('month', cohort, added_at)::INT AS month_no, cohort_size,
           count(DISTINCT id) AS active_clients, sum(amount) AS total_amount, max(added_at) AS latest
    FROM members JOIN financial_records USING (id)
    WHERE added_at IS NOT NULL
    GROUP BY 1, 2, 3
), horizon AS (
    SELECT greatest((SELECT max(latest)::DATE FROM activity), max(cohort)) AS latest FROM members
), calendar AS (
    SELECT cohort, unnest(range(date_diff('month', cohort, latest) + 1))::INT AS month_no, cohort_size
    FROM (SELECT DISTINCT cohort, cohort_size FROM members), horizon
)
SELECT cohort, month_no, cohort_size, coalesce(active_clients, 0) AS active_clients,
       coalesce(active_clients, 0) / cohort_size AS active_share,
       total_amount::DECIMAL(24, 2) AS total_amount
FROM calendar FULL JOIN activity USING (cohort, month_no, cohort_size)
