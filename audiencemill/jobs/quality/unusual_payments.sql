WITH payments AS (
    SELECT id, added_at, amount, (amount * 100)::HUGEINT AS cents FROM financial_records
    WHERE id IS NOT NULL AND added_at IS NOT NULL AND amount > 0
), histories AS (
    SELECT *, count(*) OVER history AS n, sum(cents) OVER history AS total,
           sum(cents * cents) OVER history AS squares
    FROM payments
    WINDOW history AS (PARTITION BY id ORDER BY added_at
                       RANGE BETWEEN INTERVAL 2160 HOURS PRECEDING
                                 AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT id, added_at, amount, n AS history_count, total::DOUBLE / (100 * n) AS history_mean,
       sqrt((n * squares - total * total)::DOUBLE / (n * (n - 1))) / 100 AS history_stddev
FROM histories
WHERE n >= 5 AND n * cents > total
  AND (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * (n * squares - total * total)
