WITH daily AS (
    SELECT forma_pagamento, processed_at::DATE AS payment_date, count(*) AS payment_count,
           count(*) FILTER (NOT status) AS decline_count
    FROM payments
    WHERE NOT fraude AND status IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, decline_count / payment_count AS decline_rate,
       sum(decline_count) OVER weeks / sum(payment_count) OVER weeks AS baseline_rate,
       (decline_count >= 5
        AND decline_count * sum(payment_count) OVER weeks
            > 2 * payment_count * sum(decline_count) OVER weeks) IS TRUE AS spike
FROM daily
WINDOW weeks AS (PARTITION BY forma_pagamento ORDER BY payment_date
                 RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
