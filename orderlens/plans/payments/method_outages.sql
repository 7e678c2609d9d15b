WITH daily AS (
    SELECT forma_pagamento, processed_at::DATE AS payment_date, count(*) AS total,
           count(*) FILTER (NOT status) AS declined
    FROM payments
    WHERE NOT fraude AND status IS NOT NULL AND processed_at IS NOT NULL
    GROUP BY ALL
), spikes AS (
    SELECT *, sum(declined) OVER weeks / sum(total) OVER weeks AS usual_rate
    FROM daily
    WINDOW weeks AS (PARTITION BY forma_pagamento ORDER BY payment_date
                     RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY declined >= 5
        AND declined * sum(total) OVER weeks > 2 * total * sum(declined) OVER weeks
), starts AS (
    SELECT * FROM spikes AS s
    WHERE NOT EXISTS (FROM spikes WHERE forma_pagamento IS NOT DISTINCT FROM s.forma_pagamento
                                    AND payment_date = s.payment_date - 1)
)
SELECT s.forma_pagamento, starts.payment_date AS first_date, max(s.payment_date) AS last_date,
       sum(s.total)::BIGINT AS payment_count, sum(s.declined)::BIGINT AS decline_count,
       starts.usual_rate AS baseline_rate,
       decline_count - starts.usual_rate * payment_count AS excess_declines
FROM spikes AS s ASOF JOIN starts
  ON s.forma_pagamento IS NOT DISTINCT FROM starts.forma_pagamento
 AND s.payment_date >= starts.payment_date
GROUP BY s.forma_pagamento, starts.payment_date, starts.usual_rate
