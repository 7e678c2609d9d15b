SELECT window_start, forma_pagamento, count(*) AS payment_count,
       count(*) FILTER (NOT status AND NOT fraude) AS decline_count,
       coalesce(sum(valor_pagamento) FILTER (NOT status AND NOT fraude), 0) AS declined_value
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, processed_at) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM payments
      WHERE processed_at IS NOT NULL)
GROUP BY ALL
