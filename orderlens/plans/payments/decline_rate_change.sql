WITH segments AS (
    SELECT forma_pagamento,
           CASE WHEN valor_pagamento < 100 THEN '<100' WHEN valor_pagamento < 1000 THEN '100-999'
                WHEN valor_pagamento IS NOT NULL THEN '1000+' END AS amount_band,
           count(*) FILTER (year(processed_at) = 2024) AS old_payments,
           count(*) FILTER (year(processed_at) = 2024 AND NOT status) AS old_declines,
           count(*) FILTER (year(processed_at) = 2025) AS new_payments,
           count(*) FILTER (year(processed_at) = 2025 AND NOT status) AS new_declines
    FROM payments
    WHERE NOT fraude AND status IS NOT NULL AND year(processed_at) IN (2024, 2025)
    GROUP BY ALL
), ratios AS (
    SELECT *, old_payments / greatest(sum(old_payments) OVER (), 1) AS old_share,
           new_payments / greatest(sum(new_payments) OVER (), 1) AS new_share,
           old_declines / nullif(old_payments, 0) AS old_rate,
           new_declines / nullif(new_payments, 0) AS new_rate
    FROM segments
)
SELECT * EXCLUDE (old_share, new_share, old_rate, new_rate),
       coalesce(new_rate - old_rate, 0) * (old_share + new_share) / 2 AS rate_effect,
       (new_share - old_share) * coalesce((old_rate + new_rate) / 2, old_rate, new_rate)
           AS mix_effect
FROM ratios
