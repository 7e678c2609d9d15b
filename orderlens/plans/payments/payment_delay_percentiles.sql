WITH delays AS (
    SELECT forma_pagamento, status, date_diff('second', placed_at, processed_at) AS delay
    FROM payments
    JOIN (SELECT id_pedido, min(data_pedido) AS placed_at FROM usable_lines GROUP BY ALL)
    USING (id_pedido)
    WHERE processed_at IS NOT NULL
)
SELECT forma_pagamento, status, count(*) AS payment_count,
       count(*) FILTER (delay < 0) AS negative_count,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_seconds,
       list_sort(list(delay))[(90 * count(*) + 99) // 100] AS p90_seconds,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_seconds
FROM delays
GROUP BY forma_pagamento, status
