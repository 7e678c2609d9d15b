WITH cases AS (
    SELECT DISTINCT ON (id_pedido) id_pedido, forma_pagamento, processed_at AS declined_at
    FROM declines
    WHERE processed_at < '2026-01-01'
    ORDER BY id_pedido, processed_at, forma_pagamento NULLS FIRST
), ends AS (
    SELECT *, (SELECT min(processed_at) FROM approvals
               WHERE id_pedido = cases.id_pedido
                 AND processed_at >= declined_at AND processed_at < '2026-01-01') AS recovered_at
    FROM cases
), waits AS (
    SELECT *, date_diff('second', declined_at, coalesce(recovered_at, '2026-01-01')) // 86400
                  AS days_waited
    FROM ends
), steps AS (
    SELECT forma_pagamento, days_waited, count(*) AS recovered_orders,
           (SELECT count(*) FROM waits
            WHERE forma_pagamento IS NOT DISTINCT FROM w.forma_pagamento
              AND days_waited >= w.days_waited) AS waiting_orders
    FROM waits AS w
    WHERE recovered_at IS NOT NULL
    GROUP BY forma_pagamento, days_waited
)
SELECT *, 1 - product(1 - recovered_orders / waiting_orders)
                  OVER (PARTITION BY forma_pagamento ORDER BY days_waited) AS recovered_share
FROM steps
