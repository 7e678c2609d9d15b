WITH strays AS (
    SELECT DISTINCT id_pedido, valor_pagamento, processed_at AS paid_at
    FROM payments ANTI JOIN pedidos USING (id_pedido) ANTI JOIN pedidos_legado USING (id_pedido)
    WHERE valor_pagamento > 0 AND processed_at IS NOT NULL
), candidates AS (
    SELECT id_pedido AS candidate, min(data_pedido) AS placed_at, sum(valor_item) AS order_value,
           min(approved_at) AS approved_at
    FROM usable_lines
    LEFT JOIN (SELECT id_pedido, min(processed_at) AS approved_at FROM approvals GROUP BY 1)
    USING (id_pedido)
    GROUP BY 1
)
SELECT id_pedido, valor_pagamento, paid_at, count(candidate) AS candidate_count,
       first(candidate ORDER BY placed_at DESC, candidate) AS suggested_id,
       max(placed_at) AS order_time
FROM strays LEFT JOIN candidates
  ON order_value = valor_pagamento
 AND placed_at BETWEEN paid_at - INTERVAL 72 HOURS AND paid_at
 AND coalesce(approved_at, 'infinity') >= paid_at
GROUP BY 1, 2, 3
