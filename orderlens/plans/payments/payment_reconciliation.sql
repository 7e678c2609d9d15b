WITH ordered AS (
    SELECT id_pedido, count(*) AS line_count, sum(valor_item)::DECIMAL(30, 2) AS order_value
    FROM order_lines
    GROUP BY ALL
), paid AS (
    SELECT id_pedido, count(*) FILTER (status) AS approval_count,
           sum(valor_pagamento) FILTER (status) AS approved_value
    FROM payments
    GROUP BY ALL
)
SELECT id_pedido, order_value, coalesce(approved_value, 0)::DECIMAL(30, 2) AS paid_value,
       paid_value - order_value AS difference,
       CASE WHEN line_count IS NULL THEN 'no_order'
            WHEN approval_count IS NULL THEN 'no_payment'
            WHEN approval_count = 0 THEN 'not_approved'
            WHEN order_value IS NULL THEN 'unpriced'
            WHEN difference = 0 THEN 'matched'
            WHEN difference < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS verdict
FROM ordered FULL JOIN paid USING (id_pedido)
WHERE id_pedido IS NOT NULL
