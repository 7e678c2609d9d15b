WITH paid AS (
    SELECT id_pedido, (sum(valor_pagamento) * 100)::HUGEINT AS cash
    FROM approvals WHERE valor_pagamento IS NOT NULL GROUP BY 1
), products AS (
    SELECT id_pedido, produto, sum(valor_item) AS product_value
    FROM order_lines GROUP BY ALL HAVING product_value > 0
), weighed AS (
    SELECT *, coalesce((product_value * 100)::HUGEINT, 1) AS weight
    FROM paid LEFT JOIN products USING (id_pedido)
), shares AS (
    SELECT *, abs(cash) * weight // sum(weight) OVER (PARTITION BY id_pedido) AS cents,
           abs(cash) * weight % sum(weight) OVER (PARTITION BY id_pedido) AS remainder
    FROM weighed
), topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY remainder DESC, produto NULLS FIRST)
                  <= abs(cash) - sum(cents) OVER (PARTITION BY id_pedido) AS gets_a_cent
    FROM shares
)
SELECT id_pedido, produto, product_value,
       ((sign(cash) * (cents + gets_a_cent::INT))::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2)
           AS allocated_value
FROM topped_up
