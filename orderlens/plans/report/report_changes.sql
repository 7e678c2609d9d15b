SELECT id_pedido, uf, data_pedido, forma_pagamento,
       count(*) FILTER (processed_at < '2025-10-01') AS old_copies,
       max(valor_total_pedido) FILTER (processed_at < '2025-10-01') AS old_total,
       count(*) AS new_copies, max(valor_total_pedido) AS new_total,
       CASE WHEN old_copies = 0 THEN 'added' ELSE 'recounted' END AS change
FROM totals JOIN declines USING (id_pedido)
WHERE year(data_pedido) = 2025
GROUP BY id_pedido, uf, data_pedido, forma_pagamento
HAVING old_copies <> new_copies
