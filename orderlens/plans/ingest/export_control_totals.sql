SELECT 'pedidos' AS table_name, count(*) AS record_count, coalesce(sum(valor_item), 0) AS value
FROM order_lines
UNION ALL
SELECT 'pagamentos', count(*), coalesce(sum(valor_pagamento), 0) FROM pagamentos
