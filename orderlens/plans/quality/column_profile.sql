WITH profiled (table_name, column_name, is_text) AS (
    VALUES ('pedidos', 'id_pedido', true), ('pedidos', 'produto', true),
           ('pedidos', 'valor_unitario', false), ('pedidos', 'quantidade', false),
           ('pedidos', 'data_criacao', true), ('pedidos', 'uf', true),
           ('pedidos', 'id_cliente', false),
           ('pagamentos', 'id_pedido', true), ('pagamentos', 'forma_pagamento', true),
           ('pagamentos', 'valor_pagamento', false), ('pagamentos', 'status', false),
           ('pagamentos', 'data_processamento', true), ('pagamentos', 'fraude', false),
           ('pagamentos', 'score', false)
), flat_payments AS (
    SELECT * EXCLUDE (avaliacao_fraude), avaliacao_fraude.* FROM pagamentos
), cells AS (
    SELECT 'pedidos' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pedidos)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pagamentos', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flat_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (is_text))::INTEGER AS max_length
FROM profiled
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY ALL
