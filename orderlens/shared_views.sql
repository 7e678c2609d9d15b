WITH order_lines AS (
    SELECT * REPLACE (upper(trim(uf, ' ')) AS uf),
           valor_unitario::DECIMAL(38, 2) * quantidade AS valor_item,
           CASE WHEN regexp_full_match(data_criacao, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')
                THEN try_strptime(data_criacao,
                                  ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS data_pedido
    FROM pedidos
), usable_lines AS (
    SELECT * FROM order_lines WHERE id_pedido IS NOT NULL AND data_pedido IS NOT NULL
), totals AS (
    SELECT id_pedido, uf, data_pedido, count(*) AS line_count,
           sum(valor_item)::DECIMAL(20, 2) AS valor_total_pedido
    FROM usable_lines
    GROUP BY ALL
), legacy_totals AS (
    SELECT id_pedido, upper(trim(uf, ' ')) AS uf, data_pedido,
           sum(valor_unitario::DECIMAL(38, 2) * quantidade)::DECIMAL(20, 2) AS valor_total_pedido
    FROM pedidos_legado
    WHERE id_pedido IS NOT NULL AND data_pedido IS NOT NULL
    GROUP BY ALL
), customer_orders AS (
    SELECT id_cliente, id_pedido, min(data_pedido) AS order_time, sum(valor_item) AS order_value
    FROM usable_lines
    WHERE id_cliente IS NOT NULL
    GROUP BY ALL
), payments AS (
    SELECT * REPLACE (upper(trim(forma_pagamento, ' ')) AS forma_pagamento),
           avaliacao_fraude.fraude AS fraude,
           avaliacao_fraude.score AS score,
           CASE WHEN regexp_full_match(data_processamento, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')
                THEN try_strptime(data_processamento,
                                  ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS processed_at
    FROM pagamentos
), approvals AS (
    SELECT * FROM payments WHERE id_pedido IS NOT NULL AND status
), declines AS (
    SELECT * FROM payments WHERE id_pedido IS NOT NULL AND NOT status AND NOT fraude
), attempts AS (
    SELECT *, lead(status) OVER history AS next_status,
           lead(forma_pagamento) OVER history AS next_method
    FROM (SELECT DISTINCT id_pedido, processed_at, status, forma_pagamento FROM payments)
    WHERE id_pedido IS NOT NULL AND processed_at IS NOT NULL AND status IS NOT NULL
    WINDOW history AS (PARTITION BY id_pedido
                       ORDER BY processed_at, status, forma_pagamento NULLS FIRST)
), report AS (
    SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, data_pedido
    FROM totals JOIN declines USING (id_pedido)
    WHERE year(data_pedido) = 2025
), csv_lines AS (
    SELECT *, numero = min(numero) OVER (PARTITION BY arquivo) AS is_header,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(linha || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1)] AS fields
    FROM pedidos_csv
    WHERE trim(linha, ' ') <> ''
), csv_records AS (
    SELECT arquivo, recebido_em, linha, fields, fields[1] AS id_pedido, fields[2] AS produto,
           try_cast(regexp_extract(replace(fields[3], ',', ''), '^[-+.\deE]+$') AS DECIMAL(18, 2))
               AS valor_unitario,
           try_cast(regexp_extract(fields[4], '^[-+]?\d+$') AS BIGINT) AS quantidade,
           fields[5] AS data_criacao, fields[6] AS uf,
           try_cast(regexp_extract(fields[7], '^[-+]?\d+$') AS BIGINT) AS id_cliente,
           len(fields) = 7
               AND (fields[3] IS NULL OR valor_unitario IS NOT NULL)
               AND (fields[4] IS NULL OR quantidade IS NOT NULL)
               AND (fields[7] IS NULL OR id_cliente IS NOT NULL) AS well_formed
    FROM csv_lines
    WHERE NOT is_header
), json_lines AS (
    SELECT arquivo, recebido_em, linha, CASE WHEN json_valid(linha) THEN linha END AS doc
    FROM pagamentos_json
    WHERE trim(linha, ' ') <> ''
), json_records AS (
    SELECT *, doc ->> '$.id_pedido' AS id_pedido,
           doc ->> '$.forma_pagamento' AS forma_pagamento,
           try_cast(doc ->> '$.valor_pagamento' AS DECIMAL(18, 2)) AS valor_pagamento,
           try_cast(doc ->> '$.status' AS BOOLEAN) AS status,
           doc ->> '$.data_processamento' AS data_processamento,
           json_type(doc, '$.avaliacao_fraude') = 'OBJECT' AS assessed,
           try_cast(doc ->> '$.avaliacao_fraude.fraude' AS BOOLEAN) AS fraude,
           try_cast(doc ->> '$.avaliacao_fraude.score' AS DECIMAL(5, 4)) AS score,
           coalesce(json_type(doc) = 'OBJECT', false)
               AND coalesce(json_type(doc, '$.status'), 'NULL') IN ('NULL', 'BOOLEAN')
               AND coalesce(json_type(doc, '$.avaliacao_fraude'), 'NULL') IN ('NULL', 'OBJECT')
               AND coalesce(json_type(doc, '$.avaliacao_fraude.fraude'), 'NULL')
                   IN ('NULL', 'BOOLEAN')
               AND ((doc ->> '$.valor_pagamento') IS NULL OR valor_pagamento IS NOT NULL)
               AND ((doc ->> '$.avaliacao_fraude.score') IS NULL OR score IS NOT NULL)
               AS well_formed
    FROM json_lines
)
