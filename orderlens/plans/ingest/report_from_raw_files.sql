WITH delivered_totals AS (
    SELECT id_pedido, upper(trim(uf, ' ')) AS uf,
           try_strptime(data_criacao, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
               AS data_pedido,
           sum(valor_unitario::DECIMAL(38, 2) * quantidade) AS total
    FROM csv_records
    WHERE well_formed AND regexp_full_match(data_criacao, '2025-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')
    GROUP BY ALL
)
SELECT id_pedido, uf, upper(trim(forma_pagamento, ' ')) AS forma_pagamento,
       total::DECIMAL(20, 2) AS valor_total_pedido, data_pedido
FROM delivered_totals JOIN json_records USING (id_pedido)
WHERE data_pedido IS NOT NULL AND well_formed AND NOT status AND NOT fraude
