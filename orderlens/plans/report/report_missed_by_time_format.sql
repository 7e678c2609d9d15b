WITH dropped AS (
    SELECT *, regexp_extract(trim(data_criacao, ' '), '^(\d.*?\d)(?:Z|([+-]\d\d:\d\d))?$',
                             ['clock', 'shift']) AS parts
    FROM order_lines
    WHERE data_pedido IS NULL
), rescued AS (
    SELECT id_pedido, uf,
           try_strptime(replace(parts.clock, 'T', ' '),
                        ['%Y-%m-%d', '%d/%m/%Y', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
                         '%Y-%m-%d %H:%M:%S.%f'])
               - (coalesce(nullif(ltrim(parts.shift, '+'), ''), '00:00') || ':00')::INTERVAL
               AS placed_at,
           sum(valor_item)::DECIMAL(20, 2) AS valor_total_pedido
    FROM dropped
    GROUP BY ALL
)
SELECT id_pedido, uf, forma_pagamento, valor_total_pedido, placed_at AS data_pedido
FROM rescued JOIN declines USING (id_pedido)
WHERE year(placed_at) = 2025
