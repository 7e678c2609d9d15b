WITH priced AS (
    SELECT id_pedido, produto, valor_unitario, count(*) OVER (PARTITION BY produto) AS n,
           row_number() OVER (PARTITION BY produto ORDER BY valor_unitario) AS place
    FROM pedidos
    WHERE produto IS NOT NULL AND valor_unitario > 0
), medians AS (
    SELECT produto, valor_unitario AS median_price FROM priced WHERE n >= 5 AND place = ceil(n / 2)
)
SELECT id_pedido, produto, valor_unitario, median_price
FROM priced JOIN medians USING (produto)
WHERE valor_unitario >= 10 * median_price::DECIMAL(38, 2)
   OR 10 * valor_unitario::DECIMAL(38, 2) <= median_price
