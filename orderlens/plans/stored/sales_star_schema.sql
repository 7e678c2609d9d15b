WITH facts AS (
    SELECT *, CASE WHEN year(data_pedido) < 2025 THEN 1 WHEN year(data_pedido) = 2025 THEN 2 ELSE 3 END
                  AS load_number
    FROM usable_lines
), customers AS (
    SELECT id_cliente, row_number() OVER (ORDER BY min(load_number), id_cliente) AS customer_key
    FROM facts WHERE id_cliente IS NOT NULL GROUP BY id_cliente
), products AS (
    SELECT produto, row_number() OVER (ORDER BY min(load_number), produto) AS product_key
    FROM facts WHERE produto IS NOT NULL GROUP BY produto
)
SELECT load_number, id_pedido, data_pedido, coalesce(customer_key, 0) AS customer_key, id_cliente,
       coalesce(product_key, 0) AS product_key, produto, quantidade, valor_item
FROM facts LEFT JOIN customers USING (id_cliente) LEFT JOIN products USING (produto)
