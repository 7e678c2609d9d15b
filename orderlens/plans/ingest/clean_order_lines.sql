SELECT id_pedido, produto, data_criacao, data_pedido, uf, id_cliente,
       valor_item::DECIMAL(20, 2) AS valor_item,
       CASE WHEN id_pedido IS NULL THEN 'no_id'
            WHEN data_pedido IS NULL THEN 'bad_time' END AS reject_reason
FROM order_lines
