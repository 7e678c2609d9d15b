SELECT arquivo, id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente
FROM csv_records
WHERE well_formed
