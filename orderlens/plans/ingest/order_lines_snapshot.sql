SELECT * FROM pedidos
