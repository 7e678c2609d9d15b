SELECT * EXCLUDE (avaliacao_fraude)
FROM pagamentos
WHERE id_pedido IS NOT NULL AND NOT status AND NOT avaliacao_fraude.fraude
