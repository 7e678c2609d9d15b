SELECT id_pedido, produto, valor_unitario, quantidade,
       count(*) FILTER (is_legacy) AS legacy_count,
       count(*) FILTER (NOT is_legacy) AS current_count,
       valor_unitario::DECIMAL(38, 2) * quantidade * (current_count - legacy_count)
           AS value_difference
FROM (SELECT *, true AS is_legacy FROM pedidos_legado
      UNION ALL BY NAME
      SELECT *, false AS is_legacy FROM pedidos)
WHERE id_pedido IN (SELECT id_pedido FROM pedidos INTERSECT SELECT id_pedido FROM pedidos_legado)
GROUP BY id_pedido, produto, valor_unitario, quantidade
HAVING legacy_count <> current_count
