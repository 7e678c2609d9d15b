SELECT id_pedido, uf, data_pedido, valor_total_pedido,
       CASE WHEN id_pedido IN (SELECT id_pedido FROM legacy_totals) THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM totals
UNION ALL
SELECT *, 'kept' FROM legacy_totals ANTI JOIN totals USING (id_pedido)
