SELECT uf,
       CASE WHEN DATE '2025-12-31' - data_pedido::DATE <= 7 THEN '0-7'
            WHEN DATE '2025-12-31' - data_pedido::DATE <= 30 THEN '8-30'
            WHEN DATE '2025-12-31' - data_pedido::DATE <= 90 THEN '31-90'
            ELSE '91+' END AS age_band,
       count(DISTINCT id_pedido) AS order_count,
       count(DISTINCT id_pedido) FILTER (id_pedido IN (SELECT id_pedido FROM declines))
           AS declined_orders,
       sum(valor_item) AS unpaid_value
FROM usable_lines
WHERE year(data_pedido) < 2026
  AND id_pedido NOT IN (SELECT id_pedido FROM approvals WHERE year(processed_at) < 2026)
GROUP BY uf, age_band
