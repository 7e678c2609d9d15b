SELECT date_trunc('month', data_pedido)::DATE AS order_month,
       CASE WHEN processed_at IS NULL THEN 'undated'
            WHEN processed_at < order_month + INTERVAL 1 MONTH THEN 'on_time'
            ELSE 'late' END AS timing,
       count(*) AS report_rows, sum(valor_total_pedido) AS report_value
FROM totals JOIN declines USING (id_pedido)
WHERE year(data_pedido) = 2025
GROUP BY ALL
