WITH monthly AS (
    SELECT uf, date_trunc('month', data_pedido)::DATE AS order_month,
           count(DISTINCT id_pedido) AS order_count, coalesce(sum(valor_item), 0) AS ordered_value,
           coalesce(sum(valor_item) FILTER (id_pedido IN (SELECT id_pedido FROM approvals)), 0)
               AS paid_value
    FROM usable_lines
    GROUP BY uf, order_month
)
SELECT this.*,
       sum(this.paid_value) OVER (PARTITION BY this.uf, year(this.order_month)
                                  ORDER BY this.order_month) AS paid_year_to_date,
       earlier.paid_value AS paid_year_before
FROM monthly this
LEFT JOIN monthly earlier ON earlier.uf IS NOT DISTINCT FROM this.uf
                         AND earlier.order_month + INTERVAL 1 YEAR = this.order_month
