WITH members AS (
    SELECT id_cliente, date_trunc('month', order_time)::DATE AS cohort_month,
           id_pedido IN (SELECT id_pedido FROM declines) AS first_declined
    FROM customer_orders
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY order_time, id_pedido) = 1
), sizes AS (
    SELECT cohort_month, first_declined, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month, first_declined,
       date_diff('month', cohort_month, order_time)::INTEGER AS months_since, cohort_size,
       count(DISTINCT id_cliente) AS active_customers, active_customers / cohort_size AS retention
FROM customer_orders
JOIN members USING (id_cliente)
JOIN sizes USING (cohort_month, first_declined)
GROUP BY cohort_month, first_declined, months_since, cohort_size
