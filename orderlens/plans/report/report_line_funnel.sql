WITH outcomes AS (
    SELECT id_pedido, count(*) FILTER (NOT status) AS declined,
           count(*) FILTER (NOT status AND NOT fraude) AS cleared
    FROM payments
    GROUP BY ALL
)
SELECT CASE WHEN id_pedido IS NULL THEN 'no_id'
            WHEN data_pedido IS NULL THEN 'bad_time'
            WHEN year(data_pedido) <> 2025 THEN 'other_year'
            WHEN declined IS NULL THEN 'no_payment'
            WHEN declined = 0 THEN 'not_declined'
            WHEN cleared = 0 THEN 'not_cleared'
            ELSE 'reported' END AS fate,
       count(*) AS line_count, sum(valor_item) AS line_value
FROM order_lines LEFT JOIN outcomes USING (id_pedido)
GROUP BY ALL
