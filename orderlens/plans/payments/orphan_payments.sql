WITH orphans AS (
    SELECT id_pedido, count(*) AS payment_count,
           count(*) FILTER (NOT status AND NOT fraude) AS cleared_declines
    FROM payments ANTI JOIN pedidos USING (id_pedido)
    WHERE id_pedido IS NOT NULL
    GROUP BY ALL
), suggestions AS (
    SELECT upper(trim(id_pedido, ' ')) AS spelling, min(id_pedido) AS suggested_id
    FROM pedidos
    GROUP BY ALL
)
SELECT orphans.*, suggested_id,
       CASE WHEN id_pedido IN (SELECT id_pedido FROM pedidos_legado) THEN 'legacy'
            WHEN suggested_id IS NOT NULL THEN 'spelling'
            ELSE 'unknown' END AS cause
FROM orphans LEFT JOIN suggestions ON spelling = upper(trim(id_pedido, ' '))
