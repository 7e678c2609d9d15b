WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY produto) AS baskets
    FROM (SELECT DISTINCT id_pedido, produto FROM pedidos WHERE quantidade > 0)
    WHERE id_pedido IS NOT NULL AND produto IS NOT NULL
), pairs AS (
    SELECT a.produto AS product_a, b.produto AS product_b, count(*) AS pair_count,
           a.baskets AS count_a, b.baskets AS count_b
    FROM entries a JOIN entries b ON a.id_pedido = b.id_pedido AND a.produto < b.produto
    GROUP BY ALL
)
SELECT *, pair_count * (SELECT count(DISTINCT id_pedido) FROM entries) / (count_a * count_b) AS lift
FROM pairs
WHERE pair_count >= 3
