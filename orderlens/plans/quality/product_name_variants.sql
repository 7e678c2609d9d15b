SELECT produto, count(*) AS line_count,
       first(produto) OVER (same_product ORDER BY count(*) DESC, produto) AS usual_name,
       (sum(count(*)) OVER same_product)::BIGINT AS product_line_count
FROM pedidos
WHERE produto IS NOT NULL
GROUP BY produto
WINDOW same_product AS (
    PARTITION BY upper(trim(regexp_replace(produto, '[ \t\xA0]+', ' ', 'g'), ' '))
)
QUALIFY produto <> usual_name
