WITH originals AS (
    SELECT arquivo
    FROM csv_lines
    GROUP BY arquivo
    QUALIFY row_number() OVER (PARTITION BY list_sort(list(linha))
                               ORDER BY min(recebido_em), arquivo) = 1
), headers AS (
    SELECT arquivo, [lower(trim(f, chr(65279) || '"')) FOR f IN fields] AS given,
           ['id_pedido', 'produto', 'valor_unitario', 'quantidade', 'data_criacao', 'uf',
            'id_cliente'] AS expected
    FROM csv_lines
    WHERE is_header
), bound AS (
    SELECT arquivo,
           CASE WHEN list_sort(given) = list_sort(expected)
                THEN [fields[list_position(given, name)] FOR name IN expected]
                ELSE fields END AS f
    FROM csv_lines JOIN headers USING (arquivo) JOIN originals USING (arquivo)
    WHERE len(fields) = 7
), priced AS (
    SELECT *, CASE WHEN regexp_full_match(f[3], '[-+]?\d+(\.\d{3})*,\d\d?')
                   THEN translate(f[3], ',.', '.')
                   ELSE replace(f[3], ',', '') END AS price
    FROM bound
)
SELECT arquivo, f[1] AS id_pedido, f[2] AS produto,
       try_cast(regexp_extract(price, '^[-+.\deE]+$') AS DECIMAL(18, 2)) AS valor_unitario,
       try_cast(regexp_extract(f[4], '^[-+]?\d+$') AS BIGINT) AS quantidade,
       f[5] AS data_criacao, f[6] AS uf,
       try_cast(regexp_extract(f[7], '^[-+]?\d+$') AS BIGINT) AS id_cliente
FROM priced
WHERE (f[3] IS NULL OR valor_unitario IS NOT NULL)
  AND (f[4] IS NULL OR quantidade IS NOT NULL)
  AND (f[7] IS NULL OR id_cliente IS NOT NULL)
