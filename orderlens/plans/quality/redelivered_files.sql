WITH files AS (
    SELECT table_name, arquivo, min(recebido_em) AS arrived, list_sort(list(linha)) AS contents
    FROM (SELECT 'pedidos_csv' AS table_name, * FROM pedidos_csv
          UNION ALL
          SELECT 'pagamentos_json', * FROM pagamentos_json)
    WHERE trim(linha, ' ') <> ''
    GROUP BY ALL
)
SELECT table_name, arquivo,
       first(arquivo) OVER (PARTITION BY table_name, contents ORDER BY arrived, arquivo)
           AS original_file,
       len(contents) AS line_count
FROM files
QUALIFY arquivo <> original_file
