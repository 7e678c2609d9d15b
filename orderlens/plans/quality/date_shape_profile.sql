SELECT column_name, regexp_replace(written, '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
       count(parsed) AS valid_count, min(parsed) AS earliest, max(parsed) AS latest
FROM (SELECT 'data_criacao' AS column_name, data_criacao AS written, data_pedido AS parsed
      FROM order_lines
      UNION ALL
      SELECT 'data_processamento', data_processamento, processed_at FROM payments)
GROUP BY ALL
