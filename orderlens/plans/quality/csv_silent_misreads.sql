SELECT arquivo,
       count(*) FILTER (is_header AND regexp_full_match(
           lower(linha),
           '\x{FEFF}?"?id_pedido"?;"?produto"?;"?valor_unitario"?;"?quantidade"?;'
               || '"?data_criacao"?;"?uf"?;"?id_cliente"?')) > 0 AS header_ok,
       count(*) FILTER (NOT is_header AND len(fields) = 7 AND fields[3] LIKE '%,%') AS comma_prices,
       count(*) FILTER (NOT is_header AND len(fields) = 7
                        AND regexp_full_match(fields[3], '[-+]?\d*\.\d\d+[1-9]\d*'))
           AS rounded_prices
FROM (SELECT DISTINCT arquivo FROM pedidos_csv) LEFT JOIN csv_lines USING (arquivo)
GROUP BY arquivo
