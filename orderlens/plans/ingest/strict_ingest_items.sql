SELECT arquivo, count(well_formed) AS record_count,
       count(*) FILTER (NOT well_formed) AS malformed_count, malformed_count = 0 AS accepted
FROM (SELECT DISTINCT arquivo FROM pedidos_csv) LEFT JOIN csv_records USING (arquivo)
GROUP BY arquivo
