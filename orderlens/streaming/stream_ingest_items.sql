SELECT arquivo, count(*) FILTER (well_formed) AS loaded_count,
       count(*) FILTER (NOT well_formed) AS quarantined_count,
       sum(valor_unitario::DECIMAL(38, 2) * quantidade) FILTER (well_formed) AS loaded_value
FROM csv_records
GROUP BY arquivo
