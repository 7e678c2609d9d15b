WITH faults AS (
    SELECT 'pedidos_csv' AS table_name, arquivo, linha,
           CASE WHEN len(fields) <> 7 THEN 'field_count'
                WHEN fields[3] IS NOT NULL AND valor_unitario IS NULL THEN 'valor_unitario'
                WHEN fields[4] IS NOT NULL AND quantidade IS NULL THEN 'quantidade'
                ELSE 'id_cliente' END AS cause
    FROM csv_records
    WHERE NOT well_formed
    UNION ALL
    SELECT 'pagamentos_json', arquivo, linha,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
                WHEN (doc ->> '$.valor_pagamento') IS NOT NULL AND valor_pagamento IS NULL
                    THEN 'valor_pagamento'
                WHEN json_type(doc, '$.status') NOT IN ('NULL', 'BOOLEAN') THEN 'status'
                ELSE 'avaliacao_fraude' END
    FROM json_records
    WHERE NOT well_formed
)
SELECT table_name, arquivo, cause, count(*) AS record_count, min(linha) AS example
FROM faults
GROUP BY ALL
