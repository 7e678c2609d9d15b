WITH objects AS (
    SELECT arquivo, recebido_em, '' AS prefix, doc::JSON AS doc FROM json_lines
    UNION ALL
    SELECT arquivo, recebido_em, 'avaliacao_fraude.', doc -> '$.avaliacao_fraude' FROM json_lines
), members AS (
    SELECT *, unnest(json_keys(doc)) AS member FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT date_trunc('month', recebido_em)::DATE AS arrival_month, prefix || member AS member_path,
       CASE json_type(doc, '$."' || member || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS line_count, count(DISTINCT arquivo) AS file_count,
       member_path IN ('id_pedido', 'forma_pagamento', 'valor_pagamento', 'status',
                       'data_processamento', 'avaliacao_fraude', 'avaliacao_fraude.fraude',
                       'avaliacao_fraude.score') AS in_schema
FROM members
GROUP BY ALL
