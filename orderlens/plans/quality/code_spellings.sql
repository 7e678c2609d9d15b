WITH counted AS (
    SELECT column_name, raw_value, upper(trim(raw_value, ' ')) AS code, count(*) AS row_count
    FROM (SELECT 'uf' AS column_name, uf AS raw_value FROM pedidos
          UNION ALL
          SELECT 'forma_pagamento', forma_pagamento FROM pagamentos)
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER (PARTITION BY column_name, code))::BIGINT AS code_count,
       CASE WHEN column_name = 'uf' THEN (code IN (SELECT uf FROM ufs)) IS TRUE END AS known
FROM counted
