WITH texts AS (
    SELECT 'pedidos_csv' AS table_name, recebido_em, data_criacao AS written
    FROM csv_records
    WHERE well_formed
    UNION ALL
    SELECT 'pagamentos_json', recebido_em, data_processamento FROM json_records WHERE well_formed
), lags AS (
    SELECT *, floor(date_diff('second', try_cast(written AS TIMESTAMP), recebido_em) / 3600)::BIGINT
                  AS lag_hours
    FROM texts
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')
), sorted AS (
    SELECT table_name, date_trunc('month', recebido_em)::DATE AS arrival_month, count(*) AS n,
           list(lag_hours ORDER BY lag_hours) AS ascending
    FROM lags
    WHERE lag_hours IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, arrival_month, n AS record_count, ascending[(50 * n + 99) // 100] AS p50_hours,
       ascending[(90 * n + 99) // 100] AS p90_hours, ascending[(99 * n + 99) // 100] AS p99_hours,
       ascending[n] AS max_hours
FROM sorted
