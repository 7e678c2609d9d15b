WITH tallies AS (
    SELECT 'pedidos' AS table_name, count(*) AS row_count, unnest([
        {rule: 'has_order_id', met: count(id_pedido), percent: 1},
        {rule: 'has_valid_time', met: count(data_pedido), percent: 2},
        {rule: 'has_two_letter_state', met: count(*) FILTER (regexp_full_match(uf, '[A-Z]{2}')),
         percent: 5},
        {rule: 'has_positive_price', met: count(*) FILTER (valor_unitario > 0), percent: 2},
        {rule: 'has_quantity', met: count(nullif(quantidade, 0)), percent: 2}
    ]) AS tally
    FROM order_lines
    UNION ALL
    SELECT 'pagamentos', count(*), unnest([
        {rule: 'has_order_id', met: count(id_pedido), percent: 1},
        {rule: 'has_valid_time', met: count(processed_at), percent: 2},
        {rule: 'has_method', met: count(nullif(forma_pagamento, '')), percent: 2},
        {rule: 'has_status', met: count(status), percent: 2},
        {rule: 'has_verdict', met: count(fraude), percent: 5},
        {rule: 'has_score_from_0_to_1', met: count(*) FILTER (score BETWEEN 0 AND 1), percent: 5}
    ])
    FROM payments
)
SELECT table_name, tally.rule AS rule_name, row_count, row_count - tally.met AS broken_count,
       tally.percent AS tolerated_percent,
       broken_count * 100 <= row_count * tolerated_percent AS passed
FROM tallies
