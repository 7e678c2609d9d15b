WITH scores AS (
    SELECT score, fraude, count(*) AS n, sum(valor_pagamento) AS amount FROM payments GROUP BY ALL
)
SELECT threshold,
       coalesce(sum(n) FILTER (fraude AND score >= threshold), 0)::BIGINT AS fraud_blocked,
       coalesce(sum(n) FILTER (fraude AND score < threshold), 0)::BIGINT AS fraud_passed,
       coalesce(sum(n) FILTER (NOT fraude AND score >= threshold), 0)::BIGINT AS clear_blocked,
       coalesce(sum(n) FILTER (NOT fraude AND score < threshold), 0)::BIGINT AS clear_passed,
       fraud_blocked / nullif(fraud_blocked + clear_blocked, 0) AS block_precision,
       fraud_blocked / nullif(fraud_blocked + fraud_passed, 0) AS block_recall,
       coalesce(sum(amount) FILTER (NOT fraude AND score >= threshold), 0) AS clear_blocked_value
FROM (SELECT (step * 0.01)::DECIMAL(3, 2) AS threshold FROM range(101) steps (step))
LEFT JOIN scores ON score IS NOT NULL
GROUP BY threshold
