SELECT date_trunc('month', processed_at)::DATE AS payment_month, forma_pagamento,
       count(*) FILTER (status AND NOT fraude) AS approved_clear,
       count(*) FILTER (status AND fraude) AS approved_fraud,
       count(*) FILTER (NOT status AND NOT fraude) AS declined_clear,
       count(*) FILTER (NOT status AND fraude) AS declined_fraud,
       count(*) FILTER (status IS NULL OR fraude IS NULL) AS undecided,
       declined_clear / nullif(declined_clear + approved_clear, 0) AS false_decline_rate
FROM payments
GROUP BY payment_month, forma_pagamento
