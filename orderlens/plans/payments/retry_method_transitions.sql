SELECT forma_pagamento AS from_method, next_method AS to_method, count(*) AS retry_count,
       count(*) FILTER (next_status) AS approved_count,
       approved_count / retry_count AS approval_rate
FROM attempts
WHERE NOT status AND next_status IS NOT NULL
GROUP BY from_method, to_method
