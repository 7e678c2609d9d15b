SELECT *, lag(charged_at) OVER (PARTITION BY id_pedido, forma_pagamento, valor_pagamento
                                ORDER BY charged_at) AS previous_at
FROM (SELECT DISTINCT id_pedido, forma_pagamento, valor_pagamento, processed_at AS charged_at
      FROM approvals
      WHERE valor_pagamento > 0 AND processed_at IS NOT NULL)
QUALIFY charged_at <= previous_at + INTERVAL 600 SECONDS
