SELECT *, count(*) OVER (PARTITION BY uf, forma_pagamento) AS stratum_rows,
       stratum_rows / least(stratum_rows, 5) AS sample_weight
FROM (SELECT DISTINCT * FROM report)
QUALIFY row_number() OVER (PARTITION BY uf, forma_pagamento
                           ORDER BY sha256(id_pedido), data_pedido) <= 5
