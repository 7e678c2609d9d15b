SELECT DISTINCT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
                fraude, score
FROM json_records
WHERE well_formed
