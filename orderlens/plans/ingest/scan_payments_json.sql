SELECT arquivo, id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
       CASE WHEN assessed THEN {'fraude': fraude, 'score': score} END AS avaliacao_fraude
FROM json_records
WHERE well_formed
