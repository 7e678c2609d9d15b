SELECT *, upper(trim(raw_value, ' ')) AS code
FROM (SELECT 'uf' AS column_name, id_pedido, uf AS raw_value FROM pedidos
      UNION ALL
      SELECT 'forma_pagamento', id_pedido, forma_pagamento FROM pagamentos)
