SELECT id_pedido, forma_pagamento FROM payments
