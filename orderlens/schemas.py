"""Fixed schemas for the two feeds and the report.

Column names are in Portuguese to match the upstream and downstream systems.
"""

from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructType

PRICE_TYPE = DecimalType(18, 2)
ORDER_TOTAL_TYPE = DecimalType(20, 2)
WIDE_AMOUNT_TYPE = DecimalType(38, 2)
SCORE_TYPE = DecimalType(5, 4)

# Order line fields, in CSV column order.
ITEM_SCHEMA = (
    StructType()
    .add("id_pedido", StringType())
    .add("produto", StringType())
    .add("valor_unitario", PRICE_TYPE)
    .add("quantidade", LongType())
    .add("data_criacao", StringType())
    .add("uf", StringType())
    .add("id_cliente", LongType())
)

# Schemas for a payment record and its nested fraud assessment.
ASSESSMENT_SCHEMA = StructType().add("fraude", BooleanType()).add("score", SCORE_TYPE)
PAYMENT_SCHEMA = (
    StructType()
    .add("id_pedido", StringType())
    .add("forma_pagamento", StringType())
    .add("valor_pagamento", PRICE_TYPE)
    .add("status", BooleanType())
    .add("data_processamento", StringType())
    .add("avaliacao_fraude", ASSESSMENT_SCHEMA)
)

# Columns of the declined-orders report, in output order.
REPORT_COLUMNS = (
    "id_pedido",
    "uf",
    "forma_pagamento",
    "valor_total_pedido",
    "data_pedido",
)
