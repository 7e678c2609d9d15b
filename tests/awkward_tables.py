"""Small synthetic test tables with many ties, boundary values, nulls and hot keys.

The delivered files deliberately include malformed records.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import CSV_HEADER, make_delivery_rows, make_order_line, payment

_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 55),
    datetime(2024, 3, 1),
    datetime(2024, 12, 31, 23, 50),
    datetime(2025, 3, 1),
    datetime(2025, 3, 1),
    datetime(2025, 8, 31, 23, 59, 59),
    datetime(2025, 9, 30, 23, 30),
    datetime(2025, 12, 1),
    datetime(2025, 12, 23, 23, 55),
    datetime(2025, 12, 31, 23, 59, 59),
]
_OFFSETS = [
    0,
    0,
    0,
    1,
    300,
    600,
    601,
    1800,
    1801,
    3600,
    86400,
    259200,
    259201,
    604800,
    2592000,
]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30",
    "2025-3-4",
    "2025-03-04T05:06:07Z",
    "2025-03-04 ",
]
_STATES = [
    "SP",
    "SP",
    "SP",
    " sp ",
    "RJ",
    "ba",
    "\tSP",
    "SP\u00a0",
    "ám",
    "",
    "  ",
    "ZZ",
    None,
]
_METHODS = ["pix", " PIX ", "cartão", "CARTÃO", "boleto", "", None]
_PRODUCTS = [
    "a",
    "a",
    "A",
    "a ",
    'TV 24"',
    "b;c",
    "é",
    "🎁",
    "d\\",
    "e",
    "f",
    "g",
    "h",
    "",
    None,
]
_PRICES = [
    "10.00",
    "10.00",
    "10.00",
    "1.00",
    "100.00",
    "9.99",
    "0.00",
    "-5.50",
    "1234567.89",
    None,
]
_SCORES = ["0", "0.0999", "0.1", "0.5", "0.57", "0.9", "1", "-0.2", "9.9999", None]
_FLAGS = [False, False, False, True, True, None]

_CSV_PRICES = [
    "10.00",
    "10,50",
    "1.005",
    "-1.005",
    "2.500",
    '"7.5"',
    "",
    " 1",
    "R$ 1",
    "9" * 17,
]
_CSV_COUNTS = ["1", "2", "3", "-1", '"4"', "", '""', "2.0", "two", "9" * 19]
_BROKEN_JSON = [
    "",
    "  ",
    "\t",
    "null",
    "7",
    "not json",
    '{"id_pedido": "o1", "sta',
    "{}",
]


def _random_datetime(dice, order_id):
    """Return a random datetime, usually near the base timestamp derived from the order ID."""
    order_base_ts = _BASE_TIMESTAMPS[
        sum(map(ord, order_id or "")) % len(_BASE_TIMESTAMPS)
    ]
    base_ts = (
        dice.choice(_BASE_TIMESTAMPS)
        if order_id == "hot" or dice.random() < 0.1
        else order_base_ts
    )
    return base_ts + timedelta(seconds=dice.choice(_OFFSETS))


def _random_time_string(dice, order_id):
    if dice.random() < 0.08:
        return dice.choice(_BAD_TIMES)
    text = _random_datetime(dice, order_id).isoformat(dice.choice("T "))
    return text.removesuffix(" 00:00:00")


def _order(dice):
    if dice.random() < 0.3:
        return "hot"
    number = dice.randrange(150)
    return dice.choice([f"o{number}"] * 30 + [f"O{number}", f" o{number}", "", None])


def _random_line(dice):
    order_id = _order(dice)
    return make_order_line(
        order_id,
        dice.choice(_PRICES),
        dice.choice([1, 1, 1, 2, 3, 0, -1, 2**33, None]),
        _random_time_string(dice, order_id),
        dice.choice(_STATES),
        dice.choice(_PRODUCTS),
        dice.choice([2**40] * 15 + [None, -3, *range(30)]),
    )


def _random_legacy_line(dice):
    order_id, product, price, quantity, _, uf, customer_id = _random_line(dice)
    ts = _random_datetime(dice, order_id) + timedelta(
        microseconds=dice.choice([0, 0, 250])
    )
    order_id = dice.choice([order_id, order_id, f"old{dice.randrange(5)}"])
    return (
        order_id,
        product,
        price,
        quantity,
        dice.choice([ts] * 9 + [None]),
        uf,
        customer_id,
    )


def _random_payment(dice):
    order_id = dice.choice([_order(dice)] * 20 + [f"old{dice.randrange(8)}"])
    return payment(
        order_id,
        dice.choice(_METHODS),
        dice.choice(_FLAGS),
        dice.choice(_FLAGS[:4] + [False, False, None]),
        _random_time_string(dice, order_id),
        dice.choice(_PRICES),
        dice.choice(_SCORES),
        assessed=dice.random() < 0.95,
    )


def _random_csv_record(dice):
    order_id = f"o{dice.randrange(12)}"
    fields = [
        order_id,
        dice.choice(["a", " a ", '"b;c"', r'"TV 24\""', "", "#"]),
        dice.choice(_CSV_PRICES[:7] * 4 + _CSV_PRICES),
        dice.choice(_CSV_COUNTS[:7] * 4 + _CSV_COUNTS),
        _random_time_string(dice, order_id) or "",
        dice.choice(_STATES) or "",
        dice.choice(_CSV_COUNTS[:7] * 8 + _CSV_COUNTS),
    ]
    return ";".join(
        dice.choice([fields] * 30 + [fields[:6], [*fields, ""], [""], ["  "]])
    )


def _random_json_record(dice):
    if dice.random() < 0.1:
        return dice.choice(_BROKEN_JSON)
    order_id = f"o{dice.randrange(12)}"
    assessment = {
        "fraude": dice.choice(_FLAGS),
        "score": dice.choice([0.12345, "0.5", 1] * 8 + [12.5]),
    }
    fields = {
        "id_pedido": dice.choice([order_id] * 9 + [42]),
        "forma_pagamento": dice.choice(_METHODS),
        "valor_pagamento": dice.choice(
            [10, 10.0, "10.00", 1.005, None] * 8 + ["free", 1e17]
        ),
        dice.choice(["status"] * 9 + ["Status"]): dice.choice(
            _FLAGS * 8 + ["false", 0]
        ),
        "data_processamento": _random_time_string(dice, order_id),
        "avaliacao_fraude": dice.choice(
            [assessment] * 20 + [{}, None, "pending", {"rules": [1]}]
        ),
        "extra": dice.choice([[], {"a": 1}]),
    }
    sampled_fields = dice.sample(list(fields.items()), dice.choice([7, 7, 6]))
    return json.dumps(dict(sampled_fields), ensure_ascii=dice.random() < 0.5)


def _random_files(dice, make_record, headers):
    rows = make_delivery_rows("blank", "", "  ")
    for index in range(16):
        lines = [*dice.choice(headers), *(make_record(dice) for _ in range(index * 2))]
        received = dice.choice(_BASE_TIMESTAMPS[1:])
        rows += make_delivery_rows(f"f{index}", *lines, received=received)
        if index % 4 == 1:
            rows += make_delivery_rows(
                f"again{index}", *lines, "", received=dice.choice(_BASE_TIMESTAMPS[1:])
            )
            rows += make_delivery_rows(
                f"reversed{index}", *reversed(lines), received=received
            )
            rows += make_delivery_rows(
                f"longer{index}", *lines, lines[-1], received=received
            )
    return rows


def _make_outage_payments():
    """Build payments for a method with a two-day outage, a one-day recovery and a second outage."""
    return [
        payment(
            f"w{day}-{index}", "wallet", day not in (20, 21, 23), time=f"2025-06-{day}"
        )
        for day in range(10, 25)
        for index in range(6)
    ]


def _make_swapped_columns_file():
    header = (
        "\ufeffUF;produto;quantidade;valor_unitario;data_criacao;id_pedido;id_cliente"
    )
    records = [
        'sp;"a;b, c ";2;1.234,5;2025-03-01;o1;7',
        "RJ;;1;3;;o2;",
        "RJ;x;1.5;3;;o2;",
    ]
    return make_delivery_rows("swapped", "", header, *records, "RJ;1,5")


def _with_duplicates(dice, rows):
    return rows + dice.choices(rows, k=len(rows) // 10)


def generate_edge_case_rows(seed):
    """Generate rows for every table, keyed by table name."""
    dice = random.Random(seed)
    upper_bom_header = "\ufeff" + CSV_HEADER.upper()
    headers = [
        [CSV_HEADER],
        [CSV_HEADER],
        ["", " ", CSV_HEADER],
        [upper_bom_header],
        [],
    ]
    period_start = datetime(2025, 3, 1, 0, 10)
    period_end = datetime(2026, 1, 1)
    return {
        "pedidos": _with_duplicates(dice, [_random_line(dice) for _ in range(900)]),
        "pedidos_legado": _with_duplicates(
            dice, [_random_legacy_line(dice) for _ in range(150)]
        ),
        "pagamentos": _with_duplicates(
            dice, [_random_payment(dice) for _ in range(700)]
        )
        + _make_outage_payments(),
        "pedidos_csv": _random_files(dice, _random_csv_record, headers)
        + _make_swapped_columns_file(),
        "pagamentos_json": _random_files(dice, _random_json_record, [[]]),
        "ufs": [
            ("SP", "Sudeste"),
            ("RJ", "Sudeste"),
            ("BA", "Nordeste"),
            ("AC", "Norte"),
        ],
        "solicitacoes": [
            (1, period_start, period_end, False, False),
            (2, period_start, period_end, False, False),
            (3, datetime(1960, 1, 1), period_start, True, False),
            (4, datetime(2024, 1, 1), datetime(2100, 1, 1), False, True),
            (5, period_start, period_start, False, False),
            (-6, period_end, period_start, False, False),
        ],
    }
