"""Tests for reading and writing feed files. The malformed records are synthetic."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from orderlens.schemas import ITEM_SCHEMA, PAYMENT_SCHEMA
from orderlens.sources.deliveries import parse_item_deliveries, parse_payment_deliveries
from orderlens.sources.feeds import (
    CsvFormat,
    OnMalformed,
    export_feeds,
    malformed,
    read_items_csv,
    read_payments_json,
    well_formed,
    write_items_csv,
)
from orderlens.sources.tables import Tables
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    make_delivery_rows,
    create_table_df,
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
    select,
    write_gzip,
)

VALID_RECORD = "a;x;10.00;1;2025-03-04;SP;1"


def test_csv_columns_map_to_fixed_schema_by_position(spark, tmp_path):
    records = [VALID_RECORD, r'b;"x;\"y";10,50;-2; ; sp ;""', ";;1.005;;;;"]
    items = read_items_csv(
        spark, write_gzip(tmp_path / "a.csv.gz", "any;other;header", *records)
    )
    assert items.schema == ITEM_SCHEMA
    assert collect_rows(items) == [
        make_order_line(),
        ("b", 'x;"y', Decimal("1050.00"), -2, " ", " sp ", None),
        (None, None, Decimal("1.01"), None, None, None, None),
    ]


def test_separator_header_and_locale_are_configurable(spark, tmp_path):
    record = "a|x|10,00|1|2025-03-04|SP|1"
    csv_format = CsvFormat(separator="|", header=False, locale="pt-BR")
    from_file = read_items_csv(
        spark, write_gzip(tmp_path / "a.csv.gz", record), csv_format
    )
    from_table = parse_item_deliveries(
        create_table_df(spark, "pedidos_csv", make_delivery_rows("a", record)),
        csv_format,
    )
    assert (
        collect_rows(from_file)
        == collect_rows(well_formed(from_table).drop("arquivo"))
        == [make_order_line()]
    )


def test_header_validation_rejects_mismatched_columns(spark, tmp_path):
    swapped_header = (
        "id_pedido;uf;valor_unitario;quantidade;data_criacao;produto;id_cliente"
    )
    feed_dir = write_gzip(tmp_path / "a.csv.gz", swapped_header, VALID_RECORD)
    with pytest.raises(Exception, match="header does not conform"):
        read_items_csv(spark, feed_dir, CsvFormat(check_header=True)).collect()


@pytest.mark.parametrize(
    "record",
    [
        "a;x;1;2.0;t;SP;1",
        "a;x;R$ 1;1;t;SP;1",
        "a;x;1;1;t;SP;me",
        "a;x;1;1;t;SP",
        VALID_RECORD + ";",
    ],
)
def test_strict_csv_read_fails_with_file_name_despite_column_pruning(
    spark, tmp_path, record
):
    write_gzip(tmp_path / "fine.csv.gz", CSV_HEADER, VALID_RECORD)
    feed_dir = write_gzip(tmp_path / "spoiled.csv.gz", CSV_HEADER, VALID_RECORD, record)
    with pytest.raises(Exception, match="spoiled.csv.gz"):
        read_items_csv(spark, feed_dir).filter("id_pedido = 'other'").count()


def test_fail_if_used_validates_only_selected_columns(spark, tmp_path):
    feed_dir = write_gzip(tmp_path / "a.csv.gz", CSV_HEADER, "a;x;1;1;t;SP;me")
    items = read_items_csv(spark, feed_dir, on_malformed=OnMalformed.FAIL_IF_USED)
    assert collect_rows(items.select("quantidade")) == [(1,)]
    with pytest.raises(Exception, match="a.csv.gz"):
        items.select("id_cliente").collect()


def test_json_fields_map_to_schema_by_case_sensitive_name(spark, tmp_path):
    feed_dir = write_gzip(
        tmp_path / "a.json.gz",
        '{"id_pedido": 7, "Status": true, "valor_pagamento": "1.005", "avaliacao_fraude": {}}',
        '{"status": false, "new": 1, "avaliacao_fraude": {"score": 0.25, "fraude": true}}',
    )
    payments = read_payments_json(spark, feed_dir)
    assert payments.schema == PAYMENT_SCHEMA
    assert collect_rows(payments) == [
        ("7", None, Decimal("1.01"), None, None, (None, None)),
        (None, None, None, False, None, (True, Decimal("0.25"))),
    ]


@pytest.mark.parametrize(
    "record",
    [
        '{"status": "false"}',
        '{"valor_pagamento": "free"}',
        '{"avaliacao_fraude": {"score": 12.5}}',
        '{"id_pedido": "a"',
    ],
)
def test_strict_json_read_fails_with_file_name_despite_column_pruning(
    spark, tmp_path, record
):
    feed_dir = write_gzip(tmp_path / "spoiled.json.gz", "{}", record)
    with pytest.raises(Exception, match="spoiled.json.gz"):
        read_payments_json(spark, feed_dir).filter("id_pedido = 'other'").count()


@pytest.mark.parametrize("read", [read_items_csv, read_payments_json])
def test_missing_path_fails_and_empty_directory_returns_no_rows(spark, tmp_path, read):
    assert read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize(
    ("table", "attribute", "read", "parse"),
    [
        ("pedidos_csv", "item_deliveries", read_items_csv, parse_item_deliveries),
        (
            "pagamentos_json",
            "payment_deliveries",
            read_payments_json,
            parse_payment_deliveries,
        ),
    ],
)
def test_parsing_archived_lines_matches_reading_source_files(
    spark, shop_tables, tmp_path, table, attribute, read, parse
):
    files_sql = (
        f"SELECT arquivo, list(linha ORDER BY numero) FROM {table} GROUP BY arquivo"
    )
    for file_name, lines in select(shop_tables, files_sql):
        write_gzip(tmp_path / file_name, *lines)
    from_files = read(spark, str(tmp_path), on_malformed=OnMalformed.MARK)
    from_table = parse(getattr(Tables(spark, shop_tables), attribute))
    for filter_rows in (well_formed, malformed):
        assert not filter_rows(from_table).isEmpty()
        assert_same_rows(
            collect_rows(filter_rows(from_files)), collect_rows(filter_rows(from_table))
        )


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_exported_feeds_round_trip(spark, tmp_path_factory, rng):
    texts = [
        "".join(rng.choices("a é🎁;,\"\\#'\t", k=rng.randint(1, 5))) for _ in range(500)
    ]
    lines = [
        make_order_line(text, product=text, uf=text, price="-0.01", quantity=2**62)
        for text in texts
    ]
    lines += [(None,) * 7]
    payments = [
        payment(text, text, amount="9999999999999999.99")
        for text in [*texts, "", "a\nb"]
    ]
    payments += [payment(assessed=False), payment(fraud=None, score=None), (None,) * 6]
    items_path, payments_path = export_feeds(
        create_items_df(spark, *lines),
        create_payments_df(spark, *payments),
        str(tmp_path_factory.mktemp("feeds")),
    )
    assert_same_rows(collect_rows(read_items_csv(spark, items_path)), lines)
    assert_same_rows(
        collect_rows(read_payments_json(spark, payments_path)),
        collect_rows(create_payments_df(spark, *payments)),
    )


def test_csv_export_keeps_each_record_on_one_line(spark, tmp_path):
    write_items_csv(
        create_items_df(spark, make_order_line(product="two\nlines", uf="")),
        str(tmp_path / "out"),
    )
    assert list(tmp_path.glob("out/*.csv.gz"))
    reloaded = read_items_csv(spark, str(tmp_path / "out"))
    assert collect_rows(reloaded) == [make_order_line(product="two lines", uf=None)]
