"""End-to-end tests for the report job and its CLI. Malformed records are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from orderlens.catalog import QUERIES
from orderlens.cli import main
from orderlens.functions.times import Period
from orderlens.plans.report import job
from orderlens.plans.report.job import publish_report, run_report_job
from orderlens.plans.report.requests import build_requested_reports
from orderlens.plans.report.settings import ReportSettings, SettingsError
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sources import parquet
from orderlens.sources.feeds import OnMalformed, export_feeds
from orderlens.sources.tables import Tables
from tests.support import CSV_HEADER, get_parquet_mtimes, collect_rows, write_gzip

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config" / "report.example.yaml"
CURRENT_YEAR_ROWS = [("new", "BA", "PIX", 47, datetime(2025, 7, 8, 9, 10, 11))]
PREVIOUS_YEAR_ROWS = [("old", "RS", "PIX", 9, datetime(2024, 7, 8))]


@pytest.fixture
def settings(tmp_path):
    items_path = write_gzip(
        tmp_path / "items" / "a.csv.gz",
        CSV_HEADER,
        "new;Caneca;20.00;2;2025-07-08T09:10:11;ba;5",
        "new;Colher;3.50;2;2025-07-08 09:10:11;BA;5",
        "old;Prato;9.00;1;2024-07-08;RS;6",
    )
    declined_fields = '"forma_pagamento": "pix", "status": false, "avaliacao_fraude": {"fraude": false}'
    records = [
        f'{{"id_pedido": "{order_id}", {declined_fields}}}'
        for order_id in ("new", "old")
    ]
    payments_path = write_gzip(tmp_path / "payments" / "a.json.gz", *records)
    return ReportSettings(items_path, payments_path, str(tmp_path / "report"))


@pytest.fixture
def document(settings):
    config = yaml.safe_load(EXAMPLE_CONFIG_PATH.read_text())
    config["paths"].update(
        pedidos=settings.items_path,
        pagamentos=settings.payments_path,
        output=settings.output_path,
    )
    return config


@pytest.fixture
def settings_file(document, tmp_path):
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(document))
    return str(tmp_path / "settings.yaml")


def read_published_rows(directory):
    """Return the rows of a directory's Parquet files, in file order."""
    return [
        row
        for path in get_parquet_mtimes(directory)
        for row in collect_rows(pq.ParquetFile(path).read())
    ]


def sort_key(row):
    _, uf, method, _, time = row
    return [*((code is not None, (code or "").encode()) for code in (uf, method)), time]


def test_writes_snappy_report_from_gzip_inputs(spark, settings):
    assert (
        collect_rows(run_report_job(spark, settings))
        == read_published_rows(settings.output_path)
        == CURRENT_YEAR_ROWS
    )
    for path in get_parquet_mtimes(settings.output_path):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_output_files_and_preview_preserve_sort_order(
    spark, as_if_large, shop_tables, tmp_path
):
    tables, previews = Tables(spark, shop_tables), []
    input_paths = export_feeds(tables.items, tables.payments, str(tmp_path))
    run_report_job(
        spark, ReportSettings(*input_paths, str(tmp_path / "report")), previews.append
    )
    rows = read_published_rows(tmp_path / "report")
    assert len(get_parquet_mtimes(tmp_path / "report")) > 1
    assert rows == sorted(rows, key=sort_key)
    assert collect_rows(previews[0], *REPORT_COLUMNS) == rows[:100]


def test_writes_sorted_partition_per_request(
    spark, as_if_large, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    reports_df = build_requested_reports(tables.items, tables.payments, tables.requests)
    publish_report(reports_df, str(tmp_path), "id_solicitacao")
    partitions = {
        path.name: read_published_rows(path)
        for path in tmp_path.glob("id_solicitacao=*")
    }
    assert sorted(partitions) == [
        f"id_solicitacao={request_id}" for request_id in (1, 2, 3, 4)
    ]
    assert all(rows == sorted(rows, key=sort_key) for rows in partitions.values())


def test_rerun_overwrites_output_directory(spark, settings):
    run_report_job(spark, replace(settings, period=Period.year(2024)))
    run_report_job(spark, settings)
    assert read_published_rows(settings.output_path) == CURRENT_YEAR_ROWS


def test_empty_report_preserves_schema(spark, settings):
    run_report_job(spark, replace(settings, period=Period.year(1999)))
    output_df = spark.read.parquet(settings.output_path)
    assert output_df.isEmpty() and tuple(output_df.columns) == REPORT_COLUMNS


def test_failed_run_preserves_previous_report_and_needs_no_cleanup(
    spark, settings, tmp_path
):
    run_report_job(spark, replace(settings, period=Period.year(2024)))
    mtimes_before = get_parquet_mtimes(settings.output_path)
    malformed_path = write_gzip(
        tmp_path / "bad" / "b.csv.gz", CSV_HEADER, "x;y;1;1;2025-01-01;SP;nobody"
    )
    with pytest.raises(Exception, match="b.csv.gz"):
        run_report_job(spark, replace(settings, items_path=malformed_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_report_job(
            spark, replace(settings, payments_path=str(tmp_path / "missing"))
        )
    assert get_parquet_mtimes(settings.output_path) == mtimes_before
    assert read_published_rows(settings.output_path) == PREVIOUS_YEAR_ROWS
    assert collect_rows(run_report_job(spark, settings)) == CURRENT_YEAR_ROWS


@pytest.mark.parametrize("step", ["write", "swap"])
def test_failed_final_write_preserves_previous_report(
    spark, settings, monkeypatch, step
):
    run_report_job(spark, replace(settings, period=Period.year(2024)))
    original_move = parquet.move

    def inject_write_failure(df, sort_columns):
        return df.withColumn("uf", raise_error("disk full").cast("string"))

    def fail_on_staging_move(session, source, target):
        if "draft" in source:
            raise OSError("disk full")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        if step == "write":
            patch.setattr(job, "sort_evenly", inject_write_failure)
        patch.setattr(parquet, "move", fail_on_staging_move)
        run_report_job(spark, settings)
    assert read_published_rows(settings.output_path) == PREVIOUS_YEAR_ROWS
    assert (
        collect_rows(run_report_job(spark, settings))
        == read_published_rows(settings.output_path)
        == CURRENT_YEAR_ROWS
    )


@pytest.mark.parametrize("spoiled", ["items_path", "payments_path"])
def test_malformed_feed_raises_even_if_other_feed_is_empty(
    spark, settings, tmp_path, spoiled
):
    valid_record = {
        "items_path": "a;x;1;1;2025-03-04;SP;1",
        "payments_path": '{"id_pedido": "a"}',
    }[spoiled]
    (tmp_path / "empty").mkdir()
    paths = dict.fromkeys(["items_path", "payments_path"], str(tmp_path / "empty"))
    paths[spoiled] = write_gzip(
        tmp_path / "bad" / "late.gz", *[valid_record] * 300_000, "cut off"
    )
    with pytest.raises(Exception, match="late.gz"):
        run_report_job(spark, replace(settings, **paths))


def test_rejects_output_path_containing_input(spark, settings, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        run_report_job(spark, replace(settings, output_path=f"file:{tmp_path}/"))


def test_optional_settings_have_defaults(document, settings):
    document["report"] = {"year": 2024, "check_unused_fields": False}
    custom_settings = ReportSettings.from_mapping(document)
    assert (custom_settings.period, custom_settings.on_malformed) == (
        Period.year(2024),
        OnMalformed.FAIL_IF_USED,
    )
    del document["report"], document["spark"]
    assert ReportSettings.from_mapping(document) == settings


@pytest.mark.parametrize(
    "name", ["pedidos", "pagamentos", "output", "compression", "header", "sep"]
)
def test_error_names_missing_or_wrongly_typed_setting(document, name):
    in_paths = name in document["paths"]
    section = document["paths"] if in_paths else document["file_options"]["pedidos_csv"]
    section[name] = 5
    with pytest.raises(SettingsError, match=f"{name} must be"):
        ReportSettings.from_mapping(document)
    del section[name]
    with pytest.raises(SettingsError, match=f"{name} is missing"):
        ReportSettings.from_mapping(document)


def test_cli_publishes_and_prints_report(spark, settings, settings_file, capsys):
    main(["report", settings_file])
    assert "2025-07-08 09:10:11" in capsys.readouterr().out
    assert read_published_rows(settings.output_path) == CURRENT_YEAR_ROWS


def test_cli_quarantines_malformed_records(spark, settings, settings_file, tmp_path):
    write_gzip(tmp_path / "items" / "b.csv.gz", CSV_HEADER, "too;short")
    with pytest.raises(ValueError, match="would replace"):
        main(["report", settings_file, "--quarantine", str(tmp_path)])
    main(["report", settings_file, "--quarantine", str(tmp_path / "bad")])
    assert read_published_rows(settings.output_path) == CURRENT_YEAR_ROWS
    assert read_published_rows(tmp_path / "bad") == [("b.csv.gz", "too;short")]


def test_cli_incremental_run_reads_only_new_files(
    spark, settings, settings_file, tmp_path
):
    argv = ["report", settings_file, "--state", str(tmp_path / "state")]
    main(argv)
    write_gzip(
        tmp_path / "items" / "a.csv.gz", CSV_HEADER, "would fail if it were read again"
    )
    write_gzip(tmp_path / "items" / "b.csv.gz", CSV_HEADER, "too;short")
    with pytest.raises(Exception, match="b.csv.gz"):
        main(argv)
    assert read_published_rows(settings.output_path) == CURRENT_YEAR_ROWS
    write_gzip(
        tmp_path / "items" / "b.csv.gz",
        CSV_HEADER,
        "new;Copo;3;1;2025-07-08T09:10:11;BA;5",
    )
    main(argv)
    assert [row[3] for row in read_published_rows(settings.output_path)] == [50]


def test_cli_check_fails_on_invalid_feeds_and_reports_violated_rule(
    spark, settings_file, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        main(["check", settings_file])
    stderr = capsys.readouterr().err
    assert (
        exc_info.value.code == 1
        and "2 of 2 rows of pagamentos break has_valid_time" in stderr
    )
    assert "pedidos" not in stderr


def test_cli_exits_on_missing_settings_file(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", str(tmp_path / "missing.yaml")])
    assert "cannot read" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, shop_tables, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["run", "report_top_n", shop_tables, "--output", str(tmp_path / "top")])
    assert len(read_published_rows(tmp_path / "top")) == 100
