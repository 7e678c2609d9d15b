"""Tests for late data and stream recovery. Malformed records and failures are simulated."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from orderlens.sources.batch_tables import BatchTable
from orderlens.sources.feeds import OnMalformed, read_items_csv, read_payments_json
from orderlens.sources.tables import Tables
from orderlens.specs import load_specification
from orderlens.streaming.declines import DeclineBurstStream, DeclineWindowStream
from orderlens.streaming.ingest import ItemIngestStream, PaymentIngestStream
from orderlens.streaming.report import ReportStream
from orderlens.streaming.sessions import SessionStream
from orderlens.streaming.timeouts import PaymentTimeoutStream
from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
    run_stream,
    write_gzip,
)

JOBS = {
    "stream_report": (ReportStream, ["items", "payments"]),
    "stream_ingest_items": (ItemIngestStream, ["item_deliveries"]),
    "stream_ingest_payments": (PaymentIngestStream, ["payment_deliveries"]),
    "stream_decline_windows": (DeclineWindowStream, ["payments"]),
    "stream_decline_bursts": (DeclineBurstStream, ["payments"]),
    "stream_payment_timeouts": (PaymentTimeoutStream, ["items", "payments"]),
    "stream_customer_sessions": (SessionStream, ["items"]),
}


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda job_class, *dfs: run_stream(spark, tmp_path, job_class, *dfs)[0]


def make_timestamp(time_of_day, day=4):
    return f"2025-03-{day:02}T{time_of_day}"


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_after_post_write_failures(
    spark, awkward_tables, deliver, monkeypatch, name
):
    job_class, input_names = JOBS[name]
    input_dfs = [
        getattr(Tables(spark, awkward_tables), table_name) for table_name in input_names
    ]
    original_write = BatchTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise ConnectionError("stopped")

    def get_batch_inputs(batch_index):
        for df in input_dfs:
            hash_columns = ["arquivo"] if "arquivo" in df.columns else df.columns
            yield df.filter(pmod(F.hash(*hash_columns), lit(3)) == batch_index)

    deliver(job_class, *get_batch_inputs(0))
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_write", write_then_fail)
        # The first run fails after a batch's first write; the restart fails after the next write.
        for batch_index in (1, 2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                deliver(job_class, *get_batch_inputs(batch_index))
    job = deliver(job_class, *(df.limit(0) for df in input_dfs))
    assert_matches_sql(job.result(), awkward_tables, load_specification(name))


def test_late_order_line_updates_published_total(spark, deliver):
    job = deliver(
        ReportStream,
        create_items_df(spark, make_order_line()),
        create_payments_df(spark, payment()),
    )
    assert collect_rows(job.result(), "valor_total_pedido") == [(10,)]
    job = deliver(
        ReportStream,
        create_items_df(spark, make_order_line(price="5")),
        create_payments_df(spark, payment()),
    )
    assert collect_rows(job.result(), "valor_total_pedido") == [(15,), (15,)]


def test_late_rows_retract_and_trigger_timeout_alerts(spark, deliver):
    def run_batch(lines, payments):
        return deliver(
            PaymentTimeoutStream,
            create_items_df(spark, *lines),
            create_payments_df(spark, *payments),
        )

    job = run_batch(
        [make_order_line(time=make_timestamp("12:00:00"))],
        [payment(time=make_timestamp("12:00:00", day=7))],
    )
    assert job.alerts(now=datetime(2025, 3, 7, 12)).isEmpty()
    assert collect_rows(job.alerts(now=datetime(2025, 3, 8))) == [
        ("a", datetime(2025, 3, 4, 12), 1)
    ]
    assert collect_rows(
        run_batch([], [payment(), payment()]).result(), "decline_count"
    ) == [(3,)]
    assert (
        run_batch([], [payment(status=True, time=make_timestamp("12:00:00", day=7))])
        .result()
        .isEmpty()
    )
    job = run_batch([make_order_line(time=make_timestamp("11:59:59"))], [])
    assert collect_rows(job.result()) == [("a", datetime(2025, 3, 4, 11, 59, 59), 2)]


def test_late_order_line_merges_two_sessions(spark, deliver):
    def run_batch(*event_times):
        lines = create_items_df(
            spark,
            *(
                make_order_line(time=make_timestamp(event_time))
                for event_time in event_times
            ),
        )
        return sorted(collect_rows(deliver(SessionStream, lines).result()))

    assert len(run_batch("10:00:00", "11:00:00", "11:30:01")) == 3
    merged_session, separate_session = run_batch("10:30:00")
    assert merged_session == (
        1,
        datetime(2025, 3, 4, 10),
        datetime(2025, 3, 4, 11),
        3,
        30,
    )
    assert separate_session[3:] == (1, 10)


def test_late_decline_completes_burst(spark, deliver):
    def run_batch(*event_times):
        declines = create_payments_df(
            spark,
            *(payment(time=make_timestamp(event_time)) for event_time in event_times),
        )
        return collect_rows(deliver(DeclineBurstStream, declines).result())

    assert run_batch("10:09:00", "10:15:00", "10:15:00", "10:04:59") == []
    assert (
        "a",
        datetime(2025, 3, 4, 10, 15),
        datetime(2025, 3, 4, 10, 5),
        3,
    ) in run_batch("10:05:00")


def test_running_query_ingests_new_order_files(spark, tmp_path):
    def add_and_process_file(filename, *records):
        write_gzip(tmp_path / filename, CSV_HEADER, *records)
        (tmp_path / filename).rename(tmp_path / "inbox" / filename)
        query.processAllAvailable()

    (tmp_path / "inbox").mkdir()
    job = ItemIngestStream(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    stream_df = read_items_csv(
        spark, input_dir, on_malformed=OnMalformed.MARK, streaming=True
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        add_and_process_file("1.csv.gz", "a;x;2.50;2;t;SP;1", "too;short")
        add_and_process_file("2.csv.gz", "a;x;;2;t;SP;1")
    finally:
        query.stop()
    assert sorted(collect_rows(job.result())) == [
        ("1.csv.gz", 1, 1, 5),
        ("2.csv.gz", 1, 0, None),
    ]
    assert collect_rows(job.quarantine.read()) == [("1.csv.gz", "too;short")]


def test_payments_are_deduplicated_across_files(spark, tmp_path):
    job = PaymentIngestStream(spark, str(tmp_path / "job"))
    equivalent_records = [
        '{"id_pedido": "a", "status": true}',
        r'{"status":true,"id_pedido":"\u0061","x":1}',
    ]
    for file_index, record in enumerate(equivalent_records):
        input_dir = write_gzip(
            tmp_path / "inbox" / f"{file_index}.json.gz", record, "oops", "oops"
        )
        stream_df = read_payments_json(
            spark, input_dir, OnMalformed.MARK, streaming=True
        )
        job.start(stream_df).awaitTermination()
    assert collect_rows(job.result()) == [("a", None, None, True, None, None, None)]
    assert job.quarantine.read().count() == 4


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, deliver, tmp_path
):
    deliver(DeclineWindowStream, create_payments_df(spark, payment()))
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
