from datetime import date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, try_to_timestamp

from orderlens.functions.money import line_amount
from orderlens.functions.text import digit_shape, normalize_code
from orderlens.functions.times import (
    TIME_FORMATS,
    Period,
    parse_loose_timestamp,
    parse_timestamp,
    time_bucket,
)
from tests.support import create_items_df, make_order_line, collect_rows


def apply_to_strings(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.select(column_fn(col("text"))))]


def test_parses_supported_timestamp_formats(spark):
    texts = ["2025-03-04T05:06:07", "2025-03-04 05:06:07", "2024-02-29"]
    timestamp = datetime(2025, 3, 4, 5, 6, 7)
    assert apply_to_strings(spark, parse_timestamp, texts) == [
        timestamp,
        timestamp,
        datetime(2024, 2, 29),
    ]


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    suffixes = [".123", "Z", "-03:00", " ", "\n"]
    texts = [f"2025-03-04T05:06:07{suffix}" for suffix in suffixes]
    texts += [
        "2025-03-04T05:06",
        "2025-03-04t05:06:07",
        "2025-03-04T24:00:00",
        "2025-03-04T",
    ]
    texts += [
        "2025-03-04T23:59:60",
        "2025-3-4",
        " 2025-03-04",
        "2025-02-29",
        "04/03/2025",
    ]
    texts += ["٢٠٢٥-03-04", "0000-00-00", "now", "", None]
    assert set(apply_to_strings(spark, parse_timestamp, texts)) == {None}


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parse_timestamp_matches_trying_each_format(spark, rng):
    def generate_timestamp_candidate():
        parts = [rng.randrange(limit) for limit in (14, 33, 26, 62, 62)]
        text = "{:04}-{:02}-{:02}_{:02}:{:02}:{:02}".format(
            rng.randrange(1, 10_000), *parts
        )
        return text.replace("_", rng.choice("TT  _"))[: rng.choice([10, 16, 19, 19])]

    def reference_parse(text):
        return coalesce(
            *(try_to_timestamp(text, lit(pattern)) for pattern in TIME_FORMATS)
        )

    texts = [generate_timestamp_candidate() for _ in range(1000)]
    assert apply_to_strings(spark, parse_timestamp, texts) == apply_to_strings(
        spark, reference_parse, texts
    )


def test_extra_formats_are_tried_last(spark):
    texts = ["04/03/2025", "2025-03-04", "soon"]
    parsed = apply_to_strings(
        spark, lambda text: parse_timestamp(text, ["dd/MM/yyyy"]), texts
    )
    assert parsed == [datetime(2025, 3, 4), datetime(2025, 3, 4), None]


def test_loose_parsing_accepts_only_unambiguous_timestamps(spark):
    cases = {
        " 2025-3-4 ": datetime(2025, 3, 4),
        "4/03/2025": datetime(2025, 3, 4),
        "2025-03-04T05:06": datetime(2025, 3, 4, 5, 6),
        "2025-03-04 05:06:07.25Z": datetime(2025, 3, 4, 5, 6, 7, 250_000),
        "2025-12-31T22:00:00-03:00": datetime(2026, 1, 1, 1),
    }
    cases |= dict.fromkeys(
        ["2025", "2025-02-30", "12/31/2025", "1/2/20255", "05:06", "now", None]
    )
    assert apply_to_strings(spark, parse_loose_timestamp, cases) == list(cases.values())


def test_period_includes_start_and_excludes_end(spark):
    period = Period(date(2025, 1, 1), datetime(2025, 1, 2, 12))
    texts = [
        "2024-12-31T23:59:59",
        "2025-01-01",
        "2025-01-02T11:59:59",
        "2025-01-02T12:00:00",
    ]
    in_period = apply_to_strings(
        spark, lambda text: period.contains(parse_timestamp(text)), texts
    )
    assert in_period == [False, True, True, False]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    texts = [
        "1969-12-31T23:58:59",
        "1969-12-31T23:59:59",
        "1970-01-01",
        "1970-01-01T00:01:00",
    ]
    assert apply_to_strings(
        spark, lambda text: time_bucket(parse_timestamp(text), 60), texts
    ) == [-2, -1, 0, 1]


def test_normalize_code_trims_only_ascii_spaces(spark):
    cases = {
        " sp ": "SP",
        "cartão": "CARTÃO",
        "\tsp": "\tSP",
        "sp\u00a0": "SP\u00a0",
        "  ": "",
    }
    cases |= {"straße": "STRASSE", "carta\u0303o": "CARTA\u0303O", None: None}
    assert apply_to_strings(spark, normalize_code, cases) == list(cases.values())


def test_digit_shape_replaces_only_ascii_digits(spark):
    shapes = apply_to_strings(spark, digit_shape, ["2025-03-04T18", "٢a7", None])
    assert shapes == ["9999-99-99T99", "٢a9", None]


def test_max_line_amount_is_exact(spark):
    items = create_items_df(
        spark,
        make_order_line(price="9999999999999999.99", quantity=2**63 - 1),
        make_order_line(price=None),
    )
    expected = Decimal(f"{(10**18 - 1) * (2**63 - 1)}e-2")
    assert collect_rows(items.select(line_amount())) == [(expected,), (None,)]
