"""Helpers for building small test inputs and comparing results."""

import gzip
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.schemas import ITEM_SCHEMA, PAYMENT_SCHEMA
from orderlens.specs import with_shared_views

_TIMESTAMP_TYPE = pa.timestamp("us")
_ITEM_ARROW_SCHEMA = to_arrow_schema(ITEM_SCHEMA)
_DELIVERY_ARROW_SCHEMA = pa.schema(
    {
        "arquivo": pa.string(),
        "numero": pa.int64(),
        "recebido_em": _TIMESTAMP_TYPE,
        "linha": pa.string(),
    }
)
TABLE_SCHEMAS = {
    "pedidos": _ITEM_ARROW_SCHEMA,
    "pedidos_legado": _ITEM_ARROW_SCHEMA.set(
        4, pa.field("data_pedido", _TIMESTAMP_TYPE)
    ),
    "pagamentos": to_arrow_schema(PAYMENT_SCHEMA),
    "pedidos_csv": _DELIVERY_ARROW_SCHEMA,
    "pagamentos_json": _DELIVERY_ARROW_SCHEMA,
    "ufs": pa.schema({"uf": pa.string(), "regiao": pa.string()}),
    "solicitacoes": pa.schema(
        {
            "id_solicitacao": pa.int64(),
            "inicio": _TIMESTAMP_TYPE,
            "fim": _TIMESTAMP_TYPE,
            "status": pa.bool_(),
            "fraude": pa.bool_(),
        }
    ),
}

CSV_HEADER = ";".join(ITEM_SCHEMA.names)

# Make Spark plan small inputs like large ones: many partitions and shuffle joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _to_decimal(text):
    return None if text is None else Decimal(text)


def make_order_line(
    order="a",
    price="10.00",
    quantity=1,
    time="2025-03-04",
    uf="SP",
    product="x",
    customer=1,
):
    """Build an order line row, dated within the reporting year by default."""
    return (order, product, _to_decimal(price), quantity, time, uf, customer)


def payment(
    order="a",
    method="pix",
    status=False,
    fraud=False,
    time="2025-03-04",
    amount="10.00",
    score="0.1",
    assessed=True,
):
    """Build a payment row, declined and non-fraudulent by default."""
    assessment = (fraud, _to_decimal(score)) if assessed else None
    return (order, method, _to_decimal(amount), status, time, assessment)


def make_delivery_rows(file_name, *lines, received=datetime(2025, 3, 5)):
    """Build one row for each line of a delivered file."""
    return [
        (file_name, line_number, received, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def _make_arrow_table(table_name, rows):
    schema = TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_make_arrow_table(table_name, rows))


def create_items_df(spark, *rows):
    return create_table_df(spark, "pedidos", rows)


def create_payments_df(spark, *rows):
    return create_table_df(spark, "pagamentos", rows)


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_gzip(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    return str(path.parent)


def get_parquet_mtimes(data_dir):
    """Map every Parquet file under ``data_dir`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(data_dir).rglob("*.parquet"))
    }


def _strip_timezone(value):
    if isinstance(value, dict):
        return tuple(map(_strip_timezone, value.values()))
    if isinstance(value, (list, tuple)):
        return type(value)(map(_strip_timezone, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, with UTC timestamps regardless of local time zone."""
    table = _as_arrow(result)
    return _strip_timezone(table.select(columns or table.column_names).to_pylist())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got}, expected {want}"


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir, statement):
    """Run a SQL statement in DuckDB with the shared views available and return its rows."""
    return _strip_timezone(
        connect_duckdb(data_dir).sql(with_shared_views(statement)).fetchall()
    )


def assert_matches_sql(result, data_dir, statement):
    """Assert that column names, types and rows match those of a self-contained SQL statement."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(statement)
    actual = _as_arrow(result)
    actual_types = [str(dtype) for dtype in connection.from_arrow(actual).types]
    assert actual.column_names == expected.columns, (
        actual.column_names,
        expected.columns,
    )
    for got, want in zip(actual_types, expected.types):
        assert got.removesuffix(" WITH TIME ZONE") == str(
            want
        ), f"{got}, expected {want}"
    assert_same_rows(collect_rows(actual), _strip_timezone(expected.fetchall()))


def run_stream(spark, base_dir, job_class, *input_dfs):
    """Append to the source directories and run a new job instance from its checkpoint until caught up."""
    streams = []
    for index, df in enumerate(input_dfs):
        source_dir = str(base_dir / f"inbox-{index}")
        df.write.parquet(source_dir, mode="append")
        streams.append(spark.readStream.schema(df.schema).parquet(source_dir))
    job = job_class(spark, str(base_dir / "job"))
    query = job.start(*streams)
    query.awaitTermination()
    return job, query
