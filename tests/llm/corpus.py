"""Small test corpora. All text, PII and toxic content in these tests is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, collect_rows

_TEXT, _NUMBER = pa.string(), pa.int64()
SCHEMAS = {
    "documents": dict(
        doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER
    ),
    "labels": dict(doc_id=_NUMBER, toxic=pa.int32()),
    "conversations": dict(conv_id=_NUMBER, turn=_NUMBER, role=_TEXT, text=_TEXT),
}
SYLLABLES = {
    "en": "th ing er an wh ly st ed sh ou ea nd".split(),
    "de": "sch ung ein keit ver zu ä ö pf tz ich be".split(),
    "es": "ción que ado ñ rr ll os ía ja ue co mi".split(),
}


def generate_text(seed, n_words=200, lang="en"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        w + rng.choices([" ", ". ", ".\n"], [40, 4, 1])[0] for w in words
    ).strip()


def make_doc(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


LONG_TEXT = generate_text("long", 70_000)

# Edge-case texts with unique IDs.
UNUSUAL_DOCS = [
    make_doc(-7, None),
    make_doc(9001, "", None),
    make_doc(9002, " \t\r\n\x0b\x0c", source=None),
    make_doc(9003, "One"),
    make_doc(9004, "12 34 !? \x00"),
    make_doc(9005, "ÉCOLE İstanbul K 東京 🙂 é", None, None),
    make_doc(2**63 - 1, generate_text("last", 30)),
]

# Primary key violations: duplicate rows, a reused ID and null IDs.
INVALID_KEY_DOCS = [
    *[make_doc(9010, generate_text("twice"))] * 2,
    make_doc(9010, generate_text("same id")),
    make_doc(None, generate_text("no id")),
    (None,) * 5,
]

EDGE_CASE_DOCS = [*UNUSUAL_DOCS, make_doc(9006, LONG_TEXT), *INVALID_KEY_DOCS]


def _to_arrow_table(name, rows):
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark, rows, name="documents"):
    return spark.createDataFrame(_to_arrow_table(name, rows))


def make_docs_df(spark, texts):
    return table(spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)])


def with_conflicting_columns(df, *names):
    """Add columns with edge-case names, plus ``names`` that collide with an operator's columns."""
    extra_columns = [*names, "key", "row", "_salt", "x", "odd.name"]
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def write_corpus(data_dir, **rows_by_table):
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def index_by_doc_id(result, *columns):
    """Map each ``doc_id`` to a tuple of the given columns, or to a scalar for a single column."""
    rows = collect_rows(result, "doc_id", *columns)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def read_table_by_id(data_dir, name, *columns):
    return index_by_doc_id(pq.read_table(f"{data_dir}/{name}.parquet"), *columns)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the leading columns of ``df`` match the DuckDB query's names, types and rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    actual = df.select(df.columns[: len(expected.columns)]).toArrow()
    assert actual.column_names == expected.columns
    assert connection.from_arrow(actual).types == expected.types
    assert_same_rows(collect_rows(actual), expected.fetchall())
