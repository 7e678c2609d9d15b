"""Run a corpus query on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from orderlens.llm import queries
from orderlens.session import build_session

QUERIES = (
    queries.maximal_chats,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.simhash_components,
    queries.toxicity_scores,
    queries.token_sequences,
    queries.mix_usage,
    queries.personal_data_spans,
    queries.license_labels,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named query's result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m orderlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(query.__name__, help=query.__doc__)
        command.add_argument(
            "tables", help="the folder with documents.parquet and the others"
        )
        command.add_argument("output", help="a folder that does not exist yet")
        command.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = build_session(arguments.query.__name__)
    arguments.query(spark, arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
