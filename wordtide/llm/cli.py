"""Command-line interface: ``python -m wordtide.llm <query> --data <folder of tables> --output <new folder>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from wordtide.llm import queries
from wordtide.registry import Query, get_module_queries
from wordtide.session import build_session


def main(job: Query | None = None, argv: Sequence[str] | None = None) -> None:
    """Run ``job`` (by default, the query named on the command line) and write its result as Parquet."""
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(description="Prepare a corpus for language-model training.")
    if job is None:
        parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default the one chosen by spark-submit"
    )
    args = parser.parse_args(argv)
    (job or queries_by_name[args.query])(
        build_session(args.master), args.data
    ).write.parquet(args.output)
