"""Run one corpus operator on a directory of tables and write its result to Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import get_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.rule_based_quality,
        queries.classified_quality,
        queries.file_licenses,
        queries.deduplicated_lines,
        queries.near_copy_components,
        queries.benchmark_contamination,
        queries.document_tokens,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="footfall.llm",
        description=queries.__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", help="one of the queries below", choices=QUERIES, metavar="name"
    )
    parser.add_argument("tables", help="folder of tables named <table>.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
