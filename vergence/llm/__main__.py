"""Run a corpus query and store its result: ``python -m vergence.llm QUERY CORPUS OUTPUT``."""

import argparse
from collections.abc import Sequence

from vergence.llm import queries
from vergence.session import build_session

COMMANDS = (
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.duplicate_groups,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.nearest_embeddings,
    queries.chat_audit,
    queries.source_mixture,
    queries.token_shard_audit,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``."""
    parser = argparse.ArgumentParser(prog="vergence.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
