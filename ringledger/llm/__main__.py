"""Run a ready-made corpus query on a folder of Parquet tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from ringledger.llm import plans
from ringledger.session import build_session

_QUERIES = (
    plans.temperature_mix,
    plans.wavelet_shards,
    plans.language_model_scores,
    plans.url_verdicts,
    plans.token_counts,
    plans.quality_verdicts,
    plans.near_duplicate_groups,
    plans.licence_labels,
    plans.benchmark_overlap,
    plans.repeated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="ringledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("folder", help="the folder of the corpus tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
