"""Command-line interface: ``python -m knotwork.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from knotwork.llm import queries
from knotwork.session import build_session

JOBS = (
    queries.exact_top_k,
    queries.nearest_neighbors,
    queries.warc_round_trip,
    queries.ngram_jaccard_join,
    queries.bpe_round_trip,
    queries.language_id,
    queries.sequence_packing,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.license_scan,
    queries.spelling_variants,
    queries.ranked_bpe_round_trip,
    queries.tokenizer_alignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="knotwork.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the tables")
        command.add_argument(
            "output_path", help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
