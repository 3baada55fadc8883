"""Run a single operator on an entire corpus directory."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmart.llm import queries
from feedmart.session import start_session

JOBS = {
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_notices,
    "exact-dedup": queries.exact_duplicates,
    "quality": queries.quality_scores,
    "chat": queries.chat_transcripts,
    "near-dedup": queries.near_duplicates,
    "packing": queries.packed_sequences,
    "sequences": queries.training_sequences,
    "language": queries.language_predictions,
    "mixing": queries.source_mixture,
    "search": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = ArgumentParser(prog="python -m feedmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--corpus", required=True, help="folder of <table>.parquet files"
        )
        command.add_argument(
            "--out", required=True, help="new folder to write the result to"
        )
    options = parser.parse_args(argv)
    JOBS[options.job](spark or start_session(), options.corpus).write.parquet(
        options.out
    )


if __name__ == "__main__":
    main()
