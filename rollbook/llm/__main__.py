"""Run one corpus job and write its result: `python -m rollbook.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rollbook.llm import queries
from rollbook.session import build_session

_JOBS = (
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.pseudonymised_texts,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "rollbook.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("corpus", help="the folder with the input tables")
        job_parser.add_argument(
            "output", help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
