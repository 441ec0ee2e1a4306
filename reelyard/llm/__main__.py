"""Run one corpus job: ``python -m reelyard.llm <job> <data folder> <output folder>``."""

import argparse

from reelyard.llm import queries
from reelyard.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.main_texts,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.near_duplicate_components,
        queries.deduplicated_passages,
        queries.mixing_schedule,
        queries.packed_pieces,
        queries.nearest_vectors,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="reelyard.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument("data", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args()
    JOBS[args.job](build_session(f"reelyard {args.job}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
