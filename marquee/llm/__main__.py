"""Run a corpus job from the command line and save its result as Parquet."""

import argparse

from marquee.llm.jobs import JOBS
from marquee.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser("marquee.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args()
    with build_session(f"marquee {options.job.__name__}", options.master) as spark:
        options.job(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
