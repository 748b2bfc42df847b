"""Run a ready-made corpus job."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from statframe.llm import jobs
from statframe.session import build_session
from statframe.sources.workspace import tidied_up

JOBS = (
    jobs.page_archive,
    jobs.page_texts,
    jobs.document_toxicity,
    jobs.document_copies,
    jobs.document_near_copies,
    jobs.document_fingerprints,
    jobs.document_tokens,
    jobs.document_lengths,
    jobs.document_pieces,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = ArgumentParser(prog="statframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.local)
    with tidied_up(spark):
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
