"""Run a ready-made job, or profile, fit, score, publish and stream your own tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from statframe.models.holdout import fit_with_holdout
from statframe.models.inference import coef_table, fit_stats
from statframe.models.linear import fit_ols
from statframe.models.score_code import export_score, score_table
from statframe.operators.profile import contents, describe
from statframe.plans.car_study import refresh_monthly, run_car_study
from statframe.plans.fractions import MAX_D, run_fraction_study
from statframe.plans.publishing import CurrentCars
from statframe.plans.registry import jobs
from statframe.plans.report import log, report
from statframe.plans.streams import STREAMS
from statframe.plans.uploads import ingest_uploads
from statframe.session import build_session
from statframe.sources import catalog
from statframe.sources.jdbc import Database, read_jdbc, write_jdbc
from statframe.sources.tables import SCHEMAS
from statframe.sources.transfer import profile_database_columns, transfer_database
from statframe.sources.workspace import tidied_up
from statframe.streaming.landing import LandingZone

Command = Callable[[SparkSession, Namespace], DataFrame]

_FORMAT_HELP = (
    "table format: parquet, orc, or any other that the session has, such as delta"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in jobs().items():
            print(f"{name:27} {inspect.getdoc(job)}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("statframe").setLevel(logging.INFO)
    spark = build_session(args.local)
    with tidied_up(spark):
        result_df = args.command(spark, args)
        if args.output is None:
            result_df.show(truncate=60)
        else:
            result_df.write.parquet(args.output)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job by name."""
    return jobs()[args.job](spark, args.data_dir)


def _run_describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise the numeric columns of a Parquet table."""
    return describe(
        spark.read.parquet(args.source), args.columns, args.by, args.rank_error
    )


def _run_fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a linear model to a Parquet table and list its coefficients."""
    df = spark.read.parquet(args.source)
    if args.holdout:
        holdout = fit_with_holdout(df, args.target, args.predictors, args.holdout)
        log.info("Holdout RMSE %s, R squared %s", holdout.rmse, holdout.r2)
        model = holdout.model
    else:
        model = fit_ols(df, args.target, args.predictors)
    report("Fit statistics", fit_stats(spark, model.solution))
    if args.code:
        title = f"{args.target}, fitted to {args.source}"
        export_score(spark, model.formula, args.code, title, args.replace)
    return coef_table(spark, model, level=0.95)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add predictions to a Parquet table using a scoring code file."""
    df = spark.read.parquet(args.source)
    return score_table(
        df, args.code, args.name, args.keep, args.into, args.format, args.status
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest uploaded pupil records into a typed table and count rejected lines by reason."""
    _, rejected_df = ingest_uploads(
        spark.read.parquet(args.source), args.table, args.quarantine
    )
    return rejected_df.groupBy("reason").count()


def _run_teardown(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the given tables and their database. External table files are not deleted."""
    return catalog.tear_down_database(spark, args.database, args.tables)


def _run_car_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the holdout study of the fuel model."""
    return run_car_study(
        spark.read.parquet(args.source), args.database, args.folder, args.format
    )


def _run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit the fuel model for each month and score that month's test records."""
    cars_df = spark.read.parquet(args.cars)
    feed_df = spark.read.parquet(args.feed)
    return refresh_monthly(cars_df, feed_df, args.database, args.folder, args.format)


def _run_transfer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume copying tables between databases and list the target tables' columns."""
    copied = transfer_database(
        spark, args.source, args.target, args.folder, args.format
    )
    log.info("Tables copied by this run: %s", copied)
    return profile_database_columns(spark, args.target)


def _run_fraction_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label fractions using the glyphs defined in each source file."""
    return run_fraction_study(
        spark.read.parquet(args.source), args.folder, args.max_d
    ).labels


def _run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a Parquet table (as a managed table by default) and list its columns."""
    df = spark.read.parquet(args.source)
    if args.jdbc:
        database = Database.for_session(spark)
        write_jdbc(df, database, args.table, index_on=args.jdbc)
        return contents(read_jdbc(spark, database, args.table, split_on=args.jdbc))
    if args.external:
        catalog.save_external(df, args.table, args.external, args.format)
        return contents(catalog.scan_table(spark, args.table))
    return contents(catalog.save_managed(df, args.table, args.format))


def _run_merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of test records into the current car table."""
    current_cars = CurrentCars(spark, args.folder)
    if current_cars.table.revisions.latest() is None:
        current_cars.publish(spark.read.parquet(args.cars))
    current_cars.merge(spark.read.parquet(args.batch))
    return current_cars.table.read()


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job and process the files in the landing zone."""
    stream_spec = STREAMS[args.job]
    job = stream_spec.job(spark, args.folder, args.data_dir)
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    stream_df = LandingZone(spark, args.landing, SCHEMAS[stream_spec.table]).stream(
        **options
    )
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return job.result()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="statframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Describe the ready-made jobs.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command) -> Callable:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", help="new folder for the result, which is else shown"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        return subparser.add_argument

    add_arg = add_command("run", _run)
    add_arg(
        "job", choices=jobs(), metavar="job", help="a name that the list command gives"
    )
    add_arg("data_dir", help="folder of the input tables")

    add_arg = add_command("describe", _run_describe)
    add_arg("source", help="Parquet table to summarise")
    add_arg("columns", nargs="*", help="by default all numeric ones")
    add_arg(
        "--by", nargs="+", default=[], metavar="COLUMN", help="summarise each group"
    )
    add_arg("--rank-error", type=float, help="sketch the quartiles, as in 0.001")

    add_arg = add_command("fit", _run_fit)
    add_arg("source", help="Parquet table to fit to")
    add_arg("target", help="column to predict")
    add_arg("predictors", nargs="+", help="columns to predict it from")
    add_arg(
        "--holdout",
        metavar="KEY",
        help="keep back 30%% of the rows by this unique column",
    )
    add_arg("--code", metavar="FILE", help="new file for the scoring code")
    add_arg(
        "--replace", action="store_true", help="set an earlier file of that name aside"
    )

    add_arg = add_command("score", _score)
    add_arg("source", help="Parquet table to score")
    add_arg("code", help="file of scoring code")
    add_arg("name", help="name of the predicted column")
    add_arg(
        "--keep", nargs="+", metavar="COLUMN", help="columns to keep, by default all"
    )
    add_arg(
        "--status",
        metavar="COLUMN",
        help="add a column that says ok, missing or unseen",
    )
    add_arg(
        "--into", metavar="TABLE", help="also store the scores as this managed table"
    )
    add_arg("--format", default="parquet", help=_FORMAT_HELP)

    add_arg = add_command("ingest", _run_ingest)
    add_arg("source", help="Parquet table of uploaded lines")
    add_arg("table", help="managed table for the accepted records")
    add_arg("quarantine", help="managed table for the rejected lines")

    add_arg = add_command("teardown", _run_teardown)
    add_arg("database", help="database to drop, which must hold no other tables")
    add_arg("tables", nargs="*", help="tables to drop first")

    add_arg = add_command("car-study", _run_car_study)
    add_arg("source", help="Parquet table of cars")
    add_arg("database", help="database for the study's tables")
    add_arg("folder", help="folder for the splits and the scoring code")
    add_arg("--format", default="parquet", help=_FORMAT_HELP)

    add_arg = add_command("refresh", _run_refresh)
    add_arg("cars", help="Parquet table of cars")
    add_arg("feed", help="Parquet table of tests")
    add_arg("database", help="database for the estimates and the scores")
    add_arg("folder", help="folder for the scoring code")
    add_arg("--format", default="parquet", help=_FORMAT_HELP)

    add_arg = add_command("transfer", _run_transfer)
    add_arg("source", help="database to copy")
    add_arg("target", help="database for the copies")
    add_arg("folder", help="folder for the copies of external tables")
    add_arg("--format", default="parquet", help=_FORMAT_HELP)

    add_arg = add_command("fraction-study", _run_fraction_study)
    add_arg("source", help="Parquet table of source files")
    add_arg("folder", help="folder for entries, labels and rejected files")
    add_arg("--max-d", type=int, default=MAX_D, help="greatest denominator")

    add_arg = add_command("publish", _run_publish)
    add_arg("source", help="Parquet table to publish")
    add_arg("table", help="name to publish it under")
    add_arg("--external", metavar="FOLDER", help="as an external table in this folder")
    add_arg(
        "--jdbc", metavar="KEY", help="over JDBC, reading back in ranges of this column"
    )
    add_arg("--format", default="parquet", help=_FORMAT_HELP)

    add_arg = add_command("merge-feed", _run_merge_feed)
    add_arg(
        "cars", help="Parquet table of cars to start from, read on the first run only"
    )
    add_arg("batch", help="Parquet table of tests")
    add_arg("folder", help="folder of the current table")

    add_arg = add_command("stream", _run_stream)
    add_arg("job", choices=STREAMS)
    add_arg(
        "data_dir", help="folder of the input tables, for jobs that fit a model first"
    )
    add_arg("landing", help="folder in which Parquet files arrive")
    add_arg("folder", help="folder for the job's checkpoint and output")
    add_arg("--every", metavar="INTERVAL", help='keep running, as in "5 minutes"')
    add_arg(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    return parser
