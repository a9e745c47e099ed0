"""Land, publish, catalog, query and analyse vehicle telemetry."""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.feeds import FEEDS_BY_NAME
from fleetlake.plans.registry import JOBS
from fleetlake.plans.setups import Setup
from fleetlake.session import cluster_session
from fleetlake.sources.brokers import Broker, FolderBroker, KafkaBroker, MessageTables
from fleetlake.sources.catalog import Database, StoredCatalog
from fleetlake.sources.exports import FORMAT_OPTIONS, export
from fleetlake.sources.lake import Lake
from fleetlake.sources.warehouse import LOAD_MODES, Warehouse
from fleetlake.streaming.ingest import start_feeds
from fleetlake.streaming.publish import (
    publish_readings,
    relay_readings,
    start_republishing,
)
from fleetlake.streaming.running import AVAILABLE_NOW_TRIGGER, Trigger, supervise
from fleetlake.streaming.tally import DeliveryTally

log = logging.getLogger(__name__)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land topics in the lake as Parquet, and report what each delivered."""
    extra_fields = {
        FEEDS_BY_NAME[name]: StructType.fromDDL(ddl) for name, ddl in args.add_fields
    }
    feeds = [
        feed.widened(extra_fields.get(feed, StructType()))
        for feed in map(FEEDS_BY_NAME.get, args.feeds)
    ]
    with DeliveryTally(spark) as metrics:
        queries = start_feeds(
            _broker(args),
            Lake.at(spark, args.lake),
            feeds,
            trigger=_build_trigger(args),
            zone=args.zone,
            by_day=args.by_day,
        )
        try:
            supervise(queries)
        finally:
            metrics.report(queries).drop("error").show()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a Parquet table of sensor readings to the five topics."""
    for topic, message_count in publish_readings(
        spark.read.parquet(args.readings), _broker(args), args.key
    ).items():
        print(f"{topic}: {message_count} messages")


def relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the new readings in a growing folder and land them, resuming where the last run stopped."""
    relay_readings(
        args.readings,
        _broker(args),
        Lake.at(spark, args.lake),
        _build_trigger(args),
        args.key,
    )


def republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a landed feed to its topic."""
    lake = Lake.at(spark, args.lake)
    feed = FEEDS_BY_NAME[args.feed]
    broker = _broker(args)
    supervise(
        {
            feed.table: start_republishing(
                lake.follow(feed), feed, broker, lake, _build_trigger(args)
            )
        }
    )


def crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Define a table for each of the lake's data folders in the stored catalog, and in any Hive metastore."""
    lake = Lake.at(spark, args.lake)
    print(*_open_catalog(lake, args).crawl(lake.data_root), sep="\n")
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        Database.of(lake, args.database).crawl(lake.data_root)
    else:
        log.warning(
            "Only 'fleetlake sql' will find these tables, as spark.sql.catalogImplementation is not 'hive'."
        )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on the tables of the stored catalog. A lake that has none yet is crawled first."""
    lake = Lake.at(spark, args.lake)
    catalog = _open_catalog(lake, args)
    if not (args.catalog or catalog.exists()):
        catalog.crawl(lake.data_root)
    _output_result(catalog.open().sql(args.text, dict(args.arg)), args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a landed feed into a SQL warehouse. WAREHOUSE_USER and WAREHOUSE_PASSWORD give the login."""
    feed = FEEDS_BY_NAME[args.feed]
    credentials = {
        key: value
        for key in ("user", "password")
        if (value := os.getenv(f"WAREHOUSE_{key.upper()}"))
    }
    warehouse = Warehouse(
        spark, args.url, credentials | dict(args.option), args.connections
    )
    row_count = warehouse.load(
        Lake.at(spark, args.lake).scan(feed), args.table or feed.table, args.mode
    )
    print(f"{row_count} rows loaded")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs."""
    if not (args.tables or args.lake):
        raise SystemExit("Give --lake or --tables, so that the job finds its input.")
    job = JOBS[args.job]
    data_dir = args.tables or Lake.at(spark, args.lake).data_root
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: _parse_job_argument(parameters, name, raw_value)
        for name, raw_value in args.set
    }
    if "setup" in parameters:
        # With --tables, use the message tables in that directory unless a broker is specified.
        needs_broker = (
            args.kafka or args.topic_folder or args.message_tables or not args.tables
        )
        broker = _broker(args) if needs_broker else None
        job_kwargs["setup"] = Setup(
            args.lake, broker, _build_trigger(args), args.max_clock_lead
        )
    _output_result(job(spark, data_dir, **job_kwargs), args)


def _parse_job_argument(
    parameters: Mapping[str, inspect.Parameter], name: str, raw_value: str
) -> str | datetime:
    param_type = (
        parameters[name].annotation
        if name in parameters and name != "data_dir"
        else None
    )
    if param_type is datetime:
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if param_type in (str, str | None):
        return raw_value
    raise SystemExit(f"This job has no setting {name!r}.")


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.export:
        lake = Lake.at(result_df.sparkSession, args.lake)
        export(result_df, lake, args.export, args.format)
        print(lake.output(args.export).current_path())
    else:
        result_df.show(truncate=40)


def _open_catalog(lake: Lake, args: argparse.Namespace) -> StoredCatalog:
    return StoredCatalog(lake.spark, args.catalog or lake.catalog_root, args.database)


def _broker(args: argparse.Namespace) -> Broker:
    env_topics = {
        name: topic
        for name in FEEDS_BY_NAME
        if (topic := os.getenv(f"{name.upper()}_TOPIC"))
    }
    settings = (env_topics | dict(args.topic), dict(args.option))
    if args.topic_folder:
        return FolderBroker(args.topic_folder, *settings)
    if args.message_tables:
        return MessageTables(args.message_tables, *settings)
    return KafkaBroker(
        args.kafka or os.getenv("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092"), *settings
    )


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if args.once else {"processingTime": args.every}


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _build_parser() -> argparse.ArgumentParser:
    lake, broker, stream, result, catalog = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "--lake",
        required=True,
        metavar="ROOT",
        help="root of the lake, such as s3a://bucket/fleet",
    )
    broker_group = broker.add_mutually_exclusive_group()
    broker_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="default: KAFKA_BOOTSTRAP_SERVERS or localhost:9092",
    )
    broker_group.add_argument(
        "--topic-folder",
        metavar="DIR",
        help="use one Parquet folder per topic instead of Kafka",
    )
    broker_group.add_argument(
        "--message-tables",
        metavar="DIR",
        help="use <feed>_messages.parquet instead of Kafka",
    )
    _add_key_value_option(
        broker,
        "--topic",
        "FEED=NAME",
        "name of a feed's topic; default: <FEED>_TOPIC or <feed>_data",
    )
    _add_key_value_option(
        broker, "--option", "KEY=VALUE", "option for Spark's source or sink"
    )
    trigger_group = stream.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="let streams work off the backlog and stop"
    )
    trigger_group.add_argument(
        "--every",
        default="0 seconds",
        metavar="INTERVAL",
        help="time between a stream's batches",
    )
    result.add_argument(
        "--export", metavar="NAME", help="write the result to <lake>/output/NAME"
    )
    result.add_argument("--format", choices=FORMAT_OPTIONS, default="csv")
    catalog.add_argument(
        "--catalog",
        metavar="DIR",
        help="where the catalog is stored; default: <lake>/catalog",
    )
    catalog.add_argument("--database", default="fleet")

    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="name")

    def add_command(
        handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(function=handler)
        return subparser

    command = add_command(ingest, broker, lake, stream)
    command.add_argument(
        "--feeds", nargs="+", choices=FEEDS_BY_NAME, default=list(FEEDS_BY_NAME)
    )
    command.add_argument(
        "--zone", default="UTC", help="time zone of event times that name none"
    )
    command.add_argument(
        "--by-day",
        action="store_true",
        help="partition the landed folders by event date",
    )
    _add_key_value_option(
        command,
        "--add-fields",
        "FEED=DDL",
        "more fields to land from now on, such as gps='altitude DOUBLE'",
    )

    for command in (
        add_command(publish, broker),
        add_command(relay, broker, lake, stream),
    ):
        command.add_argument("readings", help="path of the sensor readings")
        command.add_argument(
            "--key",
            choices=["id", "deviceId"],
            default="id",
            help="field that keys the messages",
        )

    add_command(republish, broker, lake, stream).add_argument(
        "feed", choices=FEEDS_BY_NAME
    )
    add_command(crawl, lake, catalog)

    command = add_command(sql, lake, catalog, result)
    command.add_argument("text")
    _add_key_value_option(
        command, "--arg", "NAME=VALUE", "value of a :name marker in the SQL"
    )

    command = add_command(load, lake)
    command.add_argument("feed", choices=FEEDS_BY_NAME)
    command.add_argument("--url", required=True, help="JDBC address of the warehouse")
    command.add_argument("--table", help="default: the name of the landed table")
    command.add_argument("--mode", choices=LOAD_MODES, required=True)
    command.add_argument("--connections", type=int, default=Warehouse.connections)
    _add_key_value_option(
        command, "--option", "KEY=VALUE", "option for Spark's JDBC writer"
    )

    command = add_command(run, broker, stream, result)
    command.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command 'jobs'"
    )
    command.add_argument(
        "--tables", metavar="DIR", help="folder of input tables; default: <lake>/data"
    )
    command.add_argument(
        "--lake",
        metavar="ROOT",
        help="where the job stores results; default: a new lake",
    )
    _add_key_value_option(
        command,
        "--set",
        "NAME=VALUE",
        "a setting of the job, such as training_ends=2024-03-12",
    )
    command.add_argument(
        "--max-clock-lead",
        type=float,
        metavar="SECONDS",
        help="set aside messages that are dated further ahead",
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.name == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    args.function(spark or cluster_session(f"fleetlake {args.name}"), args)
