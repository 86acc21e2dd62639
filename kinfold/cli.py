"""Command-line interface. Run with `python -m kinfold`, or `spark-submit kinfold/__main__.py` on a cluster."""

import argparse
import importlib
import json
import logging
import signal
import threading
import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from kinfold.jobs.backfill import backfill
from kinfold.operators.changelog import FlushPolicy
from kinfold.plans.shop import ORDER_DOCUMENT
from kinfold.records import DocumentType
from kinfold.session import get_session
from kinfold.sources.storage import Folder, allocate_folder
from kinfold.sources.tables import write_table
from kinfold.sources.topics import BrokerTopic, FolderTopic, TopicSink, ResultLog, Topic
from kinfold.streaming.job import COMMIT_INTERVAL, MAX_WAIT, StreamJob
from kinfold.streaming.maintain import maintain

logger = logging.getLogger("kinfold")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid arguments, print the usage and exit before Spark starts."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    arguments.command(get_session(), arguments)


def _run_maintain_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    checkpoint_dir = (
        Folder(spark, arguments.progress)
        if arguments.progress
        else allocate_folder(spark, "progress")
    )
    if arguments.progress and (arguments.start_over or arguments.compat):
        checkpoint_dir = checkpoint_dir / f"run-{uuid.uuid4().hex}"
    logger.info("progress and quarantine are kept in %s", checkpoint_dir.path)
    if arguments.show_samples:
        logger.setLevel(logging.DEBUG)
    job = StreamJob(checkpoint_dir, arguments.state_partitions)
    maintain(
        job,
        *_build_topics(spark, arguments),
        _load_document_type(arguments),
        _build_sink(spark, arguments),
        compat=arguments.compat,
        strict=arguments.strict,
        every_version=arguments.send == "all",
        flush=FlushPolicy() if arguments.send == "flushed" else None,
        history=arguments.history
        and tuple(FolderTopic(Folder(spark, path)) for path in arguments.history),
        forget_after=arguments.forget_after_days,
    )
    if arguments.once:
        job.run_available(complete=True)
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run_until(
        stop_event, arguments.interval, timedelta(seconds=arguments.max_wait_seconds)
    )


def _run_backfill_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    output = Folder(spark, arguments.output)
    options = {"compat": arguments.compat, "strict": arguments.strict}
    documents = backfill(
        *_build_topics(spark, arguments),
        _load_document_type(arguments),
        output,
        **options,
    )
    logger.info("wrote %d documents below %s", documents.count(), output.path)


def _run_job_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = write_table(
        arguments.job(spark, arguments.data_dir), Folder(spark, arguments.output)
    )
    logger.info("wrote %d rows to %s", result_df.count(), arguments.output)


def _build_topics(spark: SparkSession, arguments: argparse.Namespace) -> list[Topic]:
    names, options = [arguments.parent_topic, arguments.child_topic], dict(
        arguments.source_option
    )
    if arguments.brokers:
        options = dict(arguments.broker_option) | options
        return [
            BrokerTopic(spark, arguments.brokers, name, arguments.seq_header, **options)
            for name in names
        ]
    return [FolderTopic(Folder(spark, name), **options) for name in names]


def _build_sink(spark: SparkSession, arguments: argparse.Namespace) -> TopicSink:
    if arguments.brokers:
        options = dict(arguments.broker_option + arguments.result_option)
        return BrokerTopic(spark, arguments.brokers, arguments.result, **options)
    return ResultLog(Folder(spark, arguments.result))


def _load_document_type(arguments: argparse.Namespace) -> DocumentType:
    return (
        DocumentType.from_dict(json.loads(arguments.types.read_text()))
        if arguments.types
        else ORDER_DOCUMENT
    )


def _resolve_builtin_job(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"kinfold.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"kinfold.plans has no job {name}") from None


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _build_parser() -> argparse.ArgumentParser:
    topic_parser = argparse.ArgumentParser(add_help=False)
    add = topic_parser.add_argument
    add(
        "parent_topic",
        help="a Parquet file or folder of messages, or with --brokers a topic name",
    )
    add("child_topic", help="likewise")
    add(
        "--types",
        type=Path,
        help="a JSON file with the parent and child record types (default: orders and lines)",
    )
    add("--compat", action="store_true", help="use the legacy rules, defects included")
    add(
        "--strict",
        action="store_true",
        help="fail at a malformed message instead of quarantining it",
    )
    add("--brokers", help="bootstrap servers, if the topics are on a broker")
    add(
        "--seq-header",
        help="the message header that holds a global position, to use instead of append times",
    )
    option_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    add(
        "--broker-option",
        **option_kwargs,
        help="passed to Spark's connector for reading and for producing, such as logins",
    )
    add(
        "--source-option",
        **option_kwargs,
        help="passed to Spark for reading the two topics",
    )

    parser = argparse.ArgumentParser(
        prog="kinfold", description="Build nested documents from change logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparser = subparsers.add_parser(
        "maintain",
        parents=[topic_parser],
        help="keep documents current and publish their changes",
    )
    subparser.set_defaults(command=_run_maintain_command)
    add = subparser.add_argument
    add(
        "--result",
        default="documents",
        help="the folder or topic to publish to (default: %(default)s)",
    )
    add(
        "--result-option",
        **option_kwargs,
        help="passed to Spark's connector for producing",
    )
    add(
        "--progress",
        help="the folder of saved progress to resume from (default: a new one)",
    )
    add(
        "--start-over",
        action="store_true",
        help="begin with no state and publish everything again, as --compat does",
    )
    add(
        "--history",
        nargs=2,
        metavar=("PARENTS", "CHILDREN"),
        help="archives of the topics to load in batch first",
    )
    add("--once", action="store_true", help="stop when no more messages are waiting")
    add(
        "--interval",
        default=COMMIT_INTERVAL,
        help="how often to commit (default: %(default)s)",
    )
    add(
        "--send",
        choices=["newest", "flushed", "all"],
        default="newest",
        help="which versions of a batch to publish",
    )
    add(
        "--show-samples",
        action="store_true",
        help="log one published record of each batch",
    )
    add(
        "--forget-after-days",
        type=_parse_days,
        help="drop deleted keys from the state after this much source time",
    )
    add(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: spark.sql.shuffle.partitions)",
    )
    add(
        "--max-wait-seconds",
        type=float,
        default=MAX_WAIT.total_seconds(),
        help="with --send flushed or all, how long versions wait for a silent topic (default: %(default)s)",
    )

    subparser = subparsers.add_parser(
        "backfill",
        parents=[topic_parser],
        help="build the table of current documents in one batch",
    )
    subparser.set_defaults(command=_run_backfill_command)
    subparser.add_argument(
        "output",
        help="the folder in which the tables documents and quarantine are replaced",
    )

    subparser = subparsers.add_parser(
        "run", help="run a ready-made job on orders and lines"
    )
    subparser.set_defaults(command=_run_job_command)
    subparser.add_argument(
        "job",
        type=_resolve_builtin_job,
        help="a function in kinfold.plans, such as documents.order_totals",
    )
    subparser.add_argument("data_dir", help="the folder of the tables")
    subparser.add_argument("output", help="a new folder for the result")
    return parser
