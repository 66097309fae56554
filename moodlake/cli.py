"""The command line: load a warehouse, look at its runs and dashboard, publish it, or run a single query."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.plans.archive import archive_bronze
from moodlake.plans.backfill import switch_model, rollback_model_switch
from moodlake.plans.bronze import quarantine_messages
from moodlake.plans.collection import publish_comments
from moodlake.plans.medallion import (
    STEPS,
    InvalidRun,
    RunFailed,
    audit_tables,
    run_steps,
)
from moodlake.plans.publishing import publish_warehouse
from moodlake.plans.retention import purge_comments
from moodlake.plans.runs import RunLog
from moodlake.plans.warehouse import Warehouse
from moodlake.registry import all_queries
from moodlake.reports.dashboard import (
    build_dashboard_panels,
    unpivot_panels_with_details,
    display_order,
)
from moodlake.reports.export import export_metrics
from moodlake.reports.ingestion import preview_messages
from moodlake.scoring import Scorer
from moodlake.scoring.language_model import (
    PRETRAINED_MODEL,
    HubModel,
    LanguageModelScorer,
    OnnxModel,
)
from moodlake.scoring.lexicon import LexiconScorer
from moodlake.scoring.word_weights import WordWeightScorer
from moodlake.session import build_session
from moodlake.sources import messages
from moodlake.sources.database import Database
from moodlake.streaming.layers import SilverUpsert


def collect(options: Namespace) -> None:
    """Send the comments in saved thread responses to the message log."""
    pages = _read_parquet(options.pages, schemas.THREAD_PAGES)
    if options.kafka:
        publish_comments(
            pages,
            partial(messages.send_to_topic, servers=options.kafka, topic=options.topic),
        )
    else:
        publish_comments(
            pages, partial(messages.send_to_folder, path=options.log_folder)
        )


def peek(options: Namespace) -> None:
    """Show the first messages of the log and its size."""
    preview_messages(_read_message_log(options)).show(truncate=False)


def quarantine(options: Namespace) -> None:
    """Store the log's faulty messages in the warehouse, and count them by fault."""
    table = _open_warehouse(options).quarantine
    quarantine_messages(_read_message_log(options), table)
    table.read().groupBy("reason", "dropped").count().show(truncate=False)


def run(options: Namespace) -> None:
    """Load the warehouse from the message log, with all steps or some."""
    steps = [step.strip() for step in options.steps.split(",") if step.strip()]
    record = run_steps(
        _open_warehouse(options), steps, _read_message_log(options), _scorer(options)
    )
    print(f"Run {record.run_id} {record.status}.")


def follow(options: Namespace) -> None:
    """Add the messages that arrived since the last call to Bronze, and merge them into Silver."""
    spark = build_session()
    if options.kafka:
        log = messages.stream_topic(spark, options.kafka, options.topic)
    else:
        log = messages.stream_log_folder(spark, options.log_folder)
    SilverUpsert(spark, options.warehouse, _scorer(options)).start(
        log, options.every
    ).awaitTermination()


def runs(options: Namespace) -> None:
    """List the latest runs, or show the whole record of one."""
    run_log = RunLog(_open_warehouse(options))
    if options.id is None:
        run_log.latest(options.rows).select(
            "run_id", "status", "start_time", "end_time"
        ).show(options.rows, False)
        return
    record = run_log.read().filter(F.col("run_id") == options.id).first()
    if record is None:
        raise InvalidRun(f"There is no run {options.id}.")
    print(json.dumps(record.asDict(recursive=True), indent=2, default=str))


def audit(options: Namespace) -> None:
    """Show each table's row count and the run that last loaded it."""
    audit_tables(_open_warehouse(options)).show(truncate=False)


def compact(options: Namespace) -> None:
    """Rewrite each table as one Parquet folder, and list the folders that are no longer needed."""
    warehouse = _open_warehouse(options)
    for table in warehouse.tables():
        table.compact()
    print(*warehouse.superseded(), sep="\n")


def archive(options: Namespace) -> None:
    """Store every distinct fetch of Bronze once, laid out by day."""
    warehouse = _open_warehouse(options)
    archive_bronze(warehouse.bronze.read(), warehouse.archive)


def purge(options: Namespace) -> None:
    """Delete the comments last fetched before a time, UTC by default, from Silver, the star and the daily table."""
    purge_comments(_open_warehouse(options), options.before)


def switch(options: Namespace) -> None:
    """Score all stored comments with another model, or go back to the verdicts from before such a switch."""
    if options.undo:
        rollback_model_switch(_open_warehouse(options), options.name)
    else:
        switch_model(_open_warehouse(options), _scorer(options), options.name)


def dashboard(options: Namespace) -> None:
    """Show or write the data of every dashboard panel, in display order."""
    for name, panel in _build_panels(options).items():
        _write_or_show(name, panel.orderBy(display_order(name)), options)


def export(options: Namespace) -> None:
    """Write the figures of every dashboard panel as JSON Lines."""
    print(
        export_metrics(
            unpivot_panels_with_details(_build_panels(options)), options.output
        )
    )


def publish(options: Namespace) -> None:
    """Publish Silver, the star and the daily table to a relational database."""
    warehouse = _open_warehouse(options)
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    publish_warehouse(
        warehouse,
        Database(warehouse.spark, options.url, properties, options.connections),
    )


def query(options: Namespace) -> None:
    """Run one query over a folder of input tables."""
    _write_or_show(
        options.name,
        all_queries()[options.name](build_session(), options.data),
        options,
    )


def queries(options: Namespace) -> None:
    """List the queries and what each is for."""
    for name, function in all_queries().items():
        print(f"{name:26}{inspect.getdoc(function).splitlines()[0]}")


def _read_parquet(path: str, spec: schemas.TableSpec) -> DataFrame:
    return build_session().read.schema(spec.schema).parquet(path)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _build_panels(options: Namespace) -> dict[str, DataFrame]:
    warehouse = _open_warehouse(options)
    if not warehouse.star().facts.exists():
        raise FileNotFoundError(f"No star is stored at {warehouse.root}.")
    return build_dashboard_panels(warehouse)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def _read_message_log(options: Namespace) -> DataFrame | None:
    if options.kafka:
        return messages.read_topic(build_session(), options.kafka, options.topic)
    return (
        messages.read_log_folder(build_session(), options.log_folder)
        if options.log_folder
        else None
    )


def _scorer(options: Namespace) -> Scorer:
    if options.word_weights:
        return WordWeightScorer(
            _read_parquet(options.word_weights, schemas.EMOTION_MODEL)
        )
    if options.lexicon:
        return LexiconScorer(_read_parquet(options.lexicon, schemas.EMOTION_LEXICON))
    if options.onnx:
        return LanguageModelScorer(OnnxModel.distribute(build_session(), options.onnx))
    return LanguageModelScorer(HubModel(options.pretrained))


def _write_or_show(name: str, rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(f"{options.output}/{name}")
    else:
        print(name)
        rows.show(options.rows, truncate=60)


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the stored layers live",
    )


def _log_options(parser: ArgumentParser, required: bool = True) -> None:
    place = parser.add_mutually_exclusive_group(required=required)
    place.add_argument(
        "--log-folder", metavar="FOLDER", help="a message log kept as Parquet"
    )
    place.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="the bootstrap servers of a message log kept in Kafka",
    )
    parser.add_argument(
        "--topic", default="comments", help="the Kafka topic (default: %(default)s)"
    )


def _scorer_options(parser: ArgumentParser) -> None:
    model = parser.add_mutually_exclusive_group()
    model.add_argument(
        "--pretrained",
        default=PRETRAINED_MODEL,
        metavar="NAME",
        help="default: %(default)s",
    )
    model.add_argument("--onnx", metavar="FOLDER", help="an exported language model")
    model.add_argument(
        "--word-weights",
        metavar="PARQUET",
        help="a table of words and their weight per emotion",
    )
    model.add_argument(
        "--lexicon", metavar="PARQUET", help="a table of words and their emotion"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows below this folder instead of showing some",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moodlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_options in groups:
            add_options(added)
        return added

    command(collect, _log_options).add_argument(
        "--pages", required=True, metavar="PARQUET"
    )
    command(peek, _log_options)
    command(quarantine, _warehouse_options, _log_options)
    running = command(
        run, _warehouse_options, partial(_log_options, required=False), _scorer_options
    )
    running.add_argument(
        "--steps", default="", help=f"some of {','.join(STEPS)} (default: all)"
    )
    following = command(follow, _warehouse_options, _log_options, _scorer_options)
    following.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '5 minutes'",
    )
    listing = command(runs, _warehouse_options)
    listing.add_argument("--id", type=int)
    listing.add_argument("--rows", type=int, default=10)
    command(audit, _warehouse_options)
    command(compact, _warehouse_options)
    command(archive, _warehouse_options)
    command(purge, _warehouse_options).add_argument(
        "--before", required=True, type=_instant, metavar="TIME"
    )
    switching = command(switch, _warehouse_options, _scorer_options)
    switching.add_argument(
        "--name", required=True, help="the name under which the old verdicts are saved"
    )
    switching.add_argument(
        "--undo",
        action="store_true",
        help="bring back the verdicts saved under that name",
    )
    command(dashboard, _warehouse_options, _output_options)
    command(export, _warehouse_options).add_argument(
        "--output", required=True, metavar="FOLDER"
    )
    publishing = command(publish, _warehouse_options)
    publishing.add_argument("--url", required=True, help="the database's JDBC address")
    publishing.add_argument(
        "--properties",
        type=Path,
        metavar="JSON",
        help="a file of JDBC options, such as the user",
    )
    publishing.add_argument("--connections", type=int, default=8)
    querying = command(query, _output_options)
    querying.add_argument("name", choices=all_queries(), metavar="NAME")
    querying.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds one NAME.parquet per input table",
    )
    command(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The status is 1 if a run failed and 2 if the request made no sense."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodlake").setLevel(logging.INFO)
    try:
        options.action(options)
    except (InvalidRun, FileNotFoundError) as mistake:
        print(mistake, file=sys.stderr)
        return 2
    except RunFailed as failure:
        resume = f"Resume with --steps {','.join(failure.remaining_steps)}"
        print(failure.run.log[-1], failure, resume, sep="\n", file=sys.stderr)
        return 1
    return 0
