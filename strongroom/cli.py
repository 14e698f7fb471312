"""Load messenger extracts into a Data Vault, maintain it and run reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from strongroom.catalog import all_queries
from strongroom.functions.times import now
from strongroom.model.entities import DIALOGS, ENTITIES
from strongroom.plans.end_to_end import run_incremental_load
from strongroom.plans.history.waiting_rows import relink
from strongroom.plans.ingest.load import log_preview
from strongroom.plans.ingest.positions import locate_rejects
from strongroom.plans.ingest.repair import repair_dialogs
from strongroom.plans.ingest.resumable import list_unfinished_batches
from strongroom.plans.quality.constraints import count_constraint_violations
from strongroom.plans.reports import conversion
from strongroom.plans.vault.load import DEFAULT_LOAD_SRC, Vault, get_output_specs
from strongroom.session import build_session
from strongroom.sources.extracts import Landing
from strongroom.sources.scratch import materialize
from strongroom.sources.staging import Staging
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import aggregates, loads, quick_posts

REPORTS = {
    "conversion": conversion.group_conversion,
    "added-users": conversion.added_users,
    "members-with-messages": conversion.members_with_messages,
}
STREAMS = {
    "message-vault": loads.start_message_vault,
    "membership-state": aggregates.start_membership_state,
    "daily-group-activity": aggregates.start_daily_group_activity,
    "conversion": aggregates.start_group_conversion,
    "quick-posts": quick_posts.start_quick_posts,
}

# Tables that the commands below can write to.
TABLES = (
    *(entity.staging_table for entity in ENTITIES),
    *(entity.rejects_table for entity in ENTITIES),
    *get_output_specs(),
    aggregates.MEMBERSHIP_STATE,
    aggregates.DAILY_GROUP_ACTIVITY,
    aggregates.LIVE_CONVERSION,
    quick_posts.QUICK_POSTS,
)

_STREAMS_REQUIRING_HUBS = ("message-vault", "conversion")
_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{_get_docstring_summary(query)}")


def run_query(args: Namespace) -> None:
    """Run a built-in query on exported tables or on a warehouse's staging tables."""
    _write_or_show(all_queries()[args.name](build_session(), args.data), args)


def preview(args: Namespace) -> None:
    """Show the first lines of each file in the landing zone."""
    for entity in ENTITIES:
        log_preview(_open_landing(args).beginnings(entity))


def load(args: Namespace) -> None:
    """Stage new files and load them into the vault, resuming any interrupted run."""
    warehouse = _open_warehouse(args, may_be_new=True)
    run_incremental_load(_open_landing(args), warehouse, args.load_src)
    if args.relink:
        relink(Vault(warehouse, args.load_src), Staging.in_warehouse(warehouse), now())


def rebuild(args: Namespace) -> None:
    """Drop the vault and run a full reload from staging."""
    warehouse = _open_warehouse(args)
    if list_unfinished_batches(warehouse):
        raise SystemExit(
            "A delivery is staged only in part. Complete it with load first."
        )
    Vault(warehouse, args.load_src).rebuild(Staging.in_warehouse(warehouse), now())


def locate(args: Namespace) -> None:
    """List the line number and byte offset of each rejected line in one entity's files."""
    _write_or_show(
        locate_rejects(_open_landing(args), _ENTITIES_BY_NAME[args.entity]), args
    )


def repair(args: Namespace) -> None:
    """Repair and stage messages rejected for unescaped commas; the next load links them."""
    warehouse, batch_dt = _open_warehouse(args), now()
    for batch in warehouse.table(DIALOGS.rejects_table).batches():
        repair_dialogs(warehouse, batch, batch_dt)


def verify(args: Namespace) -> int:
    """Validate the stored vault's key constraints; exit with status 1 on any violation."""
    checks_df = materialize(count_constraint_violations(Vault(_open_warehouse(args))))
    _write_or_show(checks_df, args)
    return 0 if checks_df.filter("violations > 0").isEmpty() else 1


def report(args: Namespace) -> None:
    """Run a report against the stored vault."""
    _write_or_show(REPORTS[args.name](Vault(_open_warehouse(args))), args)


def run_sql(args: Namespace) -> None:
    """Run a SQL query with each warehouse table registered as a view of the same name."""
    warehouse = _open_warehouse(args)
    warehouse.create_views(TABLES)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def regroup(args: Namespace) -> None:
    """Compact older date partitions and print the obsolete directories."""
    warehouse = _open_warehouse(args)
    for spec in TABLES:
        if spec.tier_column:
            warehouse.tiered(spec).regroup(args.as_of)
        for folder in warehouse.table(spec).obsolete_folders():
            print(folder)


def stream_ingest(args: Namespace) -> None:
    """Stream one entity's files into staging as they arrive."""
    landing = _open_landing(args)
    warehouse = _open_warehouse(args, may_be_new=True)
    entity = _ENTITIES_BY_NAME[args.entity]
    loads.start_ingest(landing, warehouse, entity, args.every).awaitTermination()


def stream(args: Namespace) -> None:
    """Incrementally update a table as rows arrive in staging."""
    warehouse = _open_warehouse(args, may_be_new=bool(args.inbox))
    spark = warehouse.spark
    start_job = STREAMS[args.name]
    interval = args.every
    if args.inbox:
        start_job(
            Staging.arriving_in(spark, args.inbox), warehouse, interval
        ).awaitTermination()
    else:
        poll_interval = (
            spark.sql(f"select interval {interval}").first()[0] if interval else None
        )
        loads.follow_staging(
            warehouse, start_job, poll_interval, args.name in _STREAMS_REQUIRING_HUBS
        )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    return args.run(args) or 0


def _build_parser() -> ArgumentParser:
    landing, warehouse, source, output, trigger = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    landing.add_argument(
        "--landing", required=True, help="folder or bucket of the extract files"
    )
    landing.add_argument("--crlf", action="store_true", help="lines end with CR LF")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder or bucket of the tables"
    )
    warehouse.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=now().date(),
        help="lay out tiers for this date",
    )
    warehouse.add_argument(
        "--segments", type=int, help="segments per table of a new warehouse"
    )
    source.add_argument(
        "--load-src", default=DEFAULT_LOAD_SRC, help="recorded on vault rows"
    )
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument(
        "--show", type=int, default=50, help="or else print this many rows"
    )
    trigger.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )

    parser = ArgumentParser(prog="strongroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("preview", preview, landing)
    load_parser = add_command("load", load, landing, warehouse, source)
    load_parser.add_argument(
        "--relink",
        action="store_true",
        help="also link earlier rows whose parent has come since",
    )

    add_command("rebuild", rebuild, warehouse, source)
    add_command("locate", locate, landing, output).add_argument(
        "entity", choices=_ENTITIES_BY_NAME
    )
    add_command("repair", repair, warehouse)
    add_command("verify", verify, warehouse, output)
    add_command("report", report, warehouse, output).add_argument(
        "name", choices=REPORTS
    )
    add_command("sql", run_sql, warehouse, output).add_argument("statement")
    add_command("regroup", regroup, warehouse)

    ingest_parser = add_command(
        "stream-ingest", stream_ingest, landing, warehouse, trigger
    )
    ingest_parser.add_argument("entity", choices=_ENTITIES_BY_NAME)
    stream_parser = add_command("stream", stream, warehouse, trigger)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", help="follow the stg_<entity> folders here instead"
    )

    add_command("list", list_queries)
    query_parser = add_command("query", run_query, output)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of exported tables, or a warehouse"
    )
    return parser


def _open_landing(args: Namespace) -> Landing:
    landing = Landing(build_session(), args.landing, "\r\n" if args.crlf else "\n")
    if not landing.exists():
        raise SystemExit(f"There is no landing folder at {landing.location}.")
    return landing


def _open_warehouse(args: Namespace, may_be_new: bool = False) -> Warehouse:
    """Open the warehouse, exiting if it does not exist unless ``may_be_new`` is set.

    Missing tables read as empty, so a mistyped path would otherwise go unnoticed.
    """
    warehouse = Warehouse(build_session(), args.warehouse, args.as_of, args.segments)
    if not may_be_new and not warehouse.exists():
        raise SystemExit(f"There is no warehouse at {warehouse.folder}.")
    return warehouse


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
