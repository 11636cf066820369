"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from chargelake import schemas
from chargelake.catalogue import discover_queries
from chargelake.functions.charging import DEFAULT_COUNTRY
from chargelake.operators.zones import ZoneIndex
from chargelake.plans import (
    bronze,
    gold,
    hierarchy,
    landing,
    maintenance,
    recovery,
    runs,
    silver,
    stable_merges,
)
from chargelake.quality.bronze_checks import validate
from chargelake.session import build_session
from chargelake.sources.files import Folder
from chargelake.sources.json_tree import stream_lines
from chargelake.sources.lakehouse import Lakehouse
from chargelake.streaming.bronze_ingest import BronzeIngest
from chargelake.streaming.deliveries import DailyActivity, DeliveryLog
from chargelake.streaming.jobs import stream_deliveries
from chargelake.streaming.sites import LatestSites, NewSites, PowerBands
from chargelake.streaming.timelines import EditSessions, Outages, SiteHistory

Options = argparse.Namespace

_FEED_JOBS = (
    DeliveryLog,
    DailyActivity,
    LatestSites,
    NewSites,
    PowerBands,
    SiteHistory,
    Outages,
    EditSessions,
)
_STREAM_JOBS = {job.name: job for job in (BronzeIngest, *_FEED_JOBS)}


def _build_lakehouse(options: Options) -> Lakehouse:
    return Lakehouse(build_session(), options.root, options.prefix, dict(options.alias))


def _read_responses(options: Options) -> DataFrame:
    return (
        build_session()
        .read.schema(schemas.API_RESPONSE_SCHEMA)
        .parquet(options.responses)
    )


def _read_polygons(options: Options) -> DataFrame:
    if options.polygons is None:
        raise SystemExit("this job needs --polygons")
    return (
        build_session()
        .read.schema(schemas.ZONE_POLYGON_SCHEMA)
        .parquet(options.polygons)
    )


def _resolve_input_folder(lake: Lakehouse, options: Options) -> Folder:
    return (
        Folder(lake.spark, options.tree)
        if options.tree
        else landing.document_tree(lake)
    )


def _run(options: Options) -> None:
    """Process captured API responses through the landing, bronze, silver and gold layers."""
    inputs = (_read_responses(options), _read_polygons(options))
    views = runs.run_from_responses(
        _build_lakehouse(options),
        *inputs,
        options.run_time,
        options.country,
        options.open_schema,
    )
    runs.run_summary(views).show()


def _refresh(options: Options) -> None:
    """Process landed files through the bronze, silver and gold layers."""
    lake = _build_lakehouse(options)
    inputs = (_resolve_input_folder(lake, options), _read_polygons(options))
    views = runs.refresh_from_files(
        lake, *inputs, options.run_time, options.country, options.open_schema
    )
    runs.run_summary(views).show()


def _land(options: Options) -> None:
    """Write the documents from captured API responses as JSON Lines, one folder per pull."""
    landing.land(_build_lakehouse(options), _read_responses(options))


def _bronze(options: Options) -> None:
    """Overwrite the bronze table from a directory tree of JSON files."""
    lake = _build_lakehouse(options)
    bronze.load_bronze(
        lake,
        _resolve_input_folder(lake, options),
        options.run_time,
        options.open_schema,
    )


def _replay(options: Options) -> None:
    """Replay documents quarantined for type mismatches into the bronze table."""
    lake = _build_lakehouse(options)
    recovery.replay_quarantine(
        lake, options.run_time, _resolve_input_folder(lake, options).path
    )


def _validate(options: Options) -> None:
    """Split the bronze table into valid and invalid rows, and log the failures per rule."""
    lake = _build_lakehouse(options)
    validate(lake, bronze.bronze_table(lake).read())


def _silver(options: Options) -> None:
    """Merge the bronze table into the silver tables."""
    silver.SilverLoad(
        _build_lakehouse(options), options.run_time, _read_polygons(options)
    ).run()


def _merge_stable(options: Options) -> None:
    """Merge the bronze table into the site and connector tables keyed by source ID."""
    lake = _build_lakehouse(options)
    bronze_df = bronze.bronze_table(lake).read()
    stable_merges.merge_sites(lake, bronze_df, options.run_time)
    stable_merges.merge_connectors(lake, bronze_df, options.run_time)


def _sync(options: Options) -> None:
    """Merge the bronze table into the silver tables, preserving site and charge point IDs."""
    lake = _build_lakehouse(options)
    zone_index = ZoneIndex.build(_read_polygons(options)) if options.polygons else None
    hierarchy.sync_hierarchy(
        lake, bronze.bronze_table(lake).read(), options.run_time, zone_index
    )


def _gold(options: Options) -> None:
    """Publish the gold views and show their sizes."""
    gold.GoldViews(
        _build_lakehouse(options), options.country, options.through_evse
    ).publish().sizes().show(truncate=False)


def _show(options: Options) -> None:
    """Read the latest published version of a gold view."""
    _write_or_show(
        gold.GoldViews.as_published(_build_lakehouse(options)).read(options.view),
        options,
    )


def _report(options: Options) -> None:
    """Combine the latest published versions of all gold views into one table."""
    _write_or_show(
        gold.GoldViews.as_published(_build_lakehouse(options)).report(), options
    )


def _close_missing(options: Options) -> None:
    """Mark sites that are no longer in the bronze table as decommissioned."""
    lake = _build_lakehouse(options)
    maintenance.mark_missing_sites_decommissioned(
        lake, bronze.bronze_table(lake).read(), options.run_time
    )


def _compact(options: Options) -> None:
    """Deduplicate locations and EVSEs in the silver layer."""
    maintenance.compact(_build_lakehouse(options), options.run_time)


def _superseded(options: Options) -> None:
    """Print the folders of superseded table versions so a retention policy can expire them."""
    for folder in _build_lakehouse(options).superseded_folders():
        print(folder)


def _stream(options: Options) -> None:
    """Run a streaming job that updates a table as files arrive in a folder."""
    lake = _build_lakehouse(options)
    job_factory = _STREAM_JOBS[options.job]
    read_stream = stream_lines if job_factory is BronzeIngest else stream_deliveries
    if job_factory is NewSites:
        existing_locations_df = silver.silver_table(lake, "location").read()
        job_factory = partial(
            NewSites,
            locations=existing_locations_df,
            zones=ZoneIndex.build(_read_polygons(options)),
        )
    job_factory(lake).start(
        read_stream(Folder(lake.spark, options.inbox)), options.every
    ).awaitTermination()


def _query(options: Options) -> None:
    """Run a named query on a lakehouse or on a folder of exported tables."""
    queries = discover_queries()
    if options.name not in queries:
        raise SystemExit(
            f"there is no query {options.name!r}; the command 'list' names them all"
        )
    _write_or_show(queries[options.name](build_session(), options.data), options)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _list_queries(_: Options) -> None:
    """List the available named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {_get_docstring_summary(query)}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


_ARGUMENTS = {
    "--root": {"required": True, "help": "the lakehouse's root folder"},
    "--prefix": {"default": "", "help": "what goes before the names of its namespaces"},
    "--alias": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "ALIAS"),
        "help": "another catalog name for a layer, table or view; may be repeated",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the ISO time that names the run, by default now; give the same one to resume a stopped run",
    },
    "--responses": {
        "required": True,
        "help": "Parquet files of captured API responses",
    },
    "--polygons": {"help": "Parquet files of time-zone shapes"},
    "--tree": {
        "help": "a folder tree of JSON files, by default the lakehouse's landing folder"
    },
    "--country": {"default": DEFAULT_COUNTRY, "help": "the country of the gold views"},
    "--open-schema": {
        "action": "store_true",
        "help": "keep undeclared fields in bronze",
    },
    "--through-evse": {
        "action": "store_true",
        "help": "count each connector at the location of its EVSE",
    },
    "view": {"choices": list(gold.VIEW_COUNT_COLUMNS)},
    "job": {"choices": list(_STREAM_JOBS)},
    "--inbox": {
        "required": True,
        "help": "the folder to watch: JSON files for bronze_ingest, else Parquet deliveries",
    },
    "--every": {
        "help": "an interval such as '1 minute'; without it the job takes what is there and ends"
    },
    "name": {"help": "the query's name"},
    "--data": {
        "required": True,
        "help": "a lakehouse's root, or a folder with one <table>.parquet per input table",
    },
    "--output": {
        "help": "a new folder for the result; without it the first rows are shown"
    },
    "--rows": {
        "type": int,
        "default": 1000,
        "help": "the most rows to show; --output always gets all",
    },
}

_LAKEHOUSE_ARGS = ("--root", "--prefix", "--alias")
_LOAD = (*_LAKEHOUSE_ARGS, "--run-time")
_OUTPUT_ARGS = ("--output", "--rows")
_COMMANDS = {
    "run": (_run, *_LOAD, "--responses", "--polygons", "--country", "--open-schema"),
    "refresh": (_refresh, *_LOAD, "--tree", "--polygons", "--country", "--open-schema"),
    "land": (_land, *_LAKEHOUSE_ARGS, "--responses"),
    "bronze": (_bronze, *_LOAD, "--tree", "--open-schema"),
    "replay": (_replay, *_LOAD, "--tree"),
    "validate": (_validate, *_LAKEHOUSE_ARGS),
    "silver": (_silver, *_LOAD, "--polygons"),
    "merge-stable": (_merge_stable, *_LOAD),
    "sync": (_sync, *_LOAD, "--polygons"),
    "gold": (_gold, *_LAKEHOUSE_ARGS, "--country", "--through-evse"),
    "show": (_show, "view", *_LAKEHOUSE_ARGS, *_OUTPUT_ARGS),
    "report": (_report, *_LAKEHOUSE_ARGS, *_OUTPUT_ARGS),
    "close-missing": (_close_missing, *_LOAD),
    "compact": (_compact, *_LOAD),
    "superseded": (_superseded, *_LAKEHOUSE_ARGS),
    "stream": (_stream, "job", *_LAKEHOUSE_ARGS, "--inbox", "--every", "--polygons"),
    "query": (_query, "name", "--data", *_OUTPUT_ARGS),
    "list": (_list_queries,),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="chargelake", description="Jobs of a lakehouse of charging sites."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(
            action=handler, run_time=datetime.now(UTC).replace(microsecond=0)
        )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(options)
