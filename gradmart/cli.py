"""Command-line interface. See `python -m gradmart --help`; the same commands work with spark-submit."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import gradmart
from gradmart.catalogue import JOBS, JOBS_BY_TOPIC
from gradmart.dashboard import answer_request
from gradmart.loading.bucketed import publish_bucketed_copy
from gradmart.loading.master_data import load_programmes, load_wages
from gradmart.loading.rebuild import rebuild_warehouse
from gradmart.loading.serving import refresh_serving_copy
from gradmart.loading.weekly import load_week
from gradmart.loading.working_copy import import_warehouse
from gradmart.model.policy import Policy
from gradmart.model.tables import PROGRAMME_LIST, SUBMISSIONS, WAGE_LIST
from gradmart.plans.access import scoped
from gradmart.quality.comparison import compare_warehouses
from gradmart.rollups.refresh import refresh_rollups, rollup_drift
from gradmart.rollups.scoped import ROLLUPS_BY_NAME, query_authorized_rollup
from gradmart.session import build_session
from gradmart.sources.export import Export
from gradmart.sources.jdbc import Database
from gradmart.sources.parquet import read_parquet
from gradmart.sources.split_questionnaire import with_merged_questionnaire
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Warehouse, open_warehouse
from gradmart.streaming.arrivals import read_file_stream
from gradmart.streaming.views import LIVE_VIEWS


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(getdoc(JOBS[options.job]) if options.job else _format_job_list())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradmart").setLevel(logging.INFO)
    result = options.action(
        _open_warehouse_from_options(build_session(), options), options
    )
    if result is not None and options.out:
        result.write.parquet(options.out)
    elif result is not None:
        result.show(truncate=False)


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            topic,
            *(f"  {job.__name__:34}{getdoc(job).splitlines()[0]}" for job in jobs),
        ]
    return "\n".join(lines)


def _open_warehouse_from_options(spark: SparkSession, options: Namespace) -> Warehouse:
    if options.source.startswith("jdbc:"):
        warehouse = Warehouse.from_database(
            spark, Database(options.source, **options.connection)
        )
    elif options.layout is not None:
        warehouse = Warehouse.from_export(
            spark, Export(options.source, **options.layout)
        )
    else:
        warehouse = open_warehouse(spark, options.source)
    warehouse = warehouse.under(Policy.from_json(options.policy))
    return (
        with_merged_questionnaire(warehouse)
        if options.split_questionnaire
        else warehouse
    )


def _run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_kwargs = options.arguments | (
        {"target": options.target} if options.target else {}
    )
    if unknown_args := [
        name for name in job_kwargs if name not in signature(job).parameters
    ]:
        hint = (
            "--target; use --out to keep its result"
            if "target" in unknown_args
            else ", ".join(unknown_args)
        )
        raise SystemExit(f"{options.job} takes no {hint}")
    return job(warehouse.spark, warehouse, **job_kwargs)


def _request(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if (options.principal is None) != (options.grants is None):
        raise SystemExit("--principal and --grants go together")
    if options.principal is not None:
        warehouse = scoped(warehouse, options.grants, options.principal)
    return answer_request(warehouse, options.request, options.rollups, options.aliases)


def _import(warehouse: Warehouse, options: Namespace) -> None:
    import_warehouse(warehouse, TableStore(warehouse.spark, options.target))


def _load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    submissions = read_parquet(warehouse.spark, options.submissions, SUBMISSIONS)
    return load_week(
        warehouse.spark, warehouse, options.target, options.date, submissions
    )


def _rebuild(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return rebuild_warehouse(warehouse.spark, warehouse, options.target, options.date)


def _programmes(warehouse: Warehouse, options: Namespace) -> DataFrame:
    programmes = read_parquet(warehouse.spark, options.list, PROGRAMME_LIST)
    return load_programmes(warehouse, programmes, options.target, options.date)


def _wages(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return load_wages(
        warehouse,
        read_parquet(warehouse.spark, options.list, WAGE_LIST),
        options.target,
    )


def _refresh(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return refresh_rollups(
        warehouse, options.target, force=options.force, incremental=options.incremental
    )


def _drift(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return rollup_drift(warehouse, options.rollups)


def _answer(warehouse: Warehouse, options: Namespace) -> DataFrame:
    query_args = (options.rollup, options.measures, options.by, options.week)
    return query_authorized_rollup(
        warehouse, options.rollups, options.grants, options.principal, *query_args
    )


def _serve(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return refresh_serving_copy(warehouse, options.target)


def _bucket(warehouse: Warehouse, options: Namespace) -> None:
    publish_bucketed_copy(warehouse, options.target, options.buckets)


def _compare(warehouse: Warehouse, options: Namespace) -> DataFrame:
    return compare_warehouses(
        warehouse, open_warehouse(warehouse.spark, options.rebuilt)
    )


def _follow(warehouse: Warehouse, options: Namespace) -> DataFrame:
    view = LIVE_VIEWS[options.view](warehouse, options.target)
    stream = read_file_stream(warehouse.spark, options.arrivals, view.feeds_on)
    if not options.every:
        return view.catch_up(stream)
    view.follow(stream, {"processingTime": options.every})
    warehouse.spark.streams.awaitAnyTermination()
    return view.read()


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gradmart", description=gradmart.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs = subparsers.add_parser(
        "jobs", help="list the ready-made jobs, or describe one"
    )
    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")

    def add_cmd(name: str, handler: Callable, summary: str) -> ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.set_defaults(action=handler, connection={})
        cmd.add_argument(
            "source",
            help="the warehouse: a folder of Parquet tables, a table store or a JDBC URL",
        )
        cmd.add_argument(
            "--connection",
            type=_json_file,
            help="JSON file of JDBC properties, table_names, slices",
        )
        cmd.add_argument(
            "--layout",
            type=_json_file,
            help="JSON file of an export's table_names and column_names",
        )
        cmd.add_argument(
            "--split-questionnaire",
            action="store_true",
            help="options and indicators are 4 tables",
        )
        cmd.add_argument(
            "--policy",
            type=_json_file,
            default={},
            help="JSON file of code lists and thresholds",
        )
        cmd.add_argument(
            "--out",
            help="write the whole result to this new Parquet folder instead of previewing it",
        )
        return cmd

    run = add_cmd("run", _run, "run a ready-made job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from `gradmart jobs`"
    )
    run.add_argument("--target", help="where a job that stores tables keeps them")
    run.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        help='text, numbers and lists, as {"year": "2025"}',
    )

    request = add_cmd("request", _request, "answer a dashboard request")
    request.add_argument(
        "request",
        type=_json_file,
        help="JSON file of measures, dimensions, filters and order",
    )
    request.add_argument(
        "--rollups", help="folder of stored rollups to answer from where possible"
    )
    request.add_argument(
        "--aliases",
        type=_json_file,
        help="JSON file of the dashboard's own names for tables",
    )
    request.add_argument(
        "--principal", help="answer from the facts that this caller may see"
    )
    request.add_argument(
        "--grants",
        type=_json_file,
        help="JSON file of each principal's [column, value] pairs",
    )

    add_cmd("import", _import, "copy a warehouse into a table store").add_argument(
        "--target", required=True
    )

    load = add_cmd("load", _load, "load a week of submissions as a new snapshot")
    load.add_argument(
        "--target",
        required=True,
        help="the table store to load into; may be the source itself",
    )
    load.add_argument("--submissions", required=True, help="Parquet file or folder")
    load.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the snapshot's date, as 2026-02-09",
    )

    rebuild = add_cmd(
        "rebuild", _rebuild, "build every table anew from the history of submissions"
    )
    rebuild.add_argument("--target", required=True, help="the table store to build")
    rebuild.add_argument(
        "--date",
        action="append",
        default=[],
        type=date.fromisoformat,
        help="a further load date",
    )

    programmes = add_cmd(
        "programmes",
        _programmes,
        "update the programmes from the registrar's complete list",
    )
    programmes.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="when the changes take effect",
    )
    for master_data in (
        programmes,
        add_cmd("wages", _wages, "add new and revised minimum wages"),
    ):
        master_data.add_argument("--list", required=True, help="Parquet file or folder")
        master_data.add_argument(
            "--target", required=True, help="the table store to update"
        )

    refresh = add_cmd(
        "refresh", _refresh, "bring the rollups that are missing or stale up to date"
    )
    refresh.add_argument("--target", required=True, help="the folder of the rollups")
    mode = refresh.add_mutually_exclusive_group()
    mode.add_argument(
        "--force",
        action="store_true",
        help="rebuild all, as after a change to a dimension",
    )
    mode.add_argument(
        "--incremental",
        action="store_true",
        help="write only the weeks whose facts or labels changed",
    )

    drift = add_cmd(
        "drift",
        _drift,
        "list where late rows, corrections or renames have outdated the rollups",
    )
    drift.add_argument("--rollups", required=True, help="the folder of the rollups")

    answer = add_cmd(
        "answer",
        _answer,
        "answer a caller who may see only some programmes from a stored rollup",
    )
    answer.add_argument("rollup", choices=ROLLUPS_BY_NAME)
    answer.add_argument("--rollups", required=True, help="the folder of the rollups")
    answer.add_argument("--principal", required=True)
    answer.add_argument(
        "--grants",
        required=True,
        type=_json_file,
        help="JSON file of [column, value] pairs",
    )
    answer.add_argument("--measures", required=True, nargs="+")
    answer.add_argument("--by", nargs="*", default=[], help="members to group by")
    answer.add_argument("--week", help="as 2026-W06; by default all weeks")

    publish = add_cmd(
        "publish",
        _serve,
        "bring the copy whose facts carry cohort and funding up to date",
    )
    bucket = add_cmd(
        "bucket", _bucket, "bring the copy that is bucketed by graduate up to date"
    )
    bucket.add_argument(
        "--buckets", type=int, help="by default as before, or by the size of the tables"
    )
    for subparser in (publish, bucket):
        subparser.add_argument("--target", required=True, help="the folder of the copy")

    compare = add_cmd(
        "compare",
        _compare,
        "list the facts in which a rebuilt warehouse differs, whatever its keys",
    )
    compare.add_argument("rebuilt", help="a folder of Parquet tables or a table store")

    follow = add_cmd(
        "follow", _follow, "bring a live view up to date with arriving files"
    )
    follow.add_argument("view", choices=LIVE_VIEWS)
    follow.add_argument(
        "--arrivals", required=True, help="the folder in which Parquet files arrive"
    )
    follow.add_argument("--target", required=True, help="the folder of the live views")
    follow.add_argument(
        "--every",
        help="keep running at this interval, as '1 minute'; by default catch up and stop",
    )
    return parser
