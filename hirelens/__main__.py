"""Command line: ``python -m hirelens list``, ``run JOB FOLDER``, ``dashboard FOLDER OUTPUT``,
``fetch FOLDER SERVICE LANDING``, ``load FOLDER URL``, ``report FOLDER SERVICE OUTPUT URL`` or ``stream KIND ...``.

``FOLDER`` holds the tables as ``<name>.parquet``.  ``run`` prints the first
rows, or writes the whole result with ``--out`` (Parquet, CSV or JSON).
Jobs that write tables need ``spark.checkpoint.dir`` (``--checkpoint-dir``)
pointing at storage every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from hirelens.functions.filters import FILTER_COLUMNS, JobFilter
from hirelens.plans import jobs, pipelines
from hirelens.session import build_session
from hirelens.sources import ingest, jdbc
from hirelens.streaming import closings
from hirelens.streaming import jobs as streams
from hirelens.tables import JobTables, read_table

STREAMS = {"ads": streams.start_ads_stream, "mentions": streams.start_mentions_stream, "closings": closings.start_closings_stream}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _add_filters(parser: argparse.ArgumentParser) -> None:
    for name in FILTER_COLUMNS:
        parser.add_argument(f"--{name.replace('_', '-')}", default=None, help=f"only ads with this {name.replace('_', ' ')}")


def _options(parser: argparse.ArgumentParser, job, chosen: dict[str, str], output: str | None) -> dict:
    """The job's arguments for the given filters and output; one that it doesn't take is an error."""
    takes = inspect.signature(job).parameters
    options = {"job_filter": JobFilter(**chosen)} if chosen and "job_filter" in takes else dict(chosen)
    if output:
        options["output"] = output
    if unknown := set(options) - set(takes):
        parser.error(f"{job.__name__} takes no {', '.join(sorted(unknown))}")
    return options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding the tables as <name>.parquet")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and job output")
    run.add_argument("--out", default=None, help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--output", default=None, help="where a job that writes tables keeps them")
    _add_filters(run)
    raw = sub.add_parser("dashboard", help="build the tables from response files and show the dashboard")
    raw.add_argument("folder", help="folder of job_ads_*.json response files")
    raw.add_argument("output", help="where the tables are kept")
    raw.add_argument("--master", default=None)
    raw.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    _add_filters(raw)
    fetch = sub.add_parser("fetch", help="fetch the ads of all active search terms and land the responses")
    load = sub.add_parser("load", help="replace the tables of a database with the published ones")
    report = sub.add_parser("report", help="search, build and publish the tables, load the database and show its reports")
    for command in (fetch, load, report):
        command.add_argument("folder", help="folder holding the tables as <name>.parquet; searches need only search_terms")
    for command in (fetch, report):
        command.add_argument("service", help="address of the job-search service, or a folder of recorded listings")
    fetch.add_argument("output", help="where responses are landed")
    report.add_argument("output", help="where responses and tables are kept")
    for command in (fetch, report):
        command.add_argument("--fetched-at", default=None, help="time of the run; repeat it to go on with a run that stopped")
    for command in (load, report):
        command.add_argument("url", help="JDBC address of the database")
        command.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="connection property such as driver, user or password")
    for command in (fetch, load, report):
        command.add_argument("--master", default=None)
        command.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    stream = sub.add_parser("stream", help="keep a table current while responses land")
    stream.add_argument("kind", choices=sorted(STREAMS))
    stream.add_argument("landing", help="folder where search_pages Parquet files land")
    stream.add_argument("output", help="folder of the maintained tables")
    stream.add_argument("checkpoint", help="stream checkpoint folder on shared storage")
    stream.add_argument("--master", default=None)
    stream.add_argument("--interval", default="1 minute", help="trigger interval")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return

    if args.command == "stream":
        spark = build_session(args.master)
        pages = streams.read_pages_stream(spark, args.landing, max_files_per_trigger=args.max_files_per_trigger)
        STREAMS[args.kind](pages, args.output, args.checkpoint, available_now=args.once, interval=args.interval).wait()
        return

    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command in ("fetch", "report"):
        terms = read_table(spark, args.folder, "search_terms")
        fetched_at = args.fetched_at or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    if args.command in ("load", "report"):
        properties = dict(entry.split("=", 1) for entry in args.property)
    if args.command == "fetch":
        ingest.fetch_all_pages(spark, terms, args.service, args.output, fetched_at).groupBy("term_id").count().orderBy("term_id").show(1000)
        return
    if args.command == "load":
        jdbc.load_tables_jdbc(spark, JobTables.load(spark, args.folder).as_dict(), args.url, properties).show()
        return
    if args.command == "report":
        pipelines.search_to_reports(spark, terms, args.service, args.output, args.url, fetched_at, properties).show(1000, truncate=False)
        return
    chosen = {name: getattr(args, name) for name in FILTER_COLUMNS if getattr(args, name) is not None}
    if args.command == "dashboard":
        pipelines.raw_files_to_dashboard(spark, args.folder, args.output, JobFilter(**chosen)).show(1000, truncate=False)
        return
    job = getattr(jobs, args.job)
    result = job(spark, args.folder, **_options(parser, job, chosen, args.output))
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
