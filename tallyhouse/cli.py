"""Build, check and report on a sales warehouse. Folders may be on any file system that Spark can reach."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import all_queries
from tallyhouse.changes.branch_orders import load_branch_orders
from tallyhouse.changes.incremental import load_order_changes
from tallyhouse.changes.sync import Feeds, sync_star
from tallyhouse.plans.legacy import legacy_star
from tallyhouse.plans.refresh import Rebuild
from tallyhouse.plans.star import build_star, control_totals, load_star, write_csv_star
from tallyhouse.plans.validation import InvalidStarError, validate_star
from tallyhouse.plans.view import sales_view
from tallyhouse.reports import selection
from tallyhouse.reports.browsing import PAGE_SIZE, get_listing_page, load_filter_options
from tallyhouse.reports.detail import export_detail
from tallyhouse.reports.pack import report_pack
from tallyhouse.reports.selection import FilterChoice, Selection
from tallyhouse.session import get_session
from tallyhouse.sources.extracts import (
    Extracts,
    read_extracts,
    read_staging,
    read_table,
)
from tallyhouse.sources.order_files import (
    REJECTED_TABLE,
    ingest_order_files,
    read_order_files,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.io import BYTES_PER_BATCH
from tallyhouse.streaming.jobs import JOBS, start_job

_MAX_DISPLAY_ROWS = 200
_OUTPUT_HELP = f"write all rows to this new Parquet folder, instead of showing the first {_MAX_DISPLAY_ROWS}"


def _read_extracts(spark: SparkSession, options: Namespace) -> Extracts:
    if options.source_format == "parquet":
        return read_extracts(spark, options.extracts)
    return read_staging(
        spark, options.extracts, line_breaks=options.source_format == "csv"
    )


def _build_selection(options: Namespace) -> Selection:
    return Selection._make(getattr(options, name) for name in Selection._fields)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the star from the extracts, and show its control totals."""
    Rebuild(_read_extracts(spark, options), options.star, options.run_id).publish()
    _write_or_show(control_totals(load_star(spark, options.star)))


def _refresh_csv(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the star as CSV for other tools, and show its control totals."""
    build = legacy_star if options.legacy_lookup else build_star
    write_csv_star(build(_read_extracts(spark, options)), options.star)
    _write_or_show(control_totals(load_star(spark, options.star)))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Rebuild and validate the star, and publish only the tables that changed."""
    changed_tables = Rebuild(
        _read_extracts(spark, options), options.star, options.run_id
    ).publish_if_changed()
    print(f"published: {', '.join(sorted(changed_tables)) or 'nothing'}")


def _load_changes(spark: SparkSession, options: Namespace) -> None:
    """Apply a Parquet table of order changes to the star, keeping its keys."""
    load_order_changes(
        spark.read.parquet(options.changes),
        _read_extracts(spark, options),
        options.star,
    )


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Load what the order, fulfillment and customer feeds have received since the last run into the star."""
    feeds = (
        read_table(spark, options.feeds, f"erp_{name}_changes")
        for name in ("order", "fulfillment", "customer")
    )
    sync_star(
        _read_extracts(spark, options), Feeds(*feeds), options.star, options.cutoff
    )


def _load_files(spark: SparkSession, options: Namespace) -> None:
    """Add the lines of delivered CSV order files to the star, and show the account of each file."""
    _write_or_show(
        load_branch_orders(
            read_order_files(spark, options.files),
            _read_extracts(spark, options),
            options.star,
        )
    )


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Show every check on the star, and fail if a blocking one does."""
    checks = materialize(validate_star(load_star(spark, options.star)))
    _write_or_show(checks.orderBy("check_name"))
    if not checks.filter("blocking AND NOT passed").isEmpty():
        raise InvalidStarError("the star fails a blocking check")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Answer the report page from the star."""
    page = report_pack(
        spark,
        options.star,
        _build_selection(options),
        options.metric,
        options.dimension,
        options.top,
    )
    _write_or_show(page.orderBy("report_name", "row_no"), options.output)


def _options(spark: SparkSession, options: Namespace) -> None:
    """List the values that the filters of the star offer."""
    _write_or_show(
        load_filter_options(spark, options.star).orderBy("field_name", "row_no"),
        options.output,
    )


def _lines(spark: SparkSession, options: Namespace) -> None:
    """List a range of the selected lines of the star, in date order."""
    _write_or_show(
        get_listing_page(spark, options.star, _build_selection(options), *options.rows),
        options.output,
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the selected lines of the star as CSV."""
    export_detail(
        sales_view(load_star(spark, options.star)),
        options.folder,
        _build_selection(options),
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of delivered CSV order files, and show those that were set aside."""
    ingest_order_files(read_order_files(spark, options.files), options.folder)
    _write_or_show(
        TableStore(spark, options.folder).read(REJECTED_TABLE).drop("content")
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a folder of Parquet tables, continuing where it last stopped."""
    start_job(
        spark,
        options.name,
        options.data,
        options.folder,
        options.every,
        options.batch_bytes,
    ).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a folder's tables, and list the data folders that are no longer used."""
    store = TableStore(spark, options.folder)
    for name in [name for name, table in store.tables.items() if len(table.paths) > 1]:
        store.compact(name)
    store.publish()
    print(*store.unused_folders(), sep="\n")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(all_queries()[options.name](spark, options.data), options.output)


def _add_build_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("extracts", help="the folder with the four extracts")
    parser.add_argument("star", help="the folder of the star")
    parser.add_argument(
        "--source-format",
        choices=("csv", "single-line-csv", "parquet"),
        default="csv",
        help="single-line-csv promises that no field holds a line break, which saves a shuffle of the text",
    )


def _add_selection_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("star", help="the folder of the star")
    for name in Selection._fields:
        parser.add_argument(
            f"--{name}",
            nargs="*",
            type=int if name == "years" else str,
            default=FilterChoice.ALL_OPTIONS,
            help="default: all known values; given without values, lines that have none count too",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for rebuild in (add_command("refresh", _refresh), add_command("publish", _publish)):
        _add_build_arguments(rebuild)
        rebuild.add_argument(
            "--run-id", help="repeat the id of a stopped run to continue it"
        )

    refresh_csv = add_command("refresh-csv", _refresh_csv)
    _add_build_arguments(refresh_csv)
    refresh_csv.add_argument(
        "--legacy-lookup",
        action="store_true",
        help="find keys by bare id, multiplying lines",
    )

    load_changes = add_command("load-changes", _load_changes)
    load_changes.add_argument("changes", help="the Parquet table of order changes")
    _add_build_arguments(load_changes)

    sync = add_command("sync", _sync)
    sync.add_argument(
        "feeds", help="the folder with the three Parquet tables of changes"
    )
    _add_build_arguments(sync)
    sync.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="load only what was received before this time",
    )

    load_files = add_command("load-files", _load_files)
    load_files.add_argument("files", help="the folder with the delivered files")
    _add_build_arguments(load_files)

    add_command("validate", _validate).add_argument(
        "star", help="the folder of the star"
    )

    report = add_command("report", _report)
    _add_selection_arguments(report)
    report.add_argument(
        "--metric", choices=selection.METRICS, default=selection.DEFAULT_METRIC
    )
    report.add_argument(
        "--dimension", choices=selection.DIMENSIONS, default=selection.DEFAULT_DIMENSION
    )
    report.add_argument(
        "--top",
        type=int,
        default=selection.DEFAULT_TOP_N,
        help="the length of the top lists",
    )
    report.add_argument("--output", help=_OUTPUT_HELP)

    filter_options = add_command("options", _options)
    filter_options.add_argument("star", help="the folder of the star")
    filter_options.add_argument("--output", help=_OUTPUT_HELP)

    lines = add_command("lines", _lines)
    _add_selection_arguments(lines)
    lines.add_argument(
        "--rows", nargs=2, type=int, default=(1, PAGE_SIZE), metavar=("FIRST", "LAST")
    )
    lines.add_argument("--output", help=_OUTPUT_HELP)

    export = add_command("export", _export)
    _add_selection_arguments(export)
    export.add_argument("folder", help="the folder to write sales_detail.csv to")

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("files", help="the folder with the delivered files")
    ingest.add_argument(
        "folder", help="the folder to store the orders and the rejected files in"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=JOBS)
    stream.add_argument("data", help="the folder with the Parquet tables")
    stream.add_argument("folder", help="the folder for the job's checkpoint and tables")
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="further files wait for later batches",
    )

    add_command("compact", _compact).add_argument(
        "folder", help="a folder of stored tables"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data", help="the folder with the Parquet tables")
    query.add_argument("--output", help=_OUTPUT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On missing or invalid input, print an error and return exit status 1."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(get_session(), options)
    except (FileNotFoundError, ValueError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0
