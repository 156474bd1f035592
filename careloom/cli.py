"""Run the clinic's reporting and back-office jobs on Spark."""

import argparse
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from careloom import Chart, Warehouse, build_session
from careloom.functions.tags import TaggedField
from careloom.operators.rates import rate_by_group, with_rate
from careloom.plans.billing.loading import load_charge_files
from careloom.plans.coverage.correction import correct_payers
from careloom.plans.diagnoses.tables import update_registry
from careloom.plans.eligibility.reports import outreach_report
from careloom.plans.eligibility.settings import (
    POVERTY_GUIDELINES,
    EligibilitySettings,
    IncomeSchedule,
)
from careloom.plans.identity.merging import merge_patient_records
from careloom.plans.labs import job as labs
from careloom.plans.labs.claims import export_claims
from careloom.plans.labs.settings import LabSettings
from careloom.plans.measure.job import run_screening_measure
from careloom.plans.measure.remission import run_remission_measure
from careloom.plans.measure.settings import MeasureSettings
from careloom.plans.medications.supply import with_days_supply
from careloom.plans.notes.fields import with_tagged_fields
from careloom.plans.panels.job import require_listed_as_provider, run_panel_transfer
from careloom.plans.panels.settings import TransferSettings
from careloom.plans.quality.preparing import ChartLayout, prepare_with_totals
from careloom.plans.quality.refreshing import refresh_chart
from careloom.plans.standard import discover_standard_runs
from careloom.sources.delimited import write_delimited
from careloom.sources.warehouse import ConcurrentRunError
from careloom.streaming.billing import raise_unbilled_alerts, update_daily_totals
from careloom.streaming.labs import bill_arriving_tests
from careloom.streaming.panels import update_panel_sizes
from careloom.streaming.runner import read_source_stream
from careloom.streaming.screenings import (
    match_follow_up_bookings,
    update_screening_status,
)

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATETIME_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"}
_STREAM_NAMES = (
    "lab-billing",
    "daily-totals",
    "unbilled-alerts",
    "screening-status",
    "follow-up-bookings",
    "panel-sizes",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a message and non-zero status on invalid settings or tables."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, ConcurrentRunError, ValueError) as error:
        raise SystemExit(f"careloom: {error}") from error


def _run_prepare(spark: SparkSession, options: Namespace) -> None:
    """Clean, cast and store the event tables, for other commands to read with --prepared."""
    if (options.period is None) != (options.buckets is None):
        raise ValueError("give both --period and --buckets, or neither")
    warehouse = _get_warehouse(spark, options)
    layout = options.period and ChartLayout(options.period, options.buckets)
    totals_df = prepare_with_totals(_load_chart(spark, options), warehouse, layout)
    totals_df.groupBy("table_name").sum("stored_rows", "source_rows").show()


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the partitions of the prepared event tables whose source data has changed."""
    changes_df = refresh_chart(
        _load_chart(spark, options), _get_warehouse(spark, options), options.since
    )
    changes_df.groupBy("table_name", "change").count().withColumnRenamed(
        "count", "days"
    ).show()


def _run_screening_measure(spark: SparkSession, options: Namespace) -> None:
    """Compute the depression screening measure and write it to the detail table."""
    settings = MeasureSettings(
        options.period_start, options.run_time, options.report_year, options.report_type
    )
    detail_df = run_screening_measure(
        _load_chart(spark, options), _get_warehouse(spark, options), settings
    )
    detail_df.groupBy("measure_details").count().show(truncate=False)


def _run_remission_measure(spark: SparkSession, options: Namespace) -> None:
    """Compute the depression remission measure and write it to the detail table."""
    chart = _load_chart(spark, options)
    warehouse = _get_warehouse(spark, options)
    period = options.first_day, options.last_day
    detail_df = run_remission_measure(
        chart, warehouse, period, options.report_year, options.run_time
    )
    detail_df.groupBy("measure_details").count().show()


def _run_eligibility(spark: SparkSession, options: Namespace) -> None:
    """Write the safety-net outreach report, in calling order."""
    settings = EligibilitySettings(
        options.first_day,
        options.last_day,
        options.run_time.date(),
        IncomeSchedule(tuple(options.income_limits), options.per_extra_member),
        location_id=options.location,
    )
    _write_output(outreach_report(_load_chart(spark, options), settings), options)


def _run_lab_billing(spark: SparkSession, options: Namespace) -> None:
    """Create procedures and pending charges from collected lab tests."""
    chart = _load_chart(spark, options)
    warehouse = _get_warehouse(spark, options)
    settings = _build_lab_settings(options)
    if options.catch_up_from is None:
        billing_lines_df = labs.run_lab_billing(chart, warehouse, settings)
    else:
        billing_lines_df = labs.catch_up(
            chart, warehouse, settings, options.catch_up_from
        )
    billing_lines_df.groupBy("error", "charged").count().show()


def _run_lab_merge(spark: SparkSession, options: Namespace) -> None:
    """Write the procedures, encounters and lab queue with all billing runs applied."""
    tables = ("patient_procedure", "patient_encounter", "lab_order_tests")
    labs.merge_billing(
        _load_chart(spark, options), _get_warehouse(spark, options), *tables
    )


def _run_lab_ledger(spark: SparkSession, options: Namespace) -> None:
    """Write a ledger of what each billing run logged, posted and charged."""
    _write_output(labs.run_ledger(_get_warehouse(spark, options)), options)


def _run_lab_claims(spark: SparkSession, options: Namespace) -> None:
    """Export a day's pending lab charges as claims, and list the export directories."""
    print(*export_claims(_get_warehouse(spark, options), options.service_day), sep="\n")


def _run_correct_payers(spark: SparkSession, options: Namespace) -> None:
    """Correct each visit's payer from the coverage in effect, and queue it for rebilling."""
    chart = _load_chart(spark, options)
    warehouse = _get_warehouse(spark, options)
    current_chart = chart if options.fresh_source else chart.updated_from(warehouse)
    correct_payers(current_chart, warehouse, options.run_time).groupBy(
        "finding"
    ).count().show()


def _run_merge_patients(spark: SparkSession, options: Namespace) -> None:
    """Merge duplicate person records, and reassign their rows to the surviving record."""
    chart = _load_chart(spark, options)
    warehouse = _get_warehouse(spark, options)
    current_chart = chart if options.fresh_source else chart.updated_from(warehouse)
    for table, row_count in merge_patient_records(current_chart, warehouse).items():
        print(f"{table}: {row_count} rows moved")


def _run_panel_transfer(spark: SparkSession, options: Namespace) -> None:
    """Transfer patients between primary-care providers, preserving assignment history."""
    chart = _load_chart(spark, options)
    warehouse = _get_warehouse(spark, options)
    settings = TransferSettings(
        options.run_time,
        options.old_provider,
        options.new_provider,
        options.location,
        options.percent,
        options.stop_date,
        options.keep_unassigned,
        options.run_id,
    )
    if options.new_provider is not None:
        require_listed_as_provider(chart, options.new_provider)
    current_chart = chart if options.fresh_source else chart.updated_from(warehouse)
    run_panel_transfer(current_chart, warehouse, settings).counts.show()


def _run_days_supply(spark: SparkSession, options: Namespace) -> None:
    """Write every prescription with its days of supply."""
    chart = _load_chart(spark, options)
    _write_output(with_days_supply(chart["patient_medication"], chart), options)


def _run_rate(spark: SparkSession, options: Namespace) -> None:
    """Write a table with one column as a percentage of another, per row or per group."""
    df = spark.read.parquet(options.table)
    rate_args = options.numerator, options.denominator, options.symbol
    rates_df = (
        rate_by_group(df, options.by, *rate_args)
        if options.by
        else with_rate(df, *rate_args)
    )
    _write_output(rates_df, options)


def _run_tags(spark: SparkSession, options: Namespace) -> None:
    """Write a table with each tagged field of a text column extracted into its own column."""
    df = spark.read.parquet(options.table)
    _write_output(with_tagged_fields(df, options.text, options.fields), options)


def _run_load_charges(spark: SparkSession, options: Namespace) -> None:
    """Load delimited charge extracts, quarantining invalid rows."""
    line_separator = "\r\n" if options.crlf else "\n"
    load_charge_files(
        options.files, _get_warehouse(spark, options), options.delimiter, line_separator
    )


def _run_registry(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of procedures and charges into the diagnosis registry."""
    update_registry(_load_chart(spark, options), _get_warehouse(spark, options))


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files added to <inbox>/<table> since the stream last ran."""
    chart = _load_chart(spark, options)
    warehouse = _get_warehouse(spark, options)
    run_time = options.run_time

    def read_stream(table: str) -> DataFrame:
        return read_source_stream(
            spark, f"{options.inbox}/{table}", table, options.files_per_batch
        )

    match options.name:
        case "lab-billing":
            bill_arriving_tests(
                read_stream("lab_order_tests"),
                chart,
                warehouse,
                _build_lab_settings(options),
            )
        case "daily-totals":
            update_daily_totals(read_stream("charges"), warehouse)
        case "unbilled-alerts":
            streams = read_stream("patient_procedure"), read_stream("charges")
            raise_unbilled_alerts(*streams, warehouse, run_time, options.complete_until)
        case "screening-status":
            update_screening_status(
                read_stream("patient_encounter"), warehouse, run_time
            )
        case "follow-up-bookings":
            streams = read_stream("patient_encounter"), read_stream("appointments")
            match_follow_up_bookings(*streams, chart, warehouse, run_time)
        case "panel-sizes":
            update_panel_sizes(read_stream("patient_provider"), warehouse)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table's small appends, and list the directories that are no longer used."""
    warehouse = _get_warehouse(spark, options)
    warehouse.compact()
    print(*warehouse.unused_folders(), sep="\n")


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Write the result of one of the standard runs."""
    _write_output(
        discover_standard_runs()[options.name](spark, options.source), options
    )


def _load_chart(spark: SparkSession, options: Namespace) -> Chart:
    loader = Chart.from_catalog if options.database else Chart.from_folder
    chart = loader(spark, options.database or options.source)
    return (
        chart.prepared_in(Warehouse(spark, options.prepared))
        if options.prepared
        else chart
    )


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _build_lab_settings(options: Namespace) -> LabSettings:
    return LabSettings(
        options.run_time,
        options.day_offset,
        options.location,
        options.dry_run,
        options.logging,
    )


def _write_output(df: DataFrame, options: Namespace) -> None:
    if options.format == "csv":
        write_delimited(df, options.output)
    else:
        df.write.parquet(options.output)


def _parse_tagged_fields(text: str) -> dict[str, TaggedField]:
    return {name: TaggedField(**field) for name, field in json.loads(text).items()}


def _build_parser() -> ArgumentParser:
    source_args, warehouse_args, time_args, output_args, lab_args, rewrite_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    source_args.add_argument(
        "--prepared", help="warehouse with the event tables that prepare stored"
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the output tables"
    )
    time_args.add_argument(
        "--run-time",
        required=True,
        help="the time that counts as now",
        **_DATETIME_ARG_OPTIONS,
    )
    output_args.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    output_args.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    add_lab_arg = lab_args.add_argument_group("lab billing").add_argument
    add_lab_arg("--day-offset", type=int, default=0, help="-1 bills yesterday's tests")
    add_lab_arg("--location", help="default: all")
    add_lab_arg(
        "--dry-run",
        action="store_true",
        help="post nothing, and only write the audit log",
    )
    add_lab_arg("--logging", action=argparse.BooleanOptionalAction, default=True)
    rewrite_args.add_argument(
        "--fresh-source",
        action="store_true",
        help="the source holds all earlier runs' changes",
    )

    parser = ArgumentParser(prog="careloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_arg = add_command(
        "prepare", _run_prepare, source_args, warehouse_args
    ).add_argument
    add_arg(
        "--period", choices=("day", "month", "year"), help="default: chosen by size"
    )
    add_arg("--buckets", type=int, help="files in each period; default: chosen by size")

    add_arg = add_command(
        "refresh", _run_refresh, source_args, warehouse_args
    ).add_argument
    add_arg(
        "--since",
        help="leave earlier periods and undated rows as they are",
        **_DATE_ARG_OPTIONS,
    )

    add_arg = add_command(
        "measure", _run_screening_measure, source_args, warehouse_args, time_args
    ).add_argument
    add_arg("--period-start", required=True, **_DATE_ARG_OPTIONS)
    add_arg("--report-year", type=int, help="default: the year of the period start")
    add_arg("--report-type", help="default: fqhc")

    add_arg = add_command(
        "remission", _run_remission_measure, source_args, warehouse_args, time_args
    ).add_argument
    add_arg(
        "--first-day",
        required=True,
        help="first day of the index period",
        **_DATE_ARG_OPTIONS,
    )
    add_arg(
        "--last-day",
        required=True,
        help="last day of the index period",
        **_DATE_ARG_OPTIONS,
    )
    add_arg("--report-year", required=True, type=int)

    add_arg = add_command(
        "eligibility", _run_eligibility, source_args, time_args, output_args
    ).add_argument
    add_arg(
        "--first-day", required=True, help="first appointment day", **_DATE_ARG_OPTIONS
    )
    add_arg(
        "--last-day", required=True, help="last appointment day", **_DATE_ARG_OPTIONS
    )
    add_arg("--income-limits", type=int, nargs="+", default=POVERTY_GUIDELINES.limits)
    add_arg("--per-extra-member", type=int, default=POVERTY_GUIDELINES.per_extra_member)
    add_arg("--location", help="default: all")

    add_arg = add_command(
        "lab-billing",
        _run_lab_billing,
        source_args,
        warehouse_args,
        time_args,
        lab_args,
    ).add_argument
    add_arg(
        "--catch-up-from",
        type=int,
        metavar="OFFSET",
        help="bill every day from this one on",
    )

    add_arg = add_command("lab-claims", _run_lab_claims, warehouse_args).add_argument
    add_arg("--service-day", required=True, **_DATE_ARG_OPTIONS)

    add_command("lab-merge", _run_lab_merge, source_args, warehouse_args)
    add_command("lab-ledger", _run_lab_ledger, warehouse_args, output_args)
    add_command(
        "correct-payers",
        _run_correct_payers,
        source_args,
        warehouse_args,
        time_args,
        rewrite_args,
    )
    add_command(
        "merge-patients", _run_merge_patients, source_args, warehouse_args, rewrite_args
    )

    transfer_parser = add_command(
        "panel-transfer",
        _run_panel_transfer,
        source_args,
        warehouse_args,
        time_args,
        rewrite_args,
    )
    add_arg = transfer_parser.add_argument
    add_arg("--old-provider", help="default: every provider")
    add_arg("--new-provider", help="default: the provider whom each patient last saw")
    add_arg("--location", help="move only patients last seen here")
    add_arg("--percent", type=float, default=100)
    add_arg(
        "--stop-date",
        help="move only patients seen after this day",
        **_DATE_ARG_OPTIONS,
    )
    add_arg(
        "--keep-unassigned", action="store_true", help="leave nobody without a provider"
    )
    add_arg(
        "--run-id", help="needed to make the same transfer a second time on one day"
    )

    add_command("days-supply", _run_days_supply, source_args, output_args)

    add_arg = add_command("rate", _run_rate, output_args).add_argument
    add_arg("table", help="a Parquet file or folder")
    add_arg("numerator")
    add_arg("denominator")
    add_arg("--by", nargs="+", help="columns to group by")
    add_arg("--symbol", action="store_true", help="end the text in a percent sign")

    add_arg = add_command("tags", _run_tags, output_args).add_argument
    add_arg("table", help="a Parquet file or folder")
    add_arg("text", help="the column that holds the text")
    add_arg(
        "fields",
        type=_parse_tagged_fields,
        help='as in {"bp": {"start_tag": "<bp>", ...}}',
    )

    add_arg = add_command(
        "load-charges", _run_load_charges, warehouse_args
    ).add_argument
    add_arg("files", help="a folder of delimited files, each with a header")
    add_arg("--delimiter", default=",")
    add_arg("--crlf", action="store_true", help="lines end in CR LF")

    add_command("registry", _run_registry, source_args, warehouse_args)

    add_arg = add_command(
        "stream", _run_stream, source_args, warehouse_args, time_args, lab_args
    ).add_argument
    add_arg("name", choices=_STREAM_NAMES)
    add_arg(
        "--inbox",
        required=True,
        help="folder with one folder of arriving files per table",
    )
    add_arg("--files-per-batch", type=int, help="default: all that have arrived")
    add_arg(
        "--complete-until",
        help="for alerts: all earlier charges have arrived",
        **_DATETIME_ARG_OPTIONS,
    )

    add_command("compact", _run_compact, warehouse_args)

    report_parser = add_command("report", _run_report, output_args)
    report_parser.add_argument("name", choices=discover_standard_runs(), metavar="NAME")
    report_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in discover_standard_runs().items()
    )
    return parser
