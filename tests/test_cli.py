"""End-to-end CLI tests, from argument parsing to output files."""

import csv
import json
import shutil

import pytest

from careloom.cli import main
from careloom.plans.labs import outputs
from careloom.plans.labs.queries import DRY_RUN_SETTINGS
from tests.building import make_df, collect_sorted_rows
from tests.comparing import data_folder
from tests.failing import reopen_warehouse


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a CLI runner that expands placeholders such as SOURCE into common options."""
    placeholders = {
        "SOURCE": ["--source", data_folder("sf0.001")],
        "WAREHOUSE": ["--warehouse", warehouse.folder],
        "NOW": ["--run-time", "2018-01-15T20:00"],
        "OUTPUT": ["--output", str(tmp_path / "output")],
    }

    def run_command(command: str, *extra_args: str) -> None:
        main(
            [
                *(
                    arg
                    for token in command.split()
                    for arg in placeholders.get(token, [token])
                ),
                *extra_args,
            ]
        )

    return run_command


def test_measure_accepts_custom_period_and_report_type(run, warehouse, capsys):
    run("measure SOURCE WAREHOUSE NOW --period-start 2016-01-01 --report-type Homeless")
    detail_df = reopen_warehouse(warehouse).read("quality_detail")
    assert set(collect_sorted_rows(detail_df, "uds_year", "uds_type")) == {
        ("2016", "homeless")
    }
    assert "measure_details" in capsys.readouterr().out


def test_outreach_report_files_are_sorted_by_position(run, tmp_path):
    date_options = "--first-day 2018-01-01 --last-day 2018-02-28"
    run(
        f"eligibility SOURCE NOW OUTPUT {date_options} --income-limits 900000 --format csv"
    )
    files = sorted((tmp_path / "output").glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(rows) > 1 and [int(row["position"]) for row in rows] == list(
        range(1, len(rows) + 1)
    )


def test_lab_dry_run_leaves_nothing_to_merge(run, warehouse):
    run("lab-billing SOURCE WAREHOUSE NOW --dry-run --catch-up-from -1")
    audit_log_df = reopen_warehouse(warehouse).read(outputs.AUDIT_LOG)
    assert {
        service_date.day
        for service_date, in collect_sorted_rows(audit_log_df, "service_date")
    } == {14, 15}
    with pytest.raises(SystemExit, match=outputs.ENCOUNTER_FLAGS):
        run("lab-merge SOURCE WAREHOUSE")


def test_panel_transfer_prints_counts_or_rejects_unknown_provider(run, capsys):
    with pytest.raises(SystemExit, match="no provider typo"):
        run("panel-transfer SOURCE WAREHOUSE NOW --new-provider typo")
    with pytest.raises(SystemExit, match="no provider"):
        run(
            f"panel-transfer SOURCE WAREHOUSE NOW --new-provider {DRY_RUN_SETTINGS.location_id}"
        )
    run("panel-transfer SOURCE WAREHOUSE NOW --keep-unassigned --percent 50")
    assert "persons_updated" in capsys.readouterr().out


def test_rate_command_accepts_arbitrary_table(run, spark, tmp_path):
    make_df(spark, "a string, b int", [("17", 54)]).write.parquet(f"{tmp_path}/in")
    run("rate OUTPUT --symbol", f"{tmp_path}/in", "a", "b")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output"), "percent_text"
    ) == [("31.48%",)]


def test_tags_command_extracts_fields_from_arbitrary_table(run, spark, tmp_path):
    make_df(spark, "page string", [("Dose: 5 mg",)]).write.parquet(f"{tmp_path}/in")
    fields_json = json.dumps({"dose": {"start_tag": "dose:", "remove_spaces": True}})
    run("tags OUTPUT", f"{tmp_path}/in", "page", fields_json)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/output"), "dose") == [
        ("5mg",)
    ]


def test_stream_command_ingests_inbox_files(run, warehouse, tmp_path):
    inbox = tmp_path / "inbox" / "patient_provider"
    inbox.mkdir(parents=True)
    shutil.copy(f"{data_folder('sf0.001')}/patient_provider.parquet", inbox)
    run("stream panel-sizes SOURCE WAREHOUSE NOW --inbox", str(inbox.parent))
    assert not reopen_warehouse(warehouse).read("panel_sizes").isEmpty()


def test_lab_stream_accepts_batch_options(run, warehouse, tmp_path):
    inbox = tmp_path / "inbox" / "lab_order_tests"
    inbox.mkdir(parents=True)
    shutil.copy(f"{data_folder('sf0.001')}/lab_order_tests.parquet", inbox)
    options = f"--day-offset -1 --location {DRY_RUN_SETTINGS.location_id} --dry-run --no-logging"
    run(f"stream lab-billing SOURCE WAREHOUSE NOW {options} --inbox", str(inbox.parent))
    audit_log_df = (
        reopen_warehouse(warehouse).read(outputs.AUDIT_LOG).dropna(subset="location_id")
    )
    assert set(collect_sorted_rows(audit_log_df, "service_date", "location_id")) == {
        (DRY_RUN_SETTINGS.service_date, DRY_RUN_SETTINGS.location_id)
    }
    assert not reopen_warehouse(warehouse).holds(outputs.PROCEDURES)


def test_report_runs_by_name_and_does_not_overwrite_output(run, spark, tmp_path):
    run("report days_supply SOURCE OUTPUT")
    assert "days_supply" in spark.read.parquet(f"{tmp_path}/output").columns
    with pytest.raises(SystemExit, match="already exists"):
        run("days-supply SOURCE OUTPUT")


def test_billing_payer_correction_and_claims_run_from_prepared_chart(
    run, warehouse, tmp_path, capsys
):
    run("prepare SOURCE --period year --buckets 1 --warehouse", f"{tmp_path}/prepared")
    assert "lab_order_tests" in capsys.readouterr().out
    run("lab-billing SOURCE WAREHOUSE NOW --prepared", f"{tmp_path}/prepared")
    run("correct-payers SOURCE WAREHOUSE NOW --prepared", f"{tmp_path}/prepared")
    assert "coverage_found" in capsys.readouterr().out
    run("lab-claims WAREHOUSE --service-day 2018-01-15")
    assert capsys.readouterr().out.split() == reopen_warehouse(warehouse).folders(
        "lab_claims"
    )
