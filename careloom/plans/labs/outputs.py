"""Lab billing output tables, each derived from the billing lines of a numbered run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from careloom.functions.codes import ZERO_GUID
from careloom.functions.days import format_date, timestamp_literal
from careloom.functions.numbers import MONEY_TOTAL_TYPE
from careloom.plans.labs.catalog import TEST_TYPE_KEY
from careloom.plans.labs.lines import DX_SLOTS
from careloom.plans.labs.settings import LabSettings
from careloom.plans.masters import (
    ENTERPRISE_ID,
    PRACTICE_ID,
    SOURCE_PRODUCT_ID,
    SYSTEM_USER,
)
from careloom.sources.layout import TableLayout
from careloom.sources.schemas import PROCEDURE_DIAGNOSIS_COLUMNS, SCHEMAS

PROCEDURES = "lab_procedures"
PENDING_CHARGES = "pending_charges"
ENCOUNTER_FLAGS = "lab_encounter_flags"
STAMPS = "lab_test_stamps"
QUARANTINE = "lab_quarantine"
AUDIT_LOG = "lab_audit_log"

# Layout for all outputs except encounter flags, so a run reads and rewrites only its own partition.
BY_SERVICE_DAY = TableLayout(partition_by="service_date")

# Audit log messages for error-free lines.
DRY_RUN_NOTE = "TEST RUN: No attempt to insert patient procedure and/or pending charge."
POSTED_NOTE = "Procedure posted."

# Log consumers expect this result code on every row. Use ``is_error`` to identify failures.
RESULT_CODE = 1

LINE_KEY = ("order_test_id", "line_nbr")


def procedures(lines: DataFrame, settings: LabSettings) -> DataFrame:
    """Build a chart procedure for each error-free line, regardless of who bills it."""
    return lines.filter(col("error").isNull()).select(
        *LINE_KEY,
        "uniq_id",
        "person_id",
        "enc_id",
        "provider_id",
        "location_id",
        "group_name",
        "service_item_id",
        "description",
        "service_date",
        col("service_item_id").alias("cpt4_code_id"),
        "modifier_1",
        "modifier_2",
        *DX_SLOTS,
        "dx_library",
        "place_of_service",
        lit(1).alias("units"),
        "amount",
        nullif("primary_payer_id", lit(ZERO_GUID)).alias("payer_id"),
        lit(ENTERPRISE_ID).alias("enterprise_id"),
        lit(PRACTICE_ID).alias("practice_id"),
        lit(SOURCE_PRODUCT_ID).alias("source_product_id"),
        lit(settings.rules.price_library).alias("service_item_lib_id"),
        lit(SYSTEM_USER).alias("created_by"),
        timestamp_literal(settings.run_time).alias("create_timestamp"),
        "run_nbr",
    )


def to_procedure_rows(posted: DataFrame) -> DataFrame:
    """Convert posted procedures to the ``patient_procedure`` schema."""
    dx_columns = dict.fromkeys(PROCEDURE_DIAGNOSIS_COLUMNS, lit(""))
    dx_columns |= dict(zip(PROCEDURE_DIAGNOSIS_COLUMNS, map(col, DX_SLOTS)))
    formatted_date = format_date(col("service_date"))
    converted = posted.withColumns(
        dx_columns | {"service_date": formatted_date, "delete_ind": lit("N")}
    )
    return converted.select(*SCHEMAS["patient_procedure"].names)


def pending_charges(lines: DataFrame, settings: LabSettings) -> DataFrame:
    """Build a billing system charge request for each procedure that the clinic bills."""
    return lines.filter("charged").select(
        lit(PRACTICE_ID).alias("practice_id"),
        "enc_id",
        "uniq_id",
        lit(SYSTEM_USER).alias("created_by"),
        timestamp_literal(settings.run_time).alias("create_timestamp"),
        lit(SYSTEM_USER).alias("modified_by"),
        timestamp_literal(settings.run_time).alias("modify_timestamp"),
        "service_date",
    )


def encounter_flags(lines: DataFrame) -> DataFrame:
    """Return the encounters to flag as billable, with the count and total of their new charges."""
    return (
        lines.filter("charged")
        .groupBy("enc_id")
        .agg(
            count("*").alias("new_charges"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("new_amount"),
        )
        .withColumn("billable_ind", lit("Y"))
    )


def processed_test_stamps(lines: DataFrame) -> DataFrame:
    """Return each error-free test's service date and the ``charge_id`` that marks it processed."""
    first_lines = lines.filter(col("error").isNull() & (col("line_nbr") == 1))
    return first_lines.select("order_test_id", "charge_id", "service_date")


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Return all lines of the tests that failed billing, with the error reason."""
    return lines.filter(col("error").isNotNull()).select(
        *LINE_KEY,
        "person_id",
        "enc_id",
        "service_date",
        *TEST_TYPE_KEY,
        "service_item_id",
        "error",
    )


def audit_log(lines: DataFrame, settings: LabSettings) -> DataFrame:
    """Build one audit log row per line, recording the billing decision and its inputs."""
    note = DRY_RUN_NOTE if settings.dry_run else POSTED_NOTE
    return lines.select(
        *LINE_KEY,
        "person_id",
        "enc_id",
        col("test_code_id").alias("labtest_key"),
        "order_type",
        "lab_id",
        col("service_item_id").alias("sim_code"),
        *DX_SLOTS,
        "provider_id",
        "location_id",
        col("error").isNotNull().alias("is_error"),
        "is_billable",
        "primary_payer_id",
        col("group_name").alias("sim_group_name"),
        col("description").alias("sim_description"),
        "place_of_service",
        "cpt4_code_id",
        "max_nbr",
        col("amount").alias("sim_price"),
        "dx_library",
        coalesce("error", lit(note)).alias("error_desc"),
        "service_date",
        "uniq_id",
        "charge_id",
        timestamp_literal(settings.run_time).alias("run_time"),
        lit(RESULT_CODE).alias("error_code"),
        "run_nbr",
    )
