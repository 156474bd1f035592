"""Detect malformed values and orphaned foreign keys that cause other jobs to silently skip rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    inline,
    lit,
    posexplode,
    struct,
)

from careloom.functions.codes import clean_code, is_blank
from careloom.functions.days import parse_date
from careloom.functions.numbers import parse_decimal
from careloom.operators.reshape import stack
from careloom.session import tune_shuffle_for_narrow_rows
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

DAY_COLUMNS = {
    "person": ("date_of_birth",),
    "patient_procedure": ("service_date",),
    "charges": ("begin_date_of_service",),
    "patient_medication": ("start_date",),
    "appointments": ("appt_date",),
    "patient_provider": ("eff_date", "exp_date"),
}
NUMBER_COLUMNS = {
    "patient_medication": ("rx_quanity", "rx_refills", "doses_taken", "doses_due")
}

# For each table, its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "patient_encounter": {"person_id": "person", "location_id": "mstr_lists"},
    "patient_procedure": {
        "person_id": "person",
        "enc_id": "patient_encounter",
        "service_item_id": "service_item_mstr",
    },
    "charges": {
        "person_id": "person",
        "source_id": "patient_encounter",
        "link_id": "charges",
        "emr_uniq_id": "patient_procedure",
        "service_item_id": "service_item_mstr",
    },
    "appointments": {"person_id": "person", "location_id": "mstr_lists"},
    "lab_order_tests": {"person_id": "person", "enc_id": "patient_encounter"},
    "patient_provider": {"person_id": "person"},
}
TARGET_KEYS = {
    "person": "person_id",
    "patient_encounter": "enc_id",
    "patient_procedure": "uniq_id",
    "charges": "charge_id",
    "mstr_lists": "item_id",
    "service_item_mstr": "service_item_id",
}

# Tables that may contain duplicate rows, and the key used to deduplicate them.
DEDUPLICATION_KEYS = {"charges": "charge_id", "lab_order_tests": "order_test_id"}


def profile_raw_values(chart: Chart) -> DataFrame:
    """Count the null, blank, valid and malformed values in each date and numeric string column."""
    return stack(_profile_table(chart, table) for table in DAY_COLUMNS | NUMBER_COLUMNS)


def broken_references(chart: Chart) -> DataFrame:
    """Return every orphaned foreign key value with the number of rows it affects.

    A table's keys and all foreign keys that reference it are grouped by value in one aggregation.
    This avoids sorts and broadcasts, and partial aggregation reduces a hot key to one row per task.
    The number of tasks scales with the row count. The result is materialized.
    """
    referencing_dfs = {table: chart[table] for table in FOREIGN_KEYS}
    for table, row_id in DEDUPLICATION_KEYS.items():
        referencing_dfs[table] = (
            chart[table].select(row_id, *FOREIGN_KEYS[table]).distinct()
        )
    missing_df = stack(
        _find_missing_references(chart, target_table, referencing_dfs)
        for target_table in TARGET_KEYS
    )
    row_count = stack(
        chart[table].select() for table in FOREIGN_KEYS | TARGET_KEYS
    ).count()
    with tune_shuffle_for_narrow_rows(chart.spark, row_count):
        return materialize(missing_df, "broken-references")


def _profile_table(chart: Chart, table: str) -> DataFrame:
    parsed_dates = {name: parse_date(name) for name in DAY_COLUMNS.get(table, ())}
    parsed_numbers = {
        name: parse_decimal(col(name)) for name in NUMBER_COLUMNS.get(table, ())
    }

    def profile_column(name: str) -> Column:
        blank_count = count_if(is_blank(name))
        valid_count = count(f"parsed_{name}")
        date_expr = (
            col(f"parsed_{name}") if name in parsed_dates else lit(None).cast("date")
        )
        return struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_rows"),
            blank_count.alias("blank_rows"),
            valid_count.alias("valid_rows"),
            (count(name) - blank_count - valid_count).alias("malformed_rows"),
            F.min(date_expr).alias("earliest"),
            F.max(date_expr).alias("latest"),
        )

    return (
        chart[table]
        .withColumns(
            {
                f"parsed_{name}": expr
                for name, expr in (parsed_dates | parsed_numbers).items()
            }
        )
        .agg(
            array(*map(profile_column, parsed_dates | parsed_numbers)).alias(
                "summaries"
            )
        )
        .select(inline("summaries"))
    )


def _find_missing_references(
    chart: Chart, target_table: str, referencing_dfs: dict[str, DataFrame]
) -> DataFrame:
    foreign_keys = [
        (table, column)
        for table, targets in FOREIGN_KEYS.items()
        for column in targets
        if targets[column] == target_table
    ]
    references_df = stack(
        referencing_dfs[table].select(
            lit(index).alias("pointer"), _normalise_join_key(column)
        )
        for index, (table, column) in enumerate(foreign_keys)
    )
    target_keys_df = chart[target_table].select(
        _normalise_join_key(TARGET_KEYS[target_table])
    )
    table_name, column_name = (
        lit(list(names))[col("pointer")] for names in zip(*foreign_keys)
    )
    counts = array(
        *(count_if(col("pointer") == index) for index in range(len(foreign_keys)))
    )
    is_reference = col("pointer").isNotNull() & col("value").isNotNull()
    return (
        stack([references_df, target_keys_df])
        .groupBy("value")
        .agg(counts.alias("counts"), every(is_reference).alias("is_missing"))
        .filter("is_missing")
        .select("value", posexplode("counts").alias("pointer", "affected_rows"))
        .filter(col("affected_rows") > 0)
        .select(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            col("value").cast("string").alias("missing_value"),
            "affected_rows",
        )
    )


def _normalise_join_key(key_col: str) -> Column:
    return (
        clean_code(key_col) if key_col == "service_item_id" else col(key_col)
    ).alias("value")
