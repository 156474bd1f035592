"""Reports on unbilled lab tests and the issues blocking them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    lit,
    sort_array,
    when,
)

from careloom.functions.codes import first_matching_label
from careloom.functions.days import day_literal, timestamp_to_date
from careloom.operators.reshape import NONE
from careloom.plans.labs import lines
from careloom.plans.labs.catalog import TEST_TYPE_KEY, catalog_error, lab_catalog
from careloom.plans.labs.settings import LabSettings
from careloom.sources.chart import Chart

# Inclusive upper bound, in days, of each age band. The oldest band is unbounded.
AGE_BANDS = {"1": 1, "2-7": 7, "8-30": 30}
OLDEST_BAND = "31+"


def backlog_aging(chart: Chart, settings: LabSettings) -> DataFrame:
    """Count unprocessed tests before the run date by lab, age band and first matching cause."""
    today = day_literal(settings.run_time.date())
    id_columns = ("order_test_id", "order_num", "person_id", "enc_id")
    backlog = (
        lines.ordered_tests(chart)
        .filter(lines.is_unprocessed() & (col("service_date") < today))
        .select(
            *id_columns, "lab_id", "test_code_id", "service_date", "collection_time"
        )
        .distinct()
    )
    persons = chart["person"].select("person_id", lit(True).alias("known_person"))
    cause_conditions = {
        "not_collected": ~lines.is_collected(),
        "denied_code": lines.is_denied(settings.rules),
        "no_chart": col("known_person").isNull() | col("enc_location_id").isNull(),
        "collected_late": timestamp_to_date("collection_time") > col("service_date"),
    }
    age_days = datediff(today, "service_date")
    band_conditions = {
        band: age_days <= max_days for band, max_days in AGE_BANDS.items()
    }
    return (
        lines.with_encounter(backlog.join(persons, "person_id", "left"), chart)
        .fillna(NONE, "lab_id")
        .groupBy(
            "lab_id",
            first_matching_label(band_conditions, otherwise=OLDEST_BAND).alias(
                "age_band"
            ),
            first_matching_label(cause_conditions, otherwise="waiting").alias("cause"),
        )
        .agg(
            count("*").alias("tests"),
            count_distinct("order_num").alias("orders"),
            F.min("service_date").alias("oldest_date"),
        )
    )


def crosswalk_gaps(chart: Chart, settings: LabSettings) -> DataFrame:
    """Count pending tests and patients per test type with no mapping, bundle contents or price."""
    unpriced = collect_set(when(col("amount").isNull(), col("service_item_id")))
    unpriced_str = when(
        col("error") == "unpriced", array_join(sort_array(unpriced), "|")
    )
    catalog_status = (
        lab_catalog(chart, settings)
        .groupBy(*TEST_TYPE_KEY, "sim_code", "error")
        .agg(unpriced_str.alias("unpriced_services"))
    )
    return (
        lines.pending_tests(chart, settings.rules)
        .select("order_test_id", "person_id", *TEST_TYPE_KEY)
        .distinct()
        .groupBy(*TEST_TYPE_KEY)
        .agg(count("*").alias("tests"), count_distinct("person_id").alias("patients"))
        .join(catalog_status, TEST_TYPE_KEY, "left")
        .withColumn("problem", catalog_error())
        .filter(col("problem").isNotNull())
        .select(
            *TEST_TYPE_KEY,
            "sim_code",
            "problem",
            "unpriced_services",
            "tests",
            "patients"
        )
        .fillna(NONE, TEST_TYPE_KEY)
    )
