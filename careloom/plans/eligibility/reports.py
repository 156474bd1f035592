"""Outreach report, eligibility funnel and income band summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    concat,
    count,
    desc,
    lit,
    replace,
    when,
)

from careloom.functions.codes import first_matching_label
from careloom.functions.days import (
    age_on,
    day_literal,
    format_display_time,
    parse_date,
    get_year_bounds,
)
from careloom.functions.numbers import percent_of_count
from careloom.operators.ordering import with_position
from careloom.operators.reshape import ALL, NONE, with_subtotals
from careloom.plans.eligibility.assessment import assess_eligibility
from careloom.plans.eligibility.income import with_means_test
from careloom.plans.eligibility.settings import EligibilitySettings
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize

REPORT_COLUMNS = (
    "appt_id",
    "resource_id",
    "mrn",
    "patient",
    "appt_time",
    "status",
    "appt_type",
    "appt_resource",
    "location",
    "annual_income",
    "family_size",
    "inc_eff_date",
    "inc_exp_date",
    "last_qual_dx",
    "dx_description",
    "dx_date",
)

# Inclusive upper bounds of the income bands, as a percentage of the household's income limit.
INCOME_BANDS = (100, 150, 200)

# Inclusive upper bound of each age group except the last, which is open-ended.
AGE_GROUPS = {"child": 18, "adult": 64}


def outreach_report(chart: Chart, settings: EligibilitySettings) -> DataFrame:
    """List uninsured, low-income adults with a recent qualifying diagnosis and an appointment.

    There is one row per appointment resource so that each care team can find its patients. Rows
    are sorted by call priority: location, upcoming visits first, date, then lowest income first.
    """
    is_past = col("appt_date") < day_literal(settings.run_day)
    mrn = col("med_rec_nbr")
    display_columns = {
        "mrn": when(mrn.rlike(r"\A[0-9]{1,18}\z"), mrn.try_cast("bigint")),
        "patient": concat("last_name", lit(", "), "first_name"),
        "appt_time": format_display_time(col("appt_date"), col("begintime")),
        "status": when(is_past, "Kept").otherwise("Pending"),
        "location": replace("location_name", lit(settings.location_prefix), lit("")),
    }
    sort_order = (
        "location_name",
        desc("status"),
        "appt_date",
        asc_nulls_last("family_income"),
        "begintime",
        "appt_id",
        "resource_id",
    )
    return (
        assess_eligibility(chart, settings)
        .filter(col("outcome") == "eligible")
        .withColumns(display_columns)
        .select(
            *REPORT_COLUMNS, "location_name", "appt_date", "family_income", "begintime"
        )
        .transform(with_position, sort_order)
        .select("position", *REPORT_COLUMNS)
        .orderBy("position")
    )


def funnel_report(chart: Chart, settings: EligibilitySettings) -> DataFrame:
    """Count the patients excluded by each rule and those who remain eligible, per location."""
    any_eligible = bool_or(col("outcome") == "eligible")
    return (
        assess_eligibility(chart, settings)
        .fillna(NONE, "location_id")
        .groupBy("person_id", "location_id")
        .agg(
            when(any_eligible, "eligible").otherwise(F.min("outcome")).alias("outcome")
        )
        .groupBy("location_id", "outcome")
        .agg(count("*").alias("patients"))
        .withColumn("total", F.sum("patients").over(Window.partitionBy("location_id")))
        .withColumn("percent", percent_of_count("patients", "total"))
        .drop("total")
    )


def income_bands(chart: Chart, settings: EligibilitySettings, year: int) -> DataFrame:
    """Count patients seen in ``year`` by income band and age group, with subtotals and a total."""
    patient_ids = (
        chart.events("patient_encounter", *get_year_bounds(year))
        .select("person_id")
        .distinct()
    )
    income = col("annual_income")
    limit = col("income_limit")
    band_rules = {"unknown": col("refused") | income.isNull()}
    band_rules |= {f"to_{band}": income * 100 <= limit * band for band in INCOME_BANDS}
    age_rules = {"unknown": col("age").isNull()}
    age_rules |= {name: col("age") <= max_age for name, max_age in AGE_GROUPS.items()}
    patients = (
        with_means_test(chart["person"], settings.run_day, settings.schedule)
        .withColumn(
            "age", age_on(parse_date("date_of_birth"), day_literal(settings.run_day))
        )
        .select(
            "person_id",
            first_matching_label(
                band_rules, otherwise=f"over_{INCOME_BANDS[-1]}"
            ).alias("income_band"),
            first_matching_label(age_rules, otherwise="senior").alias("age_group"),
        )
        .join(patient_ids, "person_id")
    )
    dimensions = ["income_band", "age_group"]
    patient_counts = materialize(
        with_subtotals(
            patients, dimensions, [count("*").alias("patients")], crossed=True
        ),
        "bands",
    )
    grand_total = patient_counts.filter(
        (col("income_band") == ALL) & (col("age_group") == ALL)
    )
    return (
        patient_counts.withColumn("total", grand_total.select("patients").scalar())
        .withColumn("percent", percent_of_count("patients", "total"))
        .drop("total")
    )
