"""Diagnosis reports: prevalence, top diagnoses by location and comorbidities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
)

from careloom.functions.codes import clean_code
from careloom.functions.days import parse_date, get_year_bounds
from careloom.operators.cooccurrence import frequent_pairs
from careloom.operators.picking import top_per_key
from careloom.operators.reshape import unpivot_codes
from careloom.plans.facts import (
    billed_charges,
    is_excluded_from_reports,
    service_records,
)
from careloom.plans.masters import diagnosis_entries, drug_codes, value_set_members
from careloom.sources.chart import Chart
from careloom.sources.schemas import CHARGE_DIAGNOSIS_COLUMNS


def prevalence(chart: Chart) -> DataFrame:
    """Count total and new patients with a matching diagnosis or drug per value set and year."""
    diagnoses = (
        service_records(chart)
        .filter("counts")
        .select("person_id", F.year("service_date").alias("year"), "diagnoses")
        .transform(unpivot_codes, "diagnoses")
        .drop("slot")
    )
    prescriptions = (
        chart["patient_medication"]
        .withColumns(
            {"medid": clean_code("medid"), "year": F.year(parse_date("start_date"))}
        )
        .join(drug_codes(chart), "medid")
        .select("person_id", "year", "code")
    )
    return (
        diagnoses.unionByName(prescriptions)
        .join(value_set_members(chart), "code")
        .groupBy("value_set", "person_id")
        .agg(collect_set("year").alias("years"))
        .select(
            "value_set",
            array_min("years").alias("first"),
            explode("years").alias("year"),
        )
        .groupBy("value_set", "year")
        .agg(
            F.count("*").alias("patients"),
            count_if(col("year") == col("first")).alias("new_patients"),
        )
    )


def top_by_location(chart: Chart, year: int, count: int = 10) -> DataFrame:
    """Return each location's top billed diagnoses in ``year``, ranked by patient count."""
    locations = chart["patient_encounter"].select("enc_id", "location_id").dropna()
    rank_order = [desc("patients"), desc("visits"), "code"]
    return (
        billed_charges(chart, *get_year_bounds(year))
        .filter(col("link_id").isNull())
        .select(
            "person_id", "enc_id", array(*CHARGE_DIAGNOSIS_COLUMNS).alias("diagnoses")
        )
        .distinct()
        .join(locations, "enc_id")
        .transform(unpivot_codes, "diagnoses")
        .groupBy("location_id", "code")
        .agg(
            count_distinct("person_id").alias("patients"),
            count_distinct("enc_id").alias("visits"),
        )
        .transform(top_per_key, ["location_id"], rank_order, count)
        .join(diagnosis_entries(chart, live_only=True), "code", "left")
        .select("location_id", "rank", "code", "description", "patients", "visits")
    )


def comorbidities(chart: Chart, min_patients: int = 3) -> DataFrame:
    """Return diagnosis pairs shared by at least ``min_patients`` patients, with their ``lift``."""
    diagnoses_by_patient = (
        service_records(chart)
        .filter("counts")
        .select("person_id", "diagnoses")
        .transform(unpivot_codes, "diagnoses")
        .groupBy("person_id")
        .agg(collect_set("code").alias("codes"))
        .join(
            chart["person"].filter(is_excluded_from_reports()), "person_id", "left_anti"
        )
    )
    pairs = frequent_pairs(diagnoses_by_patient.toDF("owner", "items"), min_patients)
    return pairs.toDF(
        "code_a", "code_b", "patients", "patients_a", "patients_b", "lift"
    )
