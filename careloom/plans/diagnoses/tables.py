"""Warehouse tables for diagnoses: the fact table and the per-patient registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from careloom.functions.codes import holds
from careloom.functions.days import timestamp_to_date
from careloom.operators.changes import filter_to_changed_days
from careloom.operators.reshape import stack, unpivot_codes
from careloom.plans.facts import problems, service_records, deduplicate_charges
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import MergeRule, Warehouse, append, merge, replace

FACTS = "diagnosis_facts"
REGISTRY = "diagnosis_registry"
REGISTERED_RECORDS = "diagnosis_registry_records"

_RECORD_KEY = ["source", "record_id"]
_REGISTRY_AGGREGATION = MergeRule(
    ["person_id", "code"],
    {
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
        "records": "sum(records)",
    },
)


def write_diagnosis_facts(chart: Chart, warehouse: Warehouse) -> DataFrame:
    """Write and return one row per populated diagnosis slot and coded problem.

    Deleted procedures and corrections are kept and flagged ``is_void`` so readers can filter them.
    """
    records = service_records(chart).select(
        *_RECORD_KEY,
        "person_id",
        col("service_date").alias("dx_date"),
        (~holds(col("counts"))).alias("is_void"),
        "diagnoses",
    )
    problem_records = problems(chart).withColumns(
        {
            "source": lit("problem"),
            "record_id": col("person_id").cast("string"),
            "is_void": lit(False),
        }
    )
    facts = stack(
        [unpivot_codes(deduplicate_charges(records), "diagnoses"), problem_records]
    )
    columns = (*_RECORD_KEY, "slot", "person_id", "code", "dx_date", "is_void")
    warehouse.publish(replace(FACTS, facts.select(*columns)))
    return warehouse.read(FACTS)


def update_registry(batch: Chart, warehouse: Warehouse) -> DataFrame:
    """Upsert a batch of procedures and charges into the registry and return the registry.

    The registry stores ``first_date``, ``last_date`` and the number of ``records`` per patient and
    code. Processed record IDs are published with it to deduplicate across batches, so loads are
    idempotent and batches may arrive in any order. Only keys present in the batch are written.
    """
    valid_records = (
        service_records(batch)
        .filter(col("counts") & (col("amount") >= 0))
        .withColumn("entry_date", timestamp_to_date("create_timestamp"))
    )
    records = deduplicate_charges(
        valid_records.select(
            *_RECORD_KEY, "entry_date", "person_id", "service_date", "diagnoses"
        )
    )
    registry_exists = warehouse.holds(REGISTRY)
    if registry_exists:
        # A duplicate has the same entry date as its original, so only check the batch's dates.
        processed = filter_to_changed_days(
            warehouse.read(REGISTERED_RECORDS), valid_records, "entry_date"
        )
        records = records.join(processed, _RECORD_KEY, "left_anti")
    records = materialize(records, "delivery").filter(col("service_date").isNotNull())
    if registry_exists and records.isEmpty():
        return warehouse.read(REGISTRY)

    updates = unpivot_codes(records, "diagnoses", distinct=True).select(
        *_REGISTRY_AGGREGATION.keys,
        col("service_date").alias("first_date"),
        col("service_date").alias("last_date"),
        lit(1).alias("records"),
    )
    record_keys_write = append(
        REGISTERED_RECORDS, records.select(*_RECORD_KEY, "entry_date")
    )
    warehouse.publish(
        merge(REGISTRY, updates, _REGISTRY_AGGREGATION), record_keys_write
    )
    return warehouse.read(REGISTRY)
