"""Load delimited charge extracts into a typed table, quarantining invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    struct,
    to_json,
    when,
)

from careloom.functions.codes import clean_code, first_matching_label
from careloom.functions.days import parse_date
from careloom.operators.pruning import filter_by_keys
from careloom.sources.delimited import CORRUPT_RECORD_COLUMN, read_delimited
from careloom.sources.schemas import CHARGE_DIAGNOSIS_COLUMNS, SCHEMAS
from careloom.sources.scratch import materialize
from careloom.sources.warehouse import Warehouse, append, replace

LOADED = "loaded_charges"
QUARANTINE = "charge_quarantine"
FILES = "loaded_charge_files"

_REQUIRED = ("charge_id", "person_id", "amt", "create_timestamp")


def load_charge_files(
    folder: str, warehouse: Warehouse, delimiter: str = ",", line_end: str = "\n"
) -> None:
    """Incrementally load a folder of charge files, quarantining invalid rows.

    Only files that are new or changed since the last load are read. Identical rows are deduplicated
    and counted in ``copies``; conflicting rows with the same id are all quarantined. Charges already
    loaded are skipped. A resent quarantined charge is revalidated, so a corrected row releases it.
    """
    files = _find_new_files(folder, warehouse)
    paths = [row.path for row in files.select("path").collect()]
    if not paths:
        return
    raw = read_delimited(
        warehouse.spark, paths, SCHEMAS["charges"], delimiter, line_end
    )
    deduped = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
    if warehouse.holds(LOADED):
        deduped = materialize(deduped, "delivered")
        loaded_ids = warehouse.read(LOADED).select(col("charge_id").alias("loaded_id"))
        incoming_ids = deduped.select(_cast_column("charge_id").alias("loaded_id"))
        matched_ids = filter_by_keys(loaded_ids, incoming_ids, "loaded_id")
        deduped = deduped.join(
            matched_ids, _cast_column("charge_id") == col("loaded_id"), "left_anti"
        )
    incoming = validate_charges(materialize(deduped, "charges"))

    is_rejected = col("reject_reason").isNotNull()
    rejected = incoming.filter(is_rejected)
    if warehouse.holds(QUARANTINE):
        rejected = rejected.unionByName(
            _exclude_resent_rows(warehouse.read(QUARANTINE), incoming)
        )
    accepted = incoming.filter(~is_rejected).drop("reject_reason", "raw")
    warehouse.publish(
        append(LOADED, accepted), replace(QUARANTINE, rejected), append(FILES, files)
    )


def validate_charges(deduped: DataFrame) -> DataFrame:
    """Cast and clean deduplicated rows. Invalid rows get a ``reject_reason`` and ``raw`` values."""
    conflicting_ids = (
        deduped.groupBy(_cast_column("charge_id").alias("contested_id"))
        .count()
        .filter(col("count") > 1)
    )
    cast_failures = [_cast_column(name).isNull() for name in _REQUIRED]
    cast_failures.append(
        _cast_column("link_id").isNull() & clean_code("link_id").isNotNull()
    )
    reasons = {
        "damaged_line": col(CORRUPT_RECORD_COLUMN).isNotNull(),
        "missing_date": clean_code("begin_date_of_service").isNull(),
        "bad_date": parse_date("begin_date_of_service").isNull(),
        "missing_service": clean_code("service_item_id").isNull(),
        "missing_amount": clean_code("amt").isNull(),
        "bad_value": greatest(*cast_failures),
        "conflicting_rows": col("contested_id").isNotNull(),
    }
    raw = struct(*deduped.drop("copies").columns)
    # Materialize the conflicting ids so Spark sees they are few and avoids a second shuffle.
    has_conflict = _cast_column("charge_id") == col("contested_id")
    return (
        deduped.join(materialize(conflicting_ids, "contested"), has_conflict, "left")
        .withColumn("reject_reason", first_matching_label(reasons))
        .select(
            *(_cast_column(name).alias(name) for name in ("charge_id", "person_id")),
            parse_date("begin_date_of_service").alias("service_date"),
            clean_code("service_item_id").alias("service_item_id"),
            concat_ws("|", *map(clean_code, CHARGE_DIAGNOSIS_COLUMNS)).alias(
                "diagnosis_codes"
            ),
            *(
                _cast_column(name).alias(name)
                for name in ("amt", "link_id", "create_timestamp")
            ),
            "copies",
            "reject_reason",
            when(col("reject_reason").isNotNull(), raw).alias("raw"),
        )
    )


def read_stored_charges(warehouse: Warehouse) -> DataFrame:
    """Union the loaded and quarantined charges; only the latter have a ``reject_reason``."""
    quarantined = warehouse.read(QUARANTINE).drop("raw")
    return warehouse.read(LOADED).unionByName(quarantined, allowMissingColumns=True)


def _find_new_files(folder: str, warehouse: Warehouse) -> DataFrame:
    files = warehouse.spark.read.format("binaryFile").load(folder).drop("content")
    if warehouse.holds(FILES):
        files = files.join(warehouse.read(FILES), files.columns, "left_anti")
    return materialize(files, "files")


def _cast_column(name: str) -> Column:
    return col(name).try_cast(SCHEMAS["charges"][name].dataType)


def _exclude_resent_rows(quarantined: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop resent rows from quarantine, matching on id or, if it is invalid, on all raw values."""
    join_key = coalesce(col("charge_id").cast("string"), to_json("raw")).alias(
        "identity"
    )
    incoming_keys = incoming.select(join_key)
    return (
        quarantined.select("*", join_key)
        .join(incoming_keys, "identity", "left_anti")
        .drop("identity")
    )
