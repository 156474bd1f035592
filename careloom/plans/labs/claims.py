"""Export pending lab charges to the billing system as one claim document per visit and patient.

Claims are written as JSON Lines. The files are published atomically with a tracking row for each
charge they contain, so a charge is exported if and only if it is tracked. The billing system must
therefore read only the folders that the warehouse lists: an interrupted export leaves orphaned,
unlisted folders behind.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    col,
    collect_list,
    count,
    flatten,
    inline,
    max_by,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from careloom.functions.codes import deterministic_guid
from careloom.plans.labs.lines import DX_SLOTS
from careloom.plans.labs.outputs import (
    BY_SERVICE_DAY,
    LINE_KEY,
    PENDING_CHARGES,
    PROCEDURES,
)
from careloom.sources.layout import TableLayout
from careloom.sources.schemas import conform_to_schema
from careloom.sources.scratch import temporary_table
from careloom.sources.warehouse import Warehouse, append

CLAIMS = "lab_claims"
EXPORTED = "lab_exported_charges"

SENDER = ("enterprise_id", "practice_id", "source_product_id")

CLAIM_COLUMNS = """
    claim_id string,
    sender struct<enterprise_id: string, practice_id: string, source_product_id: string>,
    enc_id bigint,
    person_id bigint,
    payer_id string,
    service_date date,
    claim_amount decimal(29, 2),
    diagnoses array<string>,
    lines array<struct<
        claim_line: int, order_test_id: bigint, line_nbr: int, uniq_id: string,
        service_item_id: string, amount: decimal(16, 2), pointers: array<int>>>"""

_AS_TEXT = TableLayout(format="json")


class ClaimValidationError(ValueError):
    """Raised when the written claims do not match the pending charges. Nothing is published."""


def export_claims(warehouse: Warehouse, service_date: date) -> list[str]:
    """Export a service date's unexported pending charges and return all its claim folders.

    Charges that a later billing run adds to a visit are exported as an additional claim. An export
    with no new charges is a no-op. Only that date's partition is read, regardless of history size.
    """
    partition = str(service_date)
    unexported = warehouse.read(PENDING_CHARGES, partition).select(
        "uniq_id", "service_date"
    )
    for exported in warehouse.read_if_held(EXPORTED, partition):
        unexported = unexported.join(exported, "uniq_id", "left_anti")
    enriched = unexported.join(
        warehouse.read(PROCEDURES, partition), unexported.columns, "left"
    )
    with temporary_table(enriched, "unsent-charges") as charges:
        if not (warehouse.holds(CLAIMS) and charges.isEmpty()):
            warehouse.publish(
                append(
                    CLAIMS,
                    claims_of(charges.dropna(subset="line_nbr")),
                    partition,
                    _AS_TEXT,
                ),
                append(
                    EXPORTED, charges.select(unexported.columns), layout=BY_SERVICE_DAY
                ),
                check=partial(_validate_written_charges, charges),
            )
    return warehouse.folders(CLAIMS, partition)


def claims_of(procedures: DataFrame) -> DataFrame:
    """Aggregate one day's procedures into one claim per visit and patient, as ``CLAIM_COLUMNS``.

    A claim lists each diagnosis once, in order of first appearance in its lines. A line's
    ``pointers`` are the 1-based positions of its diagnoses in that list. Claims are never split,
    so all lines for a visit and service date are collected into one row.
    """
    diagnosis_codes = array_distinct(array_compact(array(*DX_SLOTS))).alias("codes")
    line_struct = struct(
        *LINE_KEY, "uniq_id", "service_item_id", "amount", diagnosis_codes
    )

    def add_number_and_pointers(line: Column, index: Column) -> Column:
        pointers = transform(
            line["codes"], lambda code: array_position("diagnoses", code)
        )
        return line.withField("claim_line", index + 1).withField("pointers", pointers)

    claims = (
        procedures.groupBy("enc_id", "person_id", "service_date")
        .agg(
            sort_array(collect_list(line_struct)).alias("lines"),
            F.sum("amount").alias("claim_amount"),
            max_by("payer_id", "run_nbr").alias("payer_id"),
            F.max(struct(*SENDER)).alias("sender"),
            deterministic_guid("lab_claim", F.min("uniq_id")).alias("claim_id"),
        )
        .withColumn("diagnoses", array_distinct(flatten("lines.codes")))
        .withColumn("lines", transform("lines", add_number_and_pointers))
    )
    return conform_to_schema(claims, StructType.fromDDL(CLAIM_COLUMNS), CLAIMS)


def read_claims(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read claim files with the ``CLAIM_COLUMNS`` schema, failing on malformed documents."""
    return _AS_TEXT.read(spark, StructType.fromDDL(CLAIM_COLUMNS), folders)


def claim_lines(claims: DataFrame) -> DataFrame:
    """Flatten claims to one row per line, with diagnoses and pointers delimited by ``|``."""
    with_diagnoses = claims.withColumn("claim_diagnoses", array_join("diagnoses", "|"))
    return with_diagnoses.select("*", inline("lines")).select(
        *LINE_KEY,
        "enc_id",
        "person_id",
        "payer_id",
        "claim_line",
        "service_item_id",
        "amount",
        array_join(col("pointers").cast("array<string>"), "|").alias("pointers"),
        "claim_diagnoses",
        "claim_amount",
        "sender.*",
    )


def _validate_written_charges(
    charges: DataFrame, written: Mapping[str, DataFrame]
) -> None:
    """Reconcile the written claim lines with the charges by row count, amount and id checksum.

    The checksum detects a charge that was replaced by another with the same amount.
    """
    control_totals = count("*"), F.sum("amount"), bit_xor(xxhash64("uniq_id"))
    lines = written[CLAIMS].select(inline("lines"))
    expected, actual = (
        tuple(df.agg(*control_totals).first()) for df in (charges, lines)
    )
    if actual != expected:
        raise ClaimValidationError(
            f"the claims have {actual[0]} lines for {actual[1]}, "
            f"which are not the {expected[0]} pending charges for {expected[1]}"
        )
