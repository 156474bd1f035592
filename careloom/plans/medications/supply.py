"""Days' supply calculation for prescriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim, try_multiply, when

from careloom.functions.codes import ZERO_GUID, clean_code, first_matching_label
from careloom.functions.numbers import parse_decimal, parse_integer, rounded_quotient
from careloom.operators.reshape import computed_once
from careloom.sources.chart import Chart

# Days' supply statuses: errors in order of precedence, followed by the success status.
SIG_MISSING = "Sig Missing"
INVALID_VALUE = "Invalid Value"
ZERO_QUANTITY = "RX quantity is zero"
OK = "ok"


def get_dosage_rates(chart: Chart) -> DataFrame:
    """Return the consumption rate of each valid dosage as ``units`` per ``days``.

    The numerator and denominator stay separate so days' supply needs only one exact division.
    The rates match the source system and are not clinically correct: "every 2 days" doubles
    daily consumption instead of halving it, and "every 2 weeks" is treated as weekly.
    """
    unit = clean_code("interval_unit_low")
    interval = col("interval_low")
    is_hourly = unit == "HOUR"
    is_weekly = unit.isin("WEEK", "WEEKS")
    multiplier = (
        when(is_hourly, 24).when(is_weekly, 1).otherwise(interval).cast("decimal(3,0)")
    )
    days = (
        when(is_hourly, interval).when(is_weekly, 7).otherwise(1).cast("decimal(3,0)")
    )
    base_units = col("dosage_form_amount_low") * col("frequency_low")
    return (
        chart["dosage_orders"]
        .filter((base_units != 0) & (interval != 0))
        .select(
            "dosage_id", (base_units * multiplier).alias("units"), days.alias("days")
        )
    )


def with_days_supply(prescriptions: DataFrame, chart: Chart) -> DataFrame:
    """Add ``days_supply`` and a ``status`` explaining nulls. Invalid values never fail the job.

    A custom dosage overrides the standard one even if its row is missing. The rounded supply per
    fill is multiplied by ``refills`` (not ``refills + 1``) when the refill count is non-zero.
    """
    custom_id = col("custom_dosage_order_id")
    standard_id = col("poeostrid")
    dosage_id = when(custom_id != ZERO_GUID, custom_id).when(
        standard_id != 0, standard_id.cast("string")
    )
    input_columns = {
        "dosage_id": dosage_id,
        "quantity": parse_decimal(col("rx_quanity")),
        "refills": parse_integer(col("rx_refills")),
    }
    error_conditions = {
        SIG_MISSING: col("dosage_id").isNull(),
        INVALID_VALUE: col("units").isNull() | col("quantity").isNull(),
        ZERO_QUANTITY: rtrim("rx_quanity") == "0",
    }
    days_per_fill = rounded_quotient(col("quantity") * col("days"), col("units")).cast(
        "bigint"
    )
    fill_count = when(col("refills") != 0, col("refills")).otherwise(1)
    days_supply = when(col("status") == OK, try_multiply(days_per_fill, fill_count))
    return (
        prescriptions.withColumns(input_columns)
        .join(get_dosage_rates(chart), "dosage_id", "left")
        .withColumn("status", first_matching_label(error_conditions, otherwise=OK))
        .transform(computed_once, days_supply=days_supply)
        .select(*prescriptions.columns, "status", "days_supply")
    )
