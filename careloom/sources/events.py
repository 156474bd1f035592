"""Typed versions of the six large event tables, with normalized codes and parsed dates.

Jobs read them through ``Chart.events``. Raw sources are converted on every read. A prepared chart
has them materialized, so the same filters are pushed down to the scans as simple comparisons.
"""

from collections.abc import Callable
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, transform, trim, trunc, upper, when
from pyspark.sql.types import ArrayType, DataType, StructType

from careloom.functions.codes import clean_code, is_blank
from careloom.functions.days import (
    day_literal,
    timestamp_to_date,
    format_date,
    may_be_date_between,
    parse_date,
)
from careloom.sources.schemas import (
    CHARGE_DIAGNOSIS_COLUMNS,
    PROCEDURE_DIAGNOSIS_COLUMNS,
)

# Event date column, present in every typed table.
EVENT_DAY = "event_day"

# Partition column for each granularity. Each holds the start date of the row's period.
PERIOD_COLUMNS = {"day": EVENT_DAY, "month": "event_month", "year": "event_year"}


class EventTable(NamedTuple):
    """Event table metadata: id column, date column, join key and whether it has duplicates."""

    row_id: str
    dated_by: str
    join_key: str
    has_copies: bool = False


EVENT_TABLES = {
    "patient_encounter": EventTable("enc_id", "enc_timestamp", "enc_id"),
    "patient_procedure": EventTable("uniq_id", "service_date", "enc_id"),
    "charges": EventTable(
        "charge_id", "begin_date_of_service", "source_id", has_copies=True
    ),
    "patient_medication": EventTable("uniq_id", "start_date", "uniq_id"),
    "appointments": EventTable("appt_id", "appt_date", "appt_id"),
    "lab_order_tests": EventTable(
        "order_test_id", "enc_timestamp", "enc_id", has_copies=True
    ),
}

# Event table columns and nested fields that hold date strings and codes, respectively.
DAY_FIELDS = {
    "appt_date",
    "begin_date_of_service",
    "ordered_date",
    "service_date",
    "start_date",
}
CODE_FIELDS = {
    *("uds_type", "uds_year", "rep_group", "act_class", "act_mood", "act_text"),
    *(
        "service_item_id",
        "medid",
        "order_type",
        "lab_id",
        "test_code_id",
        "diagnosis_code_id",
    ),
    *PROCEDURE_DIAGNOSIS_COLUMNS,
    *CHARGE_DIAGNOSIS_COLUMNS,
}

# The only code field where blank and null differ in meaning. Blanks normalize to an empty string.
SCORE_FIELD = "txt_score"

type _Field = Callable[[str], Column]
type _Rule = Callable[[str, _Field], dict[str, Column]]


def unparsed_field_name(date_field: str) -> str:
    """Return the name of the sibling field that preserves a blank or invalid date string."""
    return f"{date_field}_unparsed"


def day_or_blank_default(date_field: str, default: date) -> Column:
    """Return the parsed date, or ``default`` if the source string was blank."""
    return coalesce(
        date_field,
        when(is_blank(unparsed_field_name(date_field)), day_literal(default)),
    )


def day_or_entry_date(date_field: str) -> Column:
    """Return the parsed date, or the row's creation date if the source string was blank or null."""
    is_unset = col(unparsed_field_name(date_field)).isNull() | is_blank(
        unparsed_field_name(date_field)
    )
    return coalesce(date_field, when(is_unset, timestamp_to_date("create_timestamp")))


def to_typed(
    df: DataFrame, table: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Convert raw batch or streaming rows to the typed schema, optionally filtering by date."""
    date_field = EVENT_TABLES[table].dated_by
    if date_field in DAY_FIELDS and (first or last):
        df = df.filter(may_be_date_between(date_field, first, last))
    typed_df = df.withColumns(_typed_columns(df.schema))
    return filter_by_event_day(
        typed_df.withColumn(EVENT_DAY, timestamp_to_date(date_field)), first, last
    )


def to_source_schema(typed_df: DataFrame) -> DataFrame:
    """Convert parsed dates back to strings for jobs that expect the declared source schema."""
    return typed_df.withColumns(
        _transform_fields(typed_df.schema, col, _format_day_field)
    )


def filter_by_event_day(
    typed_df: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Filter typed rows to an inclusive date range, with partition pruning on stored tables."""
    for period, name in PERIOD_COLUMNS.items():
        if name in typed_df.columns and first is not None:
            typed_df = typed_df.filter(
                col(name) >= period_start(day_literal(first), period)
            )
        if name in typed_df.columns and last is not None:
            typed_df = typed_df.filter(col(name) <= day_literal(last))
    return typed_df


def period_start(date_col: Column, period: str) -> Column:
    """Truncate a date to the start of its day, month or year."""
    return date_col if period == "day" else trunc(date_col, period)


@cache
def _typed_columns(schema: StructType) -> dict[str, Column]:
    return _transform_fields(schema, col, _parse_field)


def _parse_field(name: str, field: _Field) -> dict[str, Column]:
    if name in DAY_FIELDS:
        parsed_date = parse_date(field(name))
        return {
            name: parsed_date,
            unparsed_field_name(name): when(parsed_date.isNull(), field(name)),
        }
    if name == SCORE_FIELD:
        return {name: upper(trim(field(name)))}
    return {name: clean_code(field(name))} if name in CODE_FIELDS else {}


def _format_day_field(name: str, field: _Field) -> dict[str, Column]:
    if name not in DAY_FIELDS:
        return {}
    return {name: coalesce(format_date(field(name)), field(unparsed_field_name(name)))}


def _transform_fields(
    schema: StructType, field: _Field, rule: _Rule
) -> dict[str, Column]:
    """Apply ``rule`` recursively and return expressions for the fields it adds or replaces.

    Unaffected structs are not rebuilt, which preserves nested column pruning.
    """
    updates = {}
    for name, data_type in (
        (struct_field.name, struct_field.dataType) for struct_field in schema
    ):
        inner_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        if not isinstance(inner_type, StructType):
            updates |= rule(name, field)
        elif _transform_fields(inner_type, col, rule):
            updates[name] = _transform_nested(field(name), data_type, rule)
    return updates


def _transform_nested(value: Column, data_type: DataType, rule: _Rule) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _transform_nested(element, data_type.elementType, rule),
        )
    for name, column in _transform_fields(data_type, value.getField, rule).items():
        value = value.withField(name, column)
    return value
