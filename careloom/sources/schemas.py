"""Source table schemas and schema enforcement.

Dates are stored as ``yyyyMMdd`` strings and codes as manually entered text; ``careloom.functions``
parses the dates and normalizes the codes. Flags are ``Y``, ``N`` or null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
MONEY = DecimalType(19, 2)
TIME = TimestampNTZType()
TEXT = CODE = DAY = FLAG = GUID = StringType()

PROCEDURE_DIAGNOSIS_COLUMNS = tuple(
    f"diagnosis_code_id_{slot}" for slot in range(1, 13)
)
CHARGE_DIAGNOSIS_COLUMNS = (
    "icd9cm_code_id",
    "icd9cm_code_id_2",
    "icd9cm_code_id_3",
    "icd9cm_code_id_4",
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array_type(**fields: DataType) -> ArrayType:
    return ArrayType(_struct_type(**fields))


SCHEMAS: dict[str, StructType] = {
    "person": _struct_type(
        person_id=ID,
        med_rec_nbr=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        date_of_birth=DAY,
        primarycare_prov_id=GUID,
        primarycare_prov_name=TEXT,
        report_exclude_ind=FLAG,
        policies=_struct_array_type(
            payer_id=GUID, policy_eff_date=DAY, policy_exp_date=DAY, active_ind=FLAG
        ),
        family_info=_struct_array_type(
            family_income=MONEY,
            family_income_interval=CODE,
            family_size_nbr=INT,
            eff_date=DAY,
            exp_date=DAY,
            refused_to_report_ind=FLAG,
        ),
        problems=_struct_array_type(
            concept_id=CODE, onset_date=DAY, create_timestamp=TIME
        ),
        modified_by=INT,
        modify_timestamp=TIME,
    ),
    "patient_encounter": _struct_type(
        enc_id=ID,
        person_id=ID,
        enc_timestamp=TIME,
        location_id=GUID,
        rendering_provider_id=GUID,
        cob1_payer_id=GUID,
        billable_ind=FLAG,
        uds_type=CODE,
        uds_year=CODE,
        rep_group=CODE,
        screening=_struct_type(txt_score=CODE),
        red_flag=_struct_type(curr_trmt=INT),
        phq9=_struct_type(opt_item_1=INT, opt_item_2=INT, txt_total_score=TEXT),
        chart_orders=_struct_array_type(
            act_class=CODE, act_mood=CODE, act_text=CODE, ordered=INT, ordered_date=DAY
        ),
        note_text=TEXT,
        create_timestamp=TIME,
    ),
    "patient_procedure": _struct_type(
        uniq_id=GUID,
        person_id=ID,
        enc_id=ID,
        service_date=DAY,
        service_item_id=CODE,
        **dict.fromkeys(PROCEDURE_DIAGNOSIS_COLUMNS, CODE),
        amount=MONEY,
        delete_ind=FLAG,
        create_timestamp=TIME,
    ),
    "charges": _struct_type(
        charge_id=ID,
        person_id=ID,
        source_id=ID,
        begin_date_of_service=DAY,
        service_item_id=CODE,
        **dict.fromkeys(CHARGE_DIAGNOSIS_COLUMNS, CODE),
        amt=MONEY,
        link_id=ID,
        emr_uniq_id=GUID,
        create_timestamp=TIME,
    ),
    "contractor_charges": _struct_type(
        charge_id=ID,
        person_id=ID,
        contractor_id=ID,
        begin_date_of_service=DAY,
        service_item_id=CODE,
        **dict.fromkeys(CHARGE_DIAGNOSIS_COLUMNS, CODE),
        amt=MONEY,
        link_id=ID,
        create_timestamp=TIME,
    ),
    "patient_medication": _struct_type(
        uniq_id=ID,
        person_id=ID,
        medid=CODE,
        start_date=DAY,
        poeostrid=DecimalType(10, 0),
        custom_dosage_order_id=GUID,
        rx_quanity=TEXT,
        rx_refills=TEXT,
        doses_taken=TEXT,
        doses_due=TEXT,
        create_timestamp=TIME,
    ),
    "appointments": _struct_type(
        appt_id=ID,
        person_id=ID,
        appt_date=DAY,
        begintime=TEXT,
        event_id=GUID,
        location_id=GUID,
        resource_ids=ArrayType(GUID),
        appt_kept_ind=FLAG,
        delete_ind=FLAG,
        cancel_ind=FLAG,
        resched_ind=FLAG,
        create_timestamp=TIME,
    ),
    "lab_order_tests": _struct_type(
        order_test_id=ID,
        order_num=ID,
        person_id=ID,
        enc_id=ID,
        enc_timestamp=TIME,
        order_type=CODE,
        lab_id=CODE,
        delete_ind=FLAG,
        test_code_id=CODE,
        collection_time=TIME,
        collector_id=TEXT,
        charge_id=GUID,
        diagnoses=_struct_array_type(unique_diag_num=INT, diagnosis_code_id=CODE),
    ),
    "patient_provider": _struct_type(
        pat_provider_id=GUID,
        practice_id=TEXT,
        person_id=ID,
        provider_id=GUID,
        reason_exp_id=TEXT,
        eff_date=DAY,
        exp_date=DAY,
        ud_pat_prov_nbr=INT,
        created_by=INT,
        modified_by=INT,
        modify_timestamp=TIME,
    ),
    "service_item_mstr": _struct_type(
        service_item_id=CODE,
        service_item_lib_id=CODE,
        description=TEXT,
        cpt4_code_id=CODE,
        place_of_service=CODE,
        current_price=DecimalType(16, 2),
        modifier_1=CODE,
        modifier_2=CODE,
        eff_date=DAY,
        exp_date=DAY,
        department=CODE,
        fqhc_enc_ind=FLAG,
        delete_ind=FLAG,
    ),
    "mstr_lists": _struct_type(
        item_id=GUID,
        list_type=TEXT,
        description=TEXT,
        delete_ind=FLAG,
        primary_care_ind=FLAG,
        licensed_ind=FLAG,
        location_subgroup=CODE,
        place_of_service=CODE,
        financial_class=CODE,
    ),
    "code_tables": _struct_type(
        code=CODE,
        code_type=TEXT,
        maps_to=CODE,
        description=TEXT,
        order_type=CODE,
        system_id=CODE,
        delete_ind=FLAG,
    ),
    "dosage_orders": _struct_type(
        dosage_id=TEXT,
        frequency_low=DecimalType(3, 0),
        interval_low=DecimalType(3, 0),
        dosage_low=DecimalType(12, 4),
        dosage_form_amount_low=DecimalType(12, 4),
        interval_unit_low=CODE,
    ),
}


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Return ``df`` with exactly the columns and types of ``schema``.

    Columns and nested fields are matched by name. A missing one raises ``SchemaError``, because
    reading it as null would silently produce an empty report.
    """
    actual_types = _field_types(df.schema, schema, table_name)
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(
            _cast_to_declared_type(
                col(f.name), actual_types[f.name], f.dataType, f"{table_name}.{f.name}"
            ).alias(f.name)
            for f in schema
        )
    )


def _field_types(
    actual: StructType, declared: StructType, path: str
) -> dict[str, DataType]:
    actual_types = {field.name.lower(): field.dataType for field in actual}
    missing = [name for name in declared.names if name not in actual_types]
    if missing:
        raise SchemaError(f"{path} lacks {', '.join(missing)}")
    return actual_types


def _cast_to_declared_type(
    value: Column, actual: DataType, declared: DataType, path: str
) -> Column:
    if actual.simpleString() == declared.simpleString():
        return value
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        element_types = actual.elementType, declared.elementType
        return transform(
            value, lambda element: _cast_to_declared_type(element, *element_types, path)
        )
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        actual_types = _field_types(actual, declared, path)
        fields = [
            _cast_to_declared_type(
                value[f.name], actual_types[f.name], f.dataType, f"{path}.{f.name}"
            ).alias(f.name)
            for f in declared
        ]
        return when(value.isNotNull(), struct(*fields))
    if any(
        isinstance(data_type, (ArrayType, StructType))
        for data_type in (actual, declared)
    ):
        raise SchemaError(
            f"{path} is {actual.simpleString()}, not {declared.simpleString()}"
        )
    return value.cast(declared)
