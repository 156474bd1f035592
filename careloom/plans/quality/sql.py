"""DuckDB reference SQL for the standard loads and data-quality reports."""

from careloom.plans import sql_terms as t


def _any_malformed_date_sql(*date_cols: str) -> str:
    return " OR ".join(
        f"({t.code(column)} IS NOT NULL AND {t.day(column)} IS NULL)"
        for column in date_cols
    )


CHART_HISTORY_LOAD = f"""
    SELECT person_id, 'policy' AS kind, place AS position, entry.payer_id AS value,
           {t.day("entry.policy_eff_date")} AS start_date,
           {t.day("entry.policy_exp_date")} AS end_date,
           {_any_malformed_date_sql("entry.policy_eff_date", "entry.policy_exp_date")} AS malformed
    FROM {t.unnest_person_array("policies")} WHERE entry IS NOT NULL
    UNION ALL
    SELECT person_id, 'income', place, {t.code("entry.family_income_interval")},
           {t.day("entry.eff_date", t.MIN_DATE)}, {t.day("entry.exp_date", t.MIN_DATE)},
           {_any_malformed_date_sql("entry.eff_date", "entry.exp_date")}
    FROM {t.unnest_person_array("family_info")} WHERE entry IS NOT NULL
    UNION ALL
    SELECT person_id, 'problem', place, {t.code("entry.concept_id")},
           {t.day_or_entry_date("entry.onset_date", "entry.create_timestamp")}, NULL,
           {_any_malformed_date_sql("entry.onset_date")}
    FROM {t.unnest_person_array("problems")} WHERE entry IS NOT NULL"""


def _build_column_profile_sql(table: str, column: str, is_day: bool = True) -> str:
    parsed_expr = t.day(column) if is_day else t.scaled_number(column)
    date_expr = "parsed" if is_day else "NULL::DATE"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER (raw IS NULL) AS null_rows,
               count(*) FILTER (trim(raw, ' ') = '') AS blank_rows, count(parsed) AS valid_rows,
               count(*) FILTER (trim(raw, ' ') <> '' AND parsed IS NULL) AS malformed_rows,
               min({date_expr}) AS earliest, max({date_expr}) AS latest
        FROM (SELECT {column} AS raw, {parsed_expr} AS parsed FROM {table})"""


RAW_VALUE_PROFILE = " UNION ALL ".join(
    [
        _build_column_profile_sql("person", "date_of_birth"),
        _build_column_profile_sql("patient_procedure", "service_date"),
        _build_column_profile_sql("charges", "begin_date_of_service"),
        _build_column_profile_sql("patient_medication", "start_date"),
        _build_column_profile_sql("appointments", "appt_date"),
        _build_column_profile_sql("patient_provider", "eff_date"),
        _build_column_profile_sql("patient_provider", "exp_date"),
        _build_column_profile_sql("patient_medication", "rx_quanity", is_day=False),
        _build_column_profile_sql("patient_medication", "rx_refills", is_day=False),
        _build_column_profile_sql("patient_medication", "doses_taken", is_day=False),
        _build_column_profile_sql("patient_medication", "doses_due", is_day=False),
    ]
)


def _build_missing_references_sql(
    table: str, column: str, target_table: str, target_key: str
) -> str:
    foreign_key_expr, target_key_expr = (
        (t.code(column), t.code(target_key))
        if target_key == "service_item_id"
        else (column, target_key)
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, used::VARCHAR AS missing_value,
               count(*) AS affected_rows
        FROM (SELECT DISTINCT *, {foreign_key_expr} AS used FROM {table})
        ANTI JOIN (SELECT {target_key_expr} AS used FROM {target_table}) USING (used)
        WHERE used IS NOT NULL GROUP BY used"""


BROKEN_REFERENCE_AUDIT = " UNION ALL ".join(
    [
        _build_missing_references_sql(
            "patient_encounter", "person_id", "person", "person_id"
        ),
        _build_missing_references_sql(
            "patient_procedure", "person_id", "person", "person_id"
        ),
        _build_missing_references_sql("charges", "person_id", "person", "person_id"),
        _build_missing_references_sql(
            "appointments", "person_id", "person", "person_id"
        ),
        _build_missing_references_sql(
            "lab_order_tests", "person_id", "person", "person_id"
        ),
        _build_missing_references_sql(
            "patient_provider", "person_id", "person", "person_id"
        ),
        _build_missing_references_sql(
            "patient_procedure", "enc_id", "patient_encounter", "enc_id"
        ),
        _build_missing_references_sql(
            "lab_order_tests", "enc_id", "patient_encounter", "enc_id"
        ),
        _build_missing_references_sql(
            "charges", "source_id", "patient_encounter", "enc_id"
        ),
        _build_missing_references_sql("charges", "link_id", "charges", "charge_id"),
        _build_missing_references_sql(
            "charges", "emr_uniq_id", "patient_procedure", "uniq_id"
        ),
        _build_missing_references_sql(
            "patient_encounter", "location_id", "mstr_lists", "item_id"
        ),
        _build_missing_references_sql(
            "appointments", "location_id", "mstr_lists", "item_id"
        ),
        _build_missing_references_sql(
            "patient_procedure",
            "service_item_id",
            "service_item_mstr",
            "service_item_id",
        ),
        _build_missing_references_sql(
            "charges", "service_item_id", "service_item_mstr", "service_item_id"
        ),
    ]
)


def _build_control_totals_sql(
    table: str, date_col: str, codes_expr: str = "[]", amount_expr: str = "0"
) -> str:
    date_expr = (
        "enc_timestamp::DATE" if date_col == "enc_timestamp" else t.day(date_col)
    )
    day_label = f"""coalesce(({date_expr})::VARCHAR, CASE WHEN {date_col} IS NULL THEN '(null)'
        WHEN trim({date_col}::VARCHAR, ' ') = '' THEN '(blank)' ELSE '(invalid)' END)"""
    cleaned_codes = f"[{t.code('dx')} FOR dx IN flatten(list({codes_expr}::VARCHAR[]))]"
    return f"""
        SELECT '{table}' AS table_name, event_day, count(*) AS stored_rows,
               any_value(delivered) AS source_rows, count(DISTINCT person_id) AS patients,
               len(list_distinct({cleaned_codes})) AS diagnosis_codes,
               coalesce(sum({amount_expr}), 0)::DECIMAL(29, 2) AS amount
        FROM (SELECT DISTINCT *, {day_label} AS event_day FROM {table})
        JOIN (SELECT {day_label} AS event_day, count(*) AS delivered FROM {table} GROUP BY 1)
            USING (event_day)
        GROUP BY event_day"""


PREPARED_CHART_LOAD = " UNION ALL ".join(
    [
        _build_control_totals_sql("patient_encounter", "enc_timestamp"),
        _build_control_totals_sql(
            "patient_procedure",
            "service_date",
            f"[{', '.join(f'diagnosis_code_id_{slot}' for slot in range(1, 13))}]",
            "amount",
        ),
        _build_control_totals_sql(
            "charges",
            "begin_date_of_service",
            "[icd9cm_code_id, icd9cm_code_id_2, icd9cm_code_id_3, icd9cm_code_id_4]",
            "amt",
        ),
        _build_control_totals_sql("patient_medication", "start_date"),
        _build_control_totals_sql("appointments", "appt_date"),
        _build_control_totals_sql(
            "lab_order_tests",
            "enc_timestamp",
            "[entry.diagnosis_code_id FOR entry IN diagnoses]",
        ),
    ]
)
