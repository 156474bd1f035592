"""DuckDB SQL equivalents of the standard lab billing queries."""

from careloom.plans import sql_terms as t

_TESTS = f"""(
    SELECT DISTINCT * REPLACE (
               {t.code("test_code_id")} AS test_code_id, {t.code("order_type")} AS order_type,
               {t.code("lab_id")} AS lab_id),
           enc_timestamp::DATE AS service_date
    FROM lab_order_tests)"""

_PENDING_TESTS = f"""(
    SELECT *, (SELECT min(maps_to) FROM {t.entries("lab_test")} x
               WHERE x.code = w.test_code_id AND x.order_type = w.order_type
                 AND x.system_id = w.lab_id AND x.delete_ind <> 'Y') AS sim_code
    FROM {_TESTS} w
    WHERE delete_ind <> 'Y' AND collection_time IS NOT NULL AND charge_id IS NULL
      AND test_code_id <> 'NG999125')"""

_PRICES = f"""(
    SELECT {t.code("service_item_id")} AS service, current_price, description,
           {t.code("cpt4_code_id")} AS billing_code, {t.code("place_of_service")} AS item_place,
           {t.code("modifier_1")} AS first_modifier, {t.code("modifier_2")} AS second_modifier,
           {t.day("eff_date", t.MIN_DATE)} AS first_day
    FROM service_item_mstr
    WHERE {t.code("service_item_lib_id")} = 'MAIN' AND delete_ind = 'N'
      AND current_price IS NOT NULL AND first_day <= {t.TODAY}
      AND {t.day("exp_date", t.MIN_DATE)} >= {t.TODAY}
      AND billing_code IN (SELECT code FROM {t.entries("cpt4")})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY service
        ORDER BY first_day DESC, current_price, service_item_id, service_item_lib_id,
                 description NULLS FIRST, cpt4_code_id, place_of_service NULLS FIRST,
                 modifier_1 NULLS FIRST, modifier_2 NULLS FIRST))"""

_PRICED_LINES = f"""(
    WITH prices AS {_PRICES}, bundles AS {t.entries("bundle")},
    expanded AS (
        SELECT w.*, if(group_name IS NULL, sim_code, m.maps_to) AS service
        FROM (SELECT *, (SELECT min(code) FROM bundles WHERE code = sim_code) AS group_name
              FROM {_PENDING_TESTS}) w
        LEFT JOIN bundles m ON m.code = group_name AND m.maps_to IS NOT NULL)
    SELECT *, (row_number() OVER (test ORDER BY service))::INT AS line_nbr,
           (count(*) OVER test)::INT AS max_nbr,
           CASE WHEN sim_code IS NULL THEN 'unmapped' WHEN service IS NULL THEN 'empty_bundle'
                WHEN count(current_price) OVER test < count(*) OVER test THEN 'unpriced'
           END AS error
    FROM expanded LEFT JOIN prices USING (service) WINDOW test AS (PARTITION BY order_test_id))"""

LAB_SERVICE_LINES = f"""
    SELECT order_test_id, line_nbr, service_date, group_name, service AS service_item_id,
           current_price AS amount, error
    FROM {_PRICED_LINES}"""

LAB_BILLABILITY = f"""
    SELECT order_test_id, rendering_provider_id AS provider_id, location_id,
           cob1_payer_id AS primary_payer_id,
           coalesce(lab_id IN ('3270', '3271') AND {t.code("financial_class")} LIKE 'MEDICARE%',
                    false) AS medicare_override,
           lab_id IS DISTINCT FROM '2290' AND NOT medicare_override AS is_billable
    FROM {_TESTS} LEFT JOIN patient_encounter USING (enc_id, person_id)
    LEFT JOIN mstr_lists ON item_id = cob1_payer_id"""

LAB_DIAGNOSIS_SLOTS = f"""
    SELECT order_test_id, codes[1] AS dx_code_1, codes[2] AS dx_code_2, codes[3] AS dx_code_3,
           codes[4] AS dx_code_4,
           (SELECT min(maps_to) FROM {t.entries("diagnosis")} d
            WHERE d.code = codes[1] AND d.delete_ind <> 'Y') AS dx_library
    FROM {_TESTS} LEFT JOIN (
        SELECT order_test_id,
               list(dx ORDER BY entry.unique_diag_num DESC NULLS LAST, dx NULLS LAST) AS codes
        FROM (SELECT *, {t.code("entry.diagnosis_code_id")} AS dx
              FROM (SELECT order_test_id, unnest(diagnoses) AS entry FROM {_TESTS}))
        GROUP BY 1) USING (order_test_id)"""

_ENCOUNTER_JOIN = """
    JOIN (SELECT enc_id, location_id AS enc_location_id FROM patient_encounter
          WHERE location_id IS NOT NULL) USING (enc_id)
    JOIN (SELECT person_id FROM person) USING (person_id)"""

LAB_WORKLIST = f"""
    SELECT order_test_id, person_id, enc_id, test_code_id, order_type, lab_id, enc_location_id
    FROM {_PENDING_TESTS} {_ENCOUNTER_JOIN} WHERE service_date = {t.TODAY}"""

BILLING_LINES = f"""(
    SELECT *, error IS NULL AS passed, if(passed, current_price, NULL) AS amount,
           if(passed, coalesce(item_place, site_place), NULL) AS place_of_service,
           passed AND lab_id <> '2290' AND NOT (medicare_override AND service <> '85610'
               AND first_modifier IS DISTINCT FROM 'QW' AND second_modifier IS DISTINCT FROM 'QW')
               AS charged,
           if(passed, {t.guid("lab_procedure", "order_test_id", "line_nbr")}, NULL) AS uniq_id,
           if(passed AND max_nbr > 1, {t.guid("lab_bundle", "order_test_id")}, uniq_id) AS stamp
    FROM {_PRICED_LINES} {_ENCOUNTER_JOIN}
    JOIN ({LAB_BILLABILITY}) USING (order_test_id)
    JOIN ({LAB_DIAGNOSIS_SLOTS}) USING (order_test_id)
    LEFT JOIN (SELECT item_id AS location_id, {t.code("place_of_service")} AS site_place
               FROM mstr_lists) USING (location_id))"""

_TODAYS_LINES = f"(FROM {BILLING_LINES} WHERE service_date = {t.TODAY})"

LAB_CHARGE_GENERATION = f"""
    SELECT order_test_id, line_nbr, person_id, enc_id, service AS service_item_id, amount, error,
           charged, uniq_id
    FROM {_TODAYS_LINES}"""

LAB_PROCEDURE_POSTING = f"""
    SELECT order_test_id, line_nbr, uniq_id, person_id, enc_id, provider_id, location_id,
           group_name, service AS service_item_id, description, service_date,
           service AS cpt4_code_id, first_modifier AS modifier_1, second_modifier AS modifier_2,
           dx_code_1, dx_code_2, dx_code_3, dx_code_4, dx_library, place_of_service, 1 AS units,
           amount
    FROM {_TODAYS_LINES} WHERE passed"""

LAB_PENDING_CHARGES = f"""
    SELECT '0001' AS practice_id, enc_id, uniq_id, 1 AS created_by, {t.NOW} AS create_timestamp,
           1 AS modified_by, {t.NOW} AS modify_timestamp
    FROM {_TODAYS_LINES} WHERE charged"""

LAB_CLAIM_EXPORT = f"""
    WITH lines AS (
        SELECT *, (row_number() OVER (claim ORDER BY order_test_id, line_nbr))::INT AS claim_line,
               (sum(amount) OVER claim)::DECIMAL(29, 2) AS claim_amount
        FROM {_TODAYS_LINES} WHERE charged WINDOW claim AS (PARTITION BY enc_id, person_id)),
    uses AS (
        SELECT enc_id, person_id, claim_line, dx, min(slot) AS slot
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS slot,
                     unnest([dx_code_1, dx_code_2, dx_code_3, dx_code_4]) AS dx FROM lines)
        WHERE dx IS NOT NULL GROUP BY ALL),
    places AS (
        SELECT enc_id, person_id, dx, row_number() OVER (
                   PARTITION BY enc_id, person_id ORDER BY min(claim_line * 4 + slot)) AS place
        FROM uses GROUP BY 1, 2, 3),
    pointed AS (
        SELECT enc_id, person_id, claim_line, string_agg(place, '|' ORDER BY slot) AS pointers
        FROM uses JOIN places USING (enc_id, person_id, dx) GROUP BY ALL),
    listed AS (
        SELECT enc_id, person_id, string_agg(dx, '|' ORDER BY place) AS codes
        FROM places GROUP BY ALL)
    SELECT order_test_id, line_nbr, enc_id, person_id,
           nullif(primary_payer_id, '00000000-0000-0000-0000-000000000000') AS payer_id,
           claim_line, service AS service_item_id, amount, coalesce(pointers, '') AS pointers,
           coalesce(codes, '') AS claim_diagnoses, claim_amount, '00001' AS enterprise_id,
           '0001' AS practice_id, 'EHR' AS source_product_id
    FROM lines LEFT JOIN pointed USING (enc_id, person_id, claim_line)
    LEFT JOIN listed USING (enc_id, person_id)"""


def _log_columns(note: str) -> str:
    return f"""
        order_test_id, line_nbr, person_id, enc_id, test_code_id AS labtest_key, order_type, lab_id,
        service AS sim_code, dx_code_1, dx_code_2, dx_code_3, dx_code_4, provider_id, location_id,
        NOT passed AS is_error, is_billable, primary_payer_id, group_name AS sim_group_name,
        if(passed, description, NULL) AS sim_description, place_of_service,
        if(passed, billing_code, NULL) AS cpt4_code_id, max_nbr, amount AS sim_price, dx_library,
        coalesce(error, '{note}') AS error_desc, service_date"""


LAB_AUDIT_LOG = f"""
    SELECT {_log_columns("Procedure posted.")}, uniq_id, stamp AS charge_id, {t.NOW} AS run_time,
           1 AS error_code
    FROM {_TODAYS_LINES}"""

LAB_DRY_RUN_LOG = f"""
    SELECT {_log_columns("TEST RUN: No attempt to insert patient procedure and/or pending charge.")}
    FROM {BILLING_LINES}
    WHERE service_date = {t.TODAY} - 1 AND enc_location_id = '8fe05b5e-d819-4f21-9141-2c6e491f3049'
"""

LAB_ENCOUNTER_BILLABLE_MERGE = f"""
    SELECT enc_id, if(lines > 0, 'Y', e.billable_ind) AS billable_ind,
           lines IS NOT NULL AND e.billable_ind IS DISTINCT FROM 'Y' AS changed,
           coalesce(lines, 0) AS new_charges, coalesce(total, 0)::DECIMAL(29, 2) AS new_amount
    FROM patient_encounter e LEFT JOIN (
        SELECT enc_id, count(*) AS lines, sum(amount) AS total
        FROM {_TODAYS_LINES} WHERE charged GROUP BY 1) USING (enc_id)"""

LAB_TEST_STAMPS = f"""
    SELECT order_test_id,
           CASE WHEN q.charge_id IS NOT NULL THEN 'already_stamped'
                WHEN passed THEN if(max_nbr = 1, 'single', 'multiple')
                WHEN NOT passed THEN 'failed' ELSE 'untouched' END AS state,
           if(passed, max_nbr, 0)::BIGINT AS posted_lines,
           coalesce(q.charge_id, stamp) AS charge_id, uniq_id AS first_procedure_id
    FROM {_TESTS} q LEFT JOIN (FROM {_TODAYS_LINES} WHERE line_nbr = 1) USING (order_test_id)"""

LAB_BACKLOG_AGING = f"""
    SELECT coalesce(q.lab_id, '(none)') AS lab_id,
           CASE WHEN service_date < {t.TODAY} - 30 THEN '31+'
                WHEN service_date < {t.TODAY} - 7 THEN '8-30'
                WHEN service_date < {t.TODAY} - 1 THEN '2-7' ELSE '1' END AS age_band,
           CASE WHEN collection_time IS NULL THEN 'not_collected'
                WHEN coalesce(test_code_id, 'NG999125') = 'NG999125' THEN 'denied_code'
                WHEN enc_location_id IS NULL THEN 'no_chart'
                WHEN collection_time::DATE > service_date THEN 'collected_late'
                ELSE 'waiting' END AS cause,
           count(*) AS tests, count(DISTINCT order_num) AS orders, min(service_date) AS oldest_date
    FROM {_TESTS} q
    LEFT JOIN (SELECT order_test_id, enc_location_id FROM {_TESTS} {_ENCOUNTER_JOIN}) USING (order_test_id)
    WHERE delete_ind <> 'Y' AND charge_id IS NULL AND service_date < {t.TODAY} GROUP BY 1, 2, 3"""

LAB_CROSSWALK_GAPS = f"""
    SELECT test_code_id, coalesce(l.order_type, '(none)') AS order_type,
           coalesce(l.lab_id, '(none)') AS lab_id, sim_code, error AS problem,
           string_agg(DISTINCT service, '|' ORDER BY service) FILTER (current_price IS NULL)
               AS unpriced_services,
           count(DISTINCT order_test_id) AS tests, count(DISTINCT person_id) AS patients
    FROM {_PRICED_LINES} l WHERE error IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""
