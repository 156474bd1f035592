"""DuckDB SQL for the standard insurance coverage reports."""

from careloom.plans import sql_terms as t

_POLICIES = f"""(
    SELECT person_id, {t.code("financial_class")} AS payer_class,
           coalesce({t.day("entry.policy_eff_date")}, {t.MIN_DATE}) AS first_day,
           coalesce({t.day("entry.policy_exp_date")}, {t.MAX_DATE}) AS final_day
    FROM {t.unnest_person_array("policies")} JOIN mstr_lists ON item_id = entry.payer_id
    WHERE entry.active_ind = 'Y' AND payer_class IS NOT NULL AND first_day <= final_day)"""

_INSURANCE = f"(FROM {_POLICIES} WHERE payer_class NOT IN ('SELF PAY', 'SLIDING FEE'))"

COVERAGE_FLAGS = f"""
    SELECT appt_id, a.person_id, appt_day AS appt_date,
           0 < count(*) FILTER (payer_class IN ('MEDICARE FQHC', 'MEDICARE HMO')) AS has_medicare,
           0 < count(*) FILTER (payer_class IN ('MD TENNCARE', 'MEDICAID', 'DD TENNCARE'))
               AS has_medicaid,
           0 < count(*) FILTER (payer_class IN (
               'COMMERCIAL', 'SAFETY NET', 'SBG SPECIAL BILLING GROUP')) AS has_commercial
    FROM (SELECT *, {t.day("appt_date")} AS appt_day FROM appointments) a
    LEFT JOIN {_POLICIES} p
        ON p.person_id = a.person_id AND appt_day BETWEEN first_day AND final_day
    WHERE a.person_id IS NOT NULL AND appt_day IS NOT NULL GROUP BY 1, 2, 3"""

COVERAGE_SPANS = f"""
    WITH held AS {_INSURANCE},
    starts AS (
        SELECT DISTINCT person_id, first_day AS span_start FROM held a WHERE NOT EXISTS (
            FROM held b WHERE b.person_id = a.person_id
            AND a.first_day - 1 BETWEEN b.first_day AND b.final_day)),
    ends AS (
        SELECT DISTINCT person_id, final_day FROM held a WHERE NOT EXISTS (
            FROM held b WHERE b.person_id = a.person_id
            AND a.final_day + 1 BETWEEN b.first_day AND b.final_day)),
    spans AS (
        SELECT person_id, span_start, min(final_day) FILTER (final_day >= span_start) AS span_end,
               max(final_day) FILTER (final_day < span_start) AS end_before
        FROM starts JOIN ends USING (person_id) GROUP BY 1, 2)
    SELECT person_id, span_start, span_end, count(*) AS policies,
           (span_start - end_before - 1)::INT AS gap_days
    FROM spans JOIN held USING (person_id)
    WHERE first_day BETWEEN span_start AND span_end GROUP BY ALL"""

COVERAGE_MEMBER_MONTHS = f"""
    SELECT month_start, payer_class AS financial_class, count(*) FILTER (is_member) AS members,
           count(*) FILTER (is_member AND NOT was_member) AS gained,
           count(*) FILTER (was_member AND NOT is_member) AS lost
    FROM (SELECT month_start, payer_class, person_id,
                 bool_or(month_start <= final_day) AS is_member,
                 bool_or(month_start - INTERVAL 1 MONTH BETWEEN first_day AND final_day)
                     AS was_member
          FROM {_POLICIES}
          JOIN {t.month_starts("2015-01-01", "2018-01-01")} ON first_day <= month_start
          GROUP BY ALL)
    GROUP BY 1, 2 HAVING members + lost > 0"""

UNINSURED_CHARGE_TOTALS = f"""
    SELECT date_trunc('month', service_day)::DATE AS month_start,
           coalesce(e.location_id, '(none)') AS location_id, count(*) AS charges,
           coalesce(sum(amt), 0)::DECIMAL(29, 2) AS amount,
           count(*) FILTER (uninsured) AS uninsured_charges,
           coalesce(sum(amt) FILTER (uninsured), 0)::DECIMAL(29, 2) AS uninsured_amount,
           count(DISTINCT c.person_id) FILTER (uninsured) AS uninsured_patients
    FROM (SELECT *, NOT EXISTS (FROM {_INSURANCE} p WHERE p.person_id = c.person_id
                                AND service_day BETWEEN first_day AND final_day) AS uninsured
          FROM {t.CHARGES} c WHERE service_day IS NOT NULL) c
    LEFT JOIN patient_encounter e ON enc_id = source_id GROUP BY 1, 2"""

VISIT_PAYER_CORRECTION = f"""
    WITH insurers AS (
        SELECT item_id FROM mstr_lists
        WHERE {t.code("financial_class")} NOT IN ('SELF PAY', 'SLIDING FEE')),
    policies AS (
        SELECT person_id, entry.payer_id AS payer, {t.day("entry.policy_eff_date")} AS first_day,
               {t.day("entry.policy_exp_date")} AS final_day
        FROM {t.unnest_person_array("policies")}
        WHERE entry.active_ind = 'Y' AND entry.payer_id IN (FROM insurers)),
    covering AS (
        SELECT enc_id, count(*) FILTER (payer = cob1_payer_id) > 0 AS names_old,
               first(payer ORDER BY first_day DESC NULLS LAST, payer) AS new_payer_id
        FROM patient_encounter JOIN policies USING (person_id)
        WHERE coalesce(first_day <= enc_timestamp::DATE, true)
          AND coalesce(final_day >= enc_timestamp::DATE, true)
        GROUP BY enc_id),
    judged AS (
        SELECT *, coalesce(cob1_payer_id IN (FROM insurers), false) AS was_insurer
        FROM patient_encounter LEFT JOIN covering USING (enc_id)
        WHERE enc_timestamp <= {t.NOW} AND person_id IN (SELECT person_id FROM person)),
    billed AS (
        SELECT source_id AS enc_id, count(*) AS n, sum(amt) AS net FROM {t.CHARGES} GROUP BY 1)
    SELECT enc_id, person_id, cob1_payer_id AS old_payer_id, new_payer_id,
           CASE WHEN new_payer_id IS NULL THEN 'not_covered' WHEN was_insurer THEN 'wrong_insurer'
                ELSE 'coverage_found' END AS finding,
           coalesce(n, 0) AS charges, coalesce(net, 0)::DECIMAL(29, 2) AS net_amount
    FROM judged LEFT JOIN billed USING (enc_id)
    WHERE if(new_payer_id IS NULL, was_insurer, NOT names_old)"""
