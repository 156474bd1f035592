"""DuckDB SQL for the standard safety-net reports."""

from careloom.plans import sql_terms as t
from careloom.plans.coverage import sql as coverage

LATEST_APPOINTMENT = f"""
    SELECT person_id, appt_id, appt_day AS appt_date, begintime, appt_kept_ind
    FROM (SELECT *, {t.day("appt_date")} AS appt_day FROM appointments WHERE {t.IS_STANDING})
    WHERE appt_day BETWEEN DATE '2018-01-01' AND DATE '2018-01-30' AND person_id IS NOT NULL
      AND person_id NOT IN (SELECT person_id FROM person WHERE report_exclude_ind = 'Y')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY person_id ORDER BY appt_day DESC, begintime DESC NULLS LAST, appt_id DESC)"""

QUALIFYING_DIAGNOSIS = f"""
    SELECT person_id, dx AS last_qual_dx, service_day AS dx_date, min(description) AS dx_description
    FROM (FROM {t.SERVICE_DIAGNOSES}
          WHERE NOT is_void AND service_day BETWEEN DATE '2017-05-15' AND {t.TODAY}
            AND dx IN (SELECT code FROM {t.entries("value_set")} WHERE maps_to = 'SAFETY_NET')
            AND EXISTS (FROM service_item_mstr
                        WHERE {t.code("service_item_id")} = service
                          AND {t.code("department")} = 'BH'
                          AND (source = 'procedure' OR fqhc_enc_ind = 'Y' AND amount >= 0))
          QUALIFY 1 = row_number() OVER (PARTITION BY person_id ORDER BY service_day DESC, dx))
    JOIN {t.entries("diagnosis")} ON code = dx GROUP BY ALL"""

HOUSEHOLD_MEANS_TEST = f"""
    WITH in_force AS (
        SELECT *, {t.day("entry.eff_date", t.MIN_DATE)} AS inc_eff_date,
               {t.day("entry.exp_date", t.MIN_DATE)} AS inc_exp_date,
               entry.family_income_interval AS paid
        FROM {t.unnest_person_array("family_info")} WHERE {t.TODAY} BETWEEN inc_eff_date AND inc_exp_date
        QUALIFY 1 = row_number() OVER (PARTITION BY person_id ORDER BY inc_eff_date DESC, place))
    SELECT person_id, inc_eff_date, inc_exp_date,
           if(paid IS NULL, NULL, entry.family_income) AS family_income,
           if(paid IS NULL, NULL, entry.family_size_nbr) AS family_size,
           (family_income * if({t.code("paid")} = 'M', 12, 1))::DECIMAL(22, 2) AS annual_income,
           if(family_size BETWEEN 1 AND 8,
              [11880, 16020, 20160, 24300, 28440, 32580, 36730, 40890][family_size],
              40890 + 4160 * (coalesce(family_size, 8)::BIGINT - 8)) AS income_limit,
           coalesce(entry.refused_to_report_ind = 'Y', false) AS refused,
           NOT refused AND coalesce(annual_income, 0) <= income_limit AS passes
    FROM person LEFT JOIN in_force USING (person_id)"""

_SCREENED = f"""(
    SELECT l.*, a.location_id, a.event_id, a.resource_ids, med_rec_nbr, first_name, last_name,
           q.* EXCLUDE (person_id), m.* EXCLUDE (person_id),
           {t.day("date_of_birth", t.MIN_DATE)} AS born,
           CASE WHEN q.person_id IS NULL THEN 'no_diagnosis'
                WHEN has_medicare OR has_medicaid OR has_commercial THEN 'insured'
                WHEN p.person_id IS NULL THEN 'no_person'
                WHEN refused THEN 'refused'
                WHEN NOT passes THEN 'over_income'
                WHEN born IS NULL OR {t.age("born", t.TODAY)} < 19 THEN 'age'
                WHEN l.appt_date < {t.TODAY} AND l.appt_kept_ind IS DISTINCT FROM 'Y'
                THEN 'not_kept' END AS failure
    FROM ({LATEST_APPOINTMENT}) l
    JOIN appointments a ON a.appt_id = l.appt_id
    JOIN ({coverage.COVERAGE_FLAGS}) c ON c.appt_id = l.appt_id
    LEFT JOIN ({QUALIFYING_DIAGNOSIS}) q ON q.person_id = l.person_id
    LEFT JOIN ({HOUSEHOLD_MEANS_TEST}) m ON m.person_id = l.person_id
    LEFT JOIN person p ON p.person_id = l.person_id)"""

SAFETY_NET_ELIGIBILITY = f"""
    SELECT row_number() OVER (
               ORDER BY site.description NULLS FIRST, appt_date < {t.TODAY}, appt_date,
                        family_income NULLS LAST, begintime NULLS FIRST, appt_id, team.item_id
           ) AS position,
           appt_id, team.item_id AS resource_id,
           if(regexp_full_match(med_rec_nbr, '[0-9]{{1,18}}'), med_rec_nbr, NULL)::BIGINT AS mrn,
           last_name || ', ' || first_name AS patient,
           strftime(appt_date, '%b') || lpad(day(appt_date)::VARCHAR, 3, ' ')
               || strftime(appt_date, ' %Y') || lpad(strftime(clock, '%-I:%M%p'), 8, ' ')
               AS appt_time,
           if(appt_date < {t.TODAY}, 'Kept', 'Pending') AS status,
           kind.description AS appt_type, team.description AS appt_resource,
           replace(site.description, 'Clinic ', '') AS location, annual_income, family_size,
           inc_eff_date, inc_exp_date, last_qual_dx, dx_description, dx_date
    FROM (SELECT *, if(regexp_full_match(begintime, '([01][0-9]|2[0-3])[0-5][0-9]'),
                       try_strptime(begintime, '%H%M'), NULL) AS clock
          FROM {_SCREENED})
    JOIN mstr_lists site ON site.item_id = location_id
    JOIN mstr_lists kind ON kind.item_id = event_id
    JOIN mstr_lists team ON list_contains(resource_ids, team.item_id)
    WHERE failure IS NULL AND med_rec_nbr IS NOT NULL
      AND {t.code("site.location_subgroup")} <> 'SCHOOL'"""

ELIGIBILITY_FUNNEL = f"""
    WITH report AS MATERIALIZED ({SAFETY_NET_ELIGIBILITY})
    SELECT location_id, outcome, patients, {t.percent("patients", "total")} AS percent
    FROM (SELECT location_id, outcome, count(*) AS patients,
                 sum(count(*)) OVER (PARTITION BY location_id) AS total
          FROM (SELECT coalesce(location_id, '(none)') AS location_id,
                       CASE WHEN appt_id IN (SELECT appt_id FROM report)
                            THEN 'eligible' ELSE coalesce(failure, 'other') END AS outcome
                FROM {_SCREENED})
          GROUP BY 1, 2)"""

PATIENTS_BY_INCOME_BAND = f"""
    SELECT income_band, age_group, patients, {t.percent("patients", "total")} AS percent
    FROM (SELECT coalesce(band, '(all)') AS income_band, coalesce(ages, '(all)') AS age_group,
                 count(*) AS patients, max(count(*)) OVER () AS total
          FROM (SELECT {t.day("date_of_birth")} AS born, {t.age("born", t.TODAY)} AS years_old,
                       CASE WHEN refused OR annual_income IS NULL THEN 'unknown'
                            WHEN annual_income <= income_limit THEN 'to_100'
                            WHEN annual_income <= income_limit * 1.5 THEN 'to_150'
                            WHEN annual_income <= income_limit * 2 THEN 'to_200'
                            ELSE 'over_200' END AS band,
                       CASE WHEN years_old >= 65 THEN 'senior' WHEN years_old >= 19 THEN 'adult'
                            WHEN years_old < 19 THEN 'child' ELSE 'unknown' END AS ages
                FROM person JOIN ({HOUSEHOLD_MEANS_TEST}) USING (person_id)
                WHERE person_id IN (
                    SELECT person_id FROM patient_encounter WHERE year(enc_timestamp) = 2017))
          GROUP BY CUBE (band, ages))"""
