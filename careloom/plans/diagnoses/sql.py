"""DuckDB SQL for the standard diagnosis tables and reports."""

from careloom.plans import sql_terms as t

DIAGNOSIS_FACTS = f"""
    SELECT source, record_id, slot, person_id, dx AS code, service_day AS dx_date, is_void
    FROM {t.SERVICE_DIAGNOSES}
    UNION ALL
    SELECT 'problem', person_id::VARCHAR, place, person_id, dx, dx_date, false
    FROM {t.PROBLEMS} WHERE dx IS NOT NULL"""

DIAGNOSIS_REGISTRY_UPSERT = f"""
    SELECT person_id, dx AS code, min(service_day) AS first_date, max(service_day) AS last_date,
           count(DISTINCT (source, record_id)) AS records
    FROM {t.SERVICE_DIAGNOSES}
    WHERE NOT is_void AND amount >= 0 AND service_day IS NOT NULL GROUP BY 1, 2"""

VALUE_SET_PREVALENCE = f"""
    SELECT value_set, in_year AS year, count(*) AS patients,
           count(*) FILTER (nth_year = 1) AS new_patients
    FROM (SELECT maps_to AS value_set, in_year,
                 row_number() OVER (PARTITION BY maps_to, person_id ORDER BY in_year) AS nth_year
          FROM (SELECT person_id, year(service_day)::INT AS in_year, dx AS code
                FROM {t.SERVICE_DIAGNOSES} WHERE NOT is_void
                UNION ALL
                SELECT person_id, year({t.day("start_date")})::INT, maps_to
                FROM patient_medication JOIN {t.entries("drug")} ON code = {t.code("medid")})
          JOIN {t.entries("value_set")} USING (code)
          WHERE in_year IS NOT NULL AND maps_to IS NOT NULL GROUP BY maps_to, person_id, in_year)
    GROUP BY 1, 2"""

TOP_DIAGNOSES_BY_LOCATION = f"""
    SELECT location_id,
           (row_number() OVER (PARTITION BY location_id ORDER BY patients DESC, visits DESC, dx)
           )::INT AS rank,
           dx AS code,
           (SELECT min(description) FROM {t.entries("diagnosis")} d
            WHERE d.code = dx AND delete_ind <> 'Y') AS description,
           patients, visits
    FROM (SELECT location_id, dx, count(DISTINCT s.person_id) AS patients,
                 count(DISTINCT enc_id) AS visits
          FROM {t.SERVICE_DIAGNOSES} s JOIN patient_encounter USING (enc_id)
          WHERE source = 'charge' AND NOT is_void AND year(service_day) = 2017
            AND location_id IS NOT NULL GROUP BY 1, 2)
    QUALIFY rank <= 10"""

DIAGNOSIS_PAIRS = f"""
    WITH held AS (
        SELECT person_id, dx, count(*) OVER (PARTITION BY dx) AS holders
        FROM {t.SERVICE_DIAGNOSES}
        WHERE NOT is_void
          AND person_id NOT IN (SELECT person_id FROM person WHERE report_exclude_ind = 'Y')
        GROUP BY 1, 2)
    SELECT *, patients * (SELECT count(DISTINCT person_id) FROM held) / (patients_a * patients_b)
           AS lift
    FROM (SELECT a.dx AS code_a, b.dx AS code_b, count(*) AS patients, a.holders AS patients_a,
                 b.holders AS patients_b
          FROM held a JOIN held b ON a.person_id = b.person_id AND a.dx < b.dx GROUP BY ALL)
    WHERE patients >= 3"""
