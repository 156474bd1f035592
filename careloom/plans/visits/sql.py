"""DuckDB SQL for the visit reports and the exact counts that the sketches approximate."""

from careloom.plans import sql_terms as t

APPOINTMENT_KEPT_RATES = f"""
    SELECT *, {t.percent("kept", "standing")} AS percent, percent || '%' AS percent_label FROM (
        SELECT coalesce(site, '(all)') AS location_id, coalesce(in_month, '(all)') AS month,
               count(*) AS booked, count(*) FILTER ({t.IS_STANDING}) AS standing,
               count(*) FILTER ({t.IS_STANDING} AND appt_kept_ind = 'Y') AS kept
        FROM (SELECT *, {t.day("appt_date")} AS appt_day, strftime(appt_day, '%Y-%m') AS in_month,
                     coalesce(location_id, '(none)') AS site
              FROM appointments)
        WHERE delete_ind <> 'Y' AND person_id IS NOT NULL AND appt_day < {t.TODAY}
        GROUP BY ROLLUP (site, in_month))"""

BEHAVIOURAL_CARE_EPISODES = f"""
    WITH care AS (
        SELECT DISTINCT person_id, service_day FROM {t.SERVICES}
        WHERE NOT is_void AND {t.IS_BEHAVIOURAL} AND service_day IS NOT NULL),
    starts AS (
        SELECT person_id, service_day AS start_date,
               (row_number() OVER (PARTITION BY person_id ORDER BY service_day))::INT AS episode_nbr
        FROM care a WHERE NOT EXISTS (
            FROM care b WHERE b.person_id = a.person_id
            AND a.service_day - b.service_day BETWEEN 1 AND 90))
    SELECT c.person_id, episode_nbr, start_date, max(service_day) AS end_date,
           count(*) AS care_days, end_date >= DATE '2017-10-17' AS ongoing
    FROM care c ASOF JOIN starts s ON c.person_id = s.person_id AND service_day >= start_date
    GROUP BY 1, 2, 3"""

EXACT_PATIENT_COUNTS = """
    SELECT coalesce(site, '(all)'), coalesce(in_month, '(all)'), count(*), count(DISTINCT person_id)
    FROM (SELECT person_id, coalesce(location_id, '(none)') AS site,
                 strftime(enc_timestamp, '%Y-%m') AS in_month
          FROM patient_encounter WHERE enc_timestamp IS NOT NULL)
    GROUP BY CUBE (site, in_month)"""

EXACT_ACTIVE_PATIENTS = f"""
    SELECT rendering_provider_id, month_start, count(*), count(DISTINCT person_id)
    FROM {t.MEDICAL_VISITS} JOIN {t.month_starts("2016-01-01", "2018-01-01")}
        ON enc_timestamp >= month_start - INTERVAL 24 MONTH AND enc_timestamp < month_start
    WHERE rendering_provider_id IS NOT NULL GROUP BY 1, 2"""

VISIT_CHARGE_CAPTURE = f"""
    WITH kept AS (
        SELECT person_id, {t.day("appt_date")} AS visit_date, appt_id,
               row_number() OVER (PARTITION BY person_id, visit_date
                                  ORDER BY begintime NULLS LAST, appt_id) AS place
        FROM appointments
        WHERE {t.IS_STANDING} AND appt_kept_ind = 'Y' AND person_id IS NOT NULL
          AND visit_date < {t.TODAY}),
    seen AS (
        SELECT person_id, enc_timestamp::DATE AS visit_date, enc_id, billable_ind,
               row_number() OVER (PARTITION BY person_id, visit_date
                                  ORDER BY enc_timestamp, enc_id) AS place
        FROM patient_encounter WHERE visit_date < {t.TODAY}),
    billed AS (SELECT source_id, count(*) AS lines, sum(amt) AS net FROM {t.CHARGES} GROUP BY 1)
    SELECT person_id, visit_date, place::INT AS visit_nbr, appt_id, enc_id,
           coalesce(lines, 0) AS charges, coalesce(net, 0)::DECIMAL(29, 2) AS net_amount,
           CASE WHEN enc_id IS NULL THEN 'no_encounter' WHEN net > 0 THEN 'billed'
                WHEN lines > 0 THEN 'nothing_due' WHEN billable_ind = 'Y' THEN 'missing_charge'
                ELSE 'not_billable' END AS finding
    FROM kept FULL JOIN seen USING (person_id, visit_date, place)
    LEFT JOIN billed ON source_id = enc_id"""
