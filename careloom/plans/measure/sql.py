"""DuckDB SQL definitions of the standard screening measure reports."""

from careloom.plans import sql_terms as t

SCORED_SCREENINGS = f"""(
    SELECT *, status = 'POSITIVE' AS positive FROM (
        SELECT enc_id, person_id, enc_timestamp, enc_timestamp::DATE AS screen_date,
               coalesce(red_flag.curr_trmt = 1, false) AS in_treatment,
               coalesce(CASE WHEN red_flag IS NOT NULL THEN phq9.opt_item_1 END, 4) AS item_1,
               coalesce(CASE WHEN red_flag IS NOT NULL THEN phq9.opt_item_2 END, 4) AS item_2,
               CASE WHEN screening.txt_score IS NOT NULL THEN {t.code("screening.txt_score")}
                    WHEN [item_1, item_2] = [4, 4] THEN 'NEGATIVE'
                    WHEN list_has_any([item_1, item_2], [1, 2, 3]) THEN 'POSITIVE' END AS status
        FROM patient_encounter WHERE screening IS NOT NULL AND enc_timestamp <= {t.NOW})
    WHERE status IS NOT NULL)"""

SCREENING_RESULTS = f"""
    SELECT enc_id, person_id, screen_date, status, positive, in_treatment,
           screen_date >= DATE '2017-01-01' AND 1 = row_number() OVER (
               PARTITION BY person_id ORDER BY enc_timestamp DESC, enc_id DESC) AS is_index
    FROM {SCORED_SCREENINGS}"""


def build_cohort_sql(report_type: str) -> str:
    """Build the query that selects the cohort for a report type."""
    return f"""
        SELECT person_id, first_visit, born AS date_of_birth,
               {t.age("born", "DATE '2017-01-01'")}::INT AS age
        FROM (SELECT person_id, min(enc_timestamp)::DATE AS first_visit FROM {t.MEDICAL_VISITS}
              WHERE {t.code("uds_type")} = upper('{report_type}') AND {t.code("uds_year")} = '2017'
              GROUP BY person_id)
        LEFT JOIN (SELECT person_id, {t.day("date_of_birth", t.MIN_DATE)} AS born FROM person)
            USING (person_id)
        WHERE age IS NULL OR age >= 12"""


MEASURE_COHORT = build_cohort_sql("fqhc")

DIAGNOSIS_ONSET = f"""
    SELECT person_id, dx_date AS onset_date, if(dx_date IS NULL, NULL, dx) AS onset_code
    FROM (SELECT person_id, {t.day("raw_day", t.MIN_DATE)} AS dx_date, dx
          FROM {t.SERVICE_DIAGNOSES} WHERE NOT is_void AND amount >= 0 AND emr_uniq_id IS NULL
          UNION ALL SELECT person_id, dx_date, dx FROM {t.PROBLEMS})
    WHERE dx IN {t.MOOD_DIAGNOSES}
    QUALIFY 1 = row_number() OVER (PARTITION BY person_id ORDER BY dx_date NULLS LAST, dx)"""


def build_exclusions_sql(report_type: str) -> str:
    """Build the query that applies the exclusion rules to a report type's cohort."""
    return f"""
        WITH scored AS ({SCREENING_RESULTS}),
        anchored AS (
            SELECT person_id, screen_date, coalesce(screen_date, first_visit) AS anchor_date
            FROM ({build_cohort_sql(report_type)})
            LEFT JOIN (FROM scored WHERE is_index) USING (person_id))
        SELECT *, prior_positive OR prior_diagnosis OR prior_treatment OR prior_medication
               AS excluded
        FROM (SELECT *,
            EXISTS (FROM scored s WHERE s.person_id = a.person_id AND s.positive
                    AND s.screen_date < DATE '2017-01-01') AS prior_positive,
            EXISTS (FROM ({DIAGNOSIS_ONSET}) o WHERE o.person_id = a.person_id
                    AND o.onset_date < a.screen_date) AS prior_diagnosis,
            EXISTS (FROM scored s WHERE s.person_id = a.person_id AND s.in_treatment
                    AND s.screen_date < a.anchor_date) AS prior_treatment,
            EXISTS (FROM patient_medication m WHERE m.person_id = a.person_id
                    AND {t.code("medid")} IN {t.MOOD_DRUGS}
                    AND {t.day("start_date", t.MIN_DATE)} < a.anchor_date) AS prior_medication
            FROM anchored a)"""


MEASURE_EXCLUSIONS = build_exclusions_sql("fqhc")

BEHAVIOURAL_BOOKINGS = f"""(
    SELECT appt_id, person_id, create_timestamp::DATE AS screen_date,
           {t.day("appt_date")} AS booked_for
    FROM appointments
    WHERE delete_ind <> 'Y' AND booked_for >= screen_date
      AND event_id IN (SELECT item_id FROM mstr_lists WHERE description ILIKE 'bh%'))"""

MEASURE_FOLLOW_UP = f"""
    WITH actions (person_id, screen_date, route, precedence, booked_for) AS (
        SELECT person_id, service_day, source, if(source = 'charge', 1, 2), NULL::DATE
        FROM {t.SERVICE_DIAGNOSES}
        WHERE {t.IS_BEHAVIOURAL} AND dx IN {t.MOOD_DIAGNOSES}
          AND service IN (SELECT {t.code("service_item_id")} FROM service_item_mstr)
        UNION ALL
        SELECT person_id, {t.day("o.ordered_date")}, 'referral', 3, NULL
        FROM (SELECT person_id, unnest(chart_orders) AS o FROM patient_encounter)
        WHERE {t.code("o.act_class")} = 'REFR' AND {t.code("o.act_mood")} = 'ORD'
          AND {t.code("o.act_text")} = 'CLINICAL PSYCHOLOGY' AND o.ordered = 1
        UNION ALL
        SELECT person_id, screen_date, 'appointment', 4, booked_for FROM {BEHAVIOURAL_BOOKINGS}
        UNION ALL
        SELECT person_id, {t.day_or_entry_date("start_date", "create_timestamp")}, 'medication', 5, NULL
        FROM patient_medication WHERE {t.code("medid")} IN {t.MOOD_DRUGS})
    SELECT person_id, screen_date, route,
           if(route IS NULL, NULL, coalesce(booked_for, screen_date)) AS follow_up_date
    FROM ({SCREENING_RESULTS}) LEFT JOIN actions USING (person_id, screen_date)
    WHERE is_index AND positive
    QUALIFY 1 = row_number() OVER (PARTITION BY person_id ORDER BY precedence, booked_for)"""


def build_outcomes_sql(report_type: str) -> str:
    """Build the query that assigns an outcome to each patient in a report type's cohort."""
    return f"""
        SELECT person_id, e.screen_date, route,
               CASE WHEN excluded THEN 'excluded'
                    WHEN e.screen_date IS NULL THEN 'not_screened'
                    WHEN f.screen_date IS NOT NULL AND route IS NULL THEN 'no_follow_up'
                    ELSE 'compliant' END AS outcome
        FROM ({build_exclusions_sql(report_type)}) e LEFT JOIN ({MEASURE_FOLLOW_UP}) f USING (person_id)"""


def build_detail_sql(report_type: str, run_date: str) -> str:
    """Build the query that produces the detail table rows for a report type."""
    return f"""
        SELECT person_id, (outcome = 'compliant')::INT AS compliant,
               'depression_screening' AS measure, measure_details,
               {run_date} AS create_timestamp, '2017' AS uds_year, '{report_type}' AS uds_type
        FROM ({build_outcomes_sql(report_type)})
        JOIN (VALUES ('no_follow_up', 'Positive depression screening found with no follow-up'),
                     ('not_screened', 'No depression screening found.'),
                     ('compliant', 'Member is compliant.')) texts (outcome, measure_details)
            USING (outcome)"""


def _with_encounters_until(cutoff_ts: str, query: str) -> str:
    """Wrap a query so that it reads only encounters at or before ``cutoff_ts``."""
    return f"""(
        WITH patient_encounter AS (FROM patient_encounter WHERE enc_timestamp <= {cutoff_ts})
        FROM ({query}))"""


SCREENING_MEASURE = build_detail_sql("fqhc", t.TODAY)

MEASURE_COMPLIANCE = f"""
    SELECT person_id, first_visit, onset_date, o.screen_date, positive, route, outcome
    FROM ({build_outcomes_sql("fqhc")}) o JOIN ({MEASURE_COHORT}) USING (person_id)
    LEFT JOIN ({DIAGNOSIS_ONSET}) USING (person_id)
    LEFT JOIN (FROM ({SCREENING_RESULTS}) WHERE is_index) USING (person_id)"""

_OUTCOME_COUNTS = """
    count(*) FILTER (outcome = 'compliant') AS compliant,
    count(*) FILTER (outcome = 'not_screened') AS not_screened,
    count(*) FILTER (outcome = 'no_follow_up') AS no_follow_up"""

MEASURE_RATES_BY_PROVIDER = f"""
    WITH measured AS (
        SELECT coalesce(primarycare_prov_id, '(none)') AS provider_id, outcome
        FROM ({build_outcomes_sql("fqhc")}) LEFT JOIN person USING (person_id)
        WHERE outcome <> 'excluded')
    SELECT provider_id, description AS provider_name, patients, compliant, not_screened,
           no_follow_up, {t.percent("compliant", "patients")} AS percent,
           percent || '%' AS percent_label
    FROM (SELECT provider_id, count(*) AS patients, {_OUTCOME_COUNTS} FROM measured GROUP BY 1
          UNION ALL SELECT '(all)', count(*), {_OUTCOME_COUNTS} FROM measured)
    LEFT JOIN mstr_lists ON item_id = provider_id"""


def _build_backfill_month_sql(month: int) -> str:
    month_end = f"last_day(make_date(2017, {month}, 1))"
    cutoff_ts = f"{month_end} + TIME '23:59:59.999999'"
    return f"""
        SELECT {month_end} AS month_end, count(*) AS cohort,
               count(*) FILTER (outcome = 'excluded') AS excluded, {_OUTCOME_COUNTS}
        FROM {_with_encounters_until(cutoff_ts, build_outcomes_sql("fqhc"))}"""


MEASURE_MONTHLY_BACKFILL = f"""
    SELECT *, {t.percent("compliant", "cohort - excluded")} AS percent
    FROM ({" UNION ALL ".join(map(_build_backfill_month_sql, range(1, 13)))})"""

POSITIVE_SCREENING_TIME_TO_CARE = f"""
    SELECT s.enc_id, s.person_id, screen_date, min(service_day) AS first_care_date,
           (min(service_day) - screen_date)::INT AS days_to_care,
           count(DISTINCT service_day) FILTER (service_day <= screen_date + 90) AS care_days_90
    FROM {SCORED_SCREENINGS} s
    LEFT JOIN (FROM {t.SERVICES} WHERE NOT is_void AND {t.IS_BEHAVIOURAL}) c
        ON c.person_id = s.person_id AND service_day BETWEEN screen_date AND {t.TODAY}
    WHERE positive GROUP BY 1, 2, 3"""

SCREENING_GAP_WORKLIST = f"""
    SELECT person_id, appt_id, appt_day AS appt_date, location_id, last_screen_date
    FROM (SELECT *, {t.day("appt_date")} AS appt_day FROM appointments WHERE {t.IS_STANDING})
    JOIN (SELECT *, {t.day("date_of_birth")} AS born FROM person) USING (person_id)
    LEFT JOIN (SELECT person_id, max(screen_date) AS last_screen_date
               FROM {SCORED_SCREENINGS} GROUP BY 1) USING (person_id)
    WHERE appt_day BETWEEN {t.TODAY} AND DATE '2018-01-30'
      AND report_exclude_ind IS DISTINCT FROM 'Y'
      AND (born IS NULL OR {t.age("born", t.TODAY)} >= 12)
      AND (last_screen_date IS NULL OR last_screen_date < DATE '2017-01-15')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY person_id ORDER BY appt_day, begintime NULLS LAST, appt_id)"""

DEPRESSION_REMISSION_MEASURE = f"""
    WITH scores AS (
        SELECT person_id, enc_id, enc_timestamp, enc_timestamp::DATE AS day,
               try_cast(trim(phq9.txt_total_score, ' ') AS INT) AS score
        FROM patient_encounter
        WHERE enc_timestamp <= {t.NOW} AND score <= 27
          AND regexp_full_match(phq9.txt_total_score, ' *[0-9][0-9]? *')),
    indexed AS (
        SELECT person_id, day AS index_date, score AS index_score
        FROM scores JOIN ({DIAGNOSIS_ONSET}) USING (person_id)
        WHERE score > 9 AND day >= onset_date AND day BETWEEN '2015-11-01' AND '2016-10-31'
        QUALIFY 1 = row_number() OVER (PARTITION BY person_id ORDER BY enc_timestamp, enc_id))
    SELECT i.*, day AS follow_up_date, score AS follow_up_score,
           CASE WHEN score < 5 THEN 'remission' WHEN score >= 5 THEN 'no_remission'
                ELSE 'not_reassessed' END AS measure_details,
           (measure_details = 'remission')::INT AS compliant
    FROM indexed i
    LEFT JOIN (SELECT person_id, {t.day("date_of_birth")} AS born FROM person) USING (person_id)
    LEFT JOIN scores s ON s.person_id = i.person_id AND day - index_date BETWEEN 305 AND 425
    WHERE born IS NULL OR {t.age("born", "index_date")} >= 12
    QUALIFY 1 = row_number() OVER (
        PARTITION BY i.person_id ORDER BY enc_timestamp DESC, enc_id DESC)"""
