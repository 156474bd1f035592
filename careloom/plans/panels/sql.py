"""DuckDB SQL equivalents of the standard panel transfers and reports."""

from careloom.plans import sql_terms as t

_OLD_PROVIDER_ID = "'3ab92b82-b69e-4bff-8f62-2abc6f2ef594'"
_NEW_PROVIDER_ID = "'8da37b02-c0a1-4b5f-970a-45bf6f0beb0b'"

_OPEN_ASSIGNMENTS = (
    "(FROM patient_provider WHERE ud_pat_prov_nbr = 6 AND trim(exp_date, ' ') = '')"
)
PANEL_ASSIGNMENTS = f"(FROM {_OPEN_ASSIGNMENTS} WHERE provider_id IS NOT NULL)"

_ASSIGNMENT_SPANS = f"""(
    SELECT person_id, provider_id, {t.day("eff_date", t.MIN_DATE)} AS first_day,
           {t.day("exp_date", t.MAX_DATE)} AS final_day
    FROM patient_provider
    WHERE ud_pat_prov_nbr = 6 AND provider_id IS NOT NULL AND first_day <= final_day)"""

_LAST_SEEN_PROVIDERS = f"""(
    SELECT person_id, rendering_provider_id AS last_provider_id, item_id AS suitable_id
    FROM {t.MEDICAL_VISITS} LEFT JOIN mstr_lists ON item_id = rendering_provider_id
         AND delete_ind <> 'Y' AND primary_care_ind = 'Y' AND licensed_ind = 'Y'
    WHERE enc_timestamp <= {t.NOW}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY person_id ORDER BY enc_timestamp DESC, enc_id DESC))"""

PANEL_LAST_VISIT = f"""
    SELECT c.person_id, enc_id, service_day AS last_visit_date, location_id AS last_location_id
    FROM {t.CHARGES} c JOIN patient_encounter ON enc_id = source_id
    WHERE link_id IS NULL AND service_day >= DATE '2016-01-15'
      AND length(service) >= 5 AND left(service, 4) IN ('9920', '9921', '9930', '9931')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c.person_id
        ORDER BY enc_timestamp DESC NULLS LAST, service_day DESC, enc_id DESC)"""

_IS_ACTIVE = f"person_id IN (SELECT person_id FROM ({PANEL_LAST_VISIT}))"
_ASSIGNMENTS_TO_TRANSFER = f"(FROM {_OPEN_ASSIGNMENTS} WHERE provider_id = {_OLD_PROVIDER_ID} AND {_IS_ACTIVE})"

PANEL_TRANSFER = f"""
    WITH leaving AS {_ASSIGNMENTS_TO_TRANSFER}
    SELECT pat_provider_id AS origin_id, 'unchanged' AS action, * EXCLUDE (modify_timestamp)
    FROM (FROM patient_provider EXCEPT FROM leaving)
    UNION ALL
    SELECT pat_provider_id, 'closed', pat_provider_id, practice_id, person_id, provider_id,
           'TERMINATION', eff_date, '20180115', 6, created_by, 1
    FROM leaving
    UNION ALL
    SELECT origin, 'opened', {t.guid("assignment", "origin", _NEW_PROVIDER_ID, "'20180115'")}, '0001',
           person_id, {_NEW_PROVIDER_ID}, 'TRANSFER', '20180115', '', 6, 1, 1
    FROM (SELECT person_id, min(pat_provider_id) AS origin FROM leaving GROUP BY 1)"""

PANEL_PERSON_UPDATE = f"""
    SELECT person_id, primarycare_prov_id, primarycare_prov_name, modified_by, modify_timestamp,
           false AS updated
    FROM person ANTI JOIN {_ASSIGNMENTS_TO_TRANSFER} USING (person_id)
    UNION ALL
    SELECT person_id, {_NEW_PROVIDER_ID}, (SELECT left(description, 30) FROM mstr_lists WHERE item_id = {_NEW_PROVIDER_ID}),
           1, {t.NOW}, true
    FROM person SEMI JOIN {_ASSIGNMENTS_TO_TRANSFER} USING (person_id)"""

PANEL_TRANSFER_PARTIAL = f"""
    SELECT pat_provider_id, person_id, last_visit_date, last_location_id,
           CASE WHEN row_number() OVER (ORDER BY md5(pat_provider_id), pat_provider_id)
                     > ceil(count(*) OVER () / 2) THEN 'not_taken'
                WHEN last_visit_date IS NULL THEN 'no_visit'
                WHEN last_location_id <> '8fe05b5e-d819-4f21-9141-2c6e491f3049'
                THEN 'other_location'
                WHEN last_visit_date <= DATE '2017-01-15' THEN 'too_early'
                ELSE 'moved' END AS outcome
    FROM {_OPEN_ASSIGNMENTS} LEFT JOIN ({PANEL_LAST_VISIT}) USING (person_id) WHERE provider_id = {_OLD_PROVIDER_ID}"""

PANEL_TRANSFER_LAST_SEEN = f"""
    SELECT person_id, candidate_rows, last_provider_id,
           nullif(suitable_id, {_OLD_PROVIDER_ID}) AS target_provider_id,
           CASE WHEN target_provider_id IS NOT NULL THEN 'moved'
                WHEN other_rows > 0 THEN 'closed' ELSE 'kept' END AS outcome,
           other_rows + CASE outcome WHEN 'moved' THEN 1 WHEN 'kept' THEN candidate_rows ELSE 0 END
               AS open_rows_after
    FROM (SELECT person_id, count(*) FILTER (provider_id = {_OLD_PROVIDER_ID}) AS candidate_rows,
                 count(*) - candidate_rows AS other_rows
          FROM {_OPEN_ASSIGNMENTS} WHERE {_IS_ACTIVE} GROUP BY 1)
    LEFT JOIN {_LAST_SEEN_PROVIDERS} USING (person_id) WHERE candidate_rows > 0"""

PANEL_CHANGE_COUNTS = f"""
    SELECT coalesce(sum(candidate_rows) FILTER (outcome <> 'kept'), 0)::BIGINT AS rows_closed,
           count(p.person_id) FILTER (outcome = 'moved') AS persons_updated,
           count(*) FILTER (outcome = 'moved') AS rows_opened,
           coalesce(sum(candidate_rows) FILTER (outcome = 'kept'), 0)::BIGINT AS rows_kept
    FROM ({PANEL_TRANSFER_LAST_SEEN}) m LEFT JOIN person p ON p.person_id = m.person_id"""

PANEL_CANDIDATES = f"""
    SELECT pat_provider_id, person_id, provider_id, last_visit_date,
           if(last_visit_date IS NULL, 'no_visit', 'selected') AS decision
    FROM {PANEL_ASSIGNMENTS} LEFT JOIN ({PANEL_LAST_VISIT}) USING (person_id)"""

PANEL_TARGET_PROVIDER = f"""
    SELECT person_id, last_provider_id, suitable_id AS target_provider_id
    FROM person LEFT JOIN {_LAST_SEEN_PROVIDERS} USING (person_id)"""

PANEL_REASSIGN_ALL = f"""
    WITH held AS (
        SELECT *, {_IS_ACTIVE} AS closes FROM {PANEL_ASSIGNMENTS} LEFT JOIN {_LAST_SEEN_PROVIDERS} USING (person_id))
    SELECT provider_id, coalesce(had, 0) AS open_before, coalesce(lost, 0) AS closed,
           coalesce(won, 0) AS opened, open_before - closed + opened AS open_after,
           coalesce(stranded, 0) AS left_unassigned
    FROM (SELECT provider_id, count(*) AS had, count(*) FILTER (closes) AS lost,
                 count(DISTINCT person_id) FILTER (closes AND suitable_id IS NULL) AS stranded
          FROM held GROUP BY 1)
    FULL JOIN (SELECT suitable_id AS provider_id, count(DISTINCT person_id) AS won
               FROM held WHERE closes AND suitable_id IS NOT NULL GROUP BY 1) USING (provider_id)"""

PANEL_PERCENT_SELECTION = f"""
    SELECT pat_provider_id, person_id, provider_id,
           row_number() OVER (ORDER BY md5(pat_provider_id), pat_provider_id) AS position
    FROM {PANEL_ASSIGNMENTS} QUALIFY position <= ceil(count(*) OVER () / 8)"""

PANEL_SIZE_BY_MONTH = f"""
    SELECT provider_id, month_start, count(*) AS patients,
           count(*) FILTER (is_active) AS active_patients
    FROM (SELECT DISTINCT provider_id, month_start, person_id, EXISTS (
                     FROM {t.MEDICAL_VISITS} v WHERE v.person_id = p.person_id
                     AND month_start - enc_timestamp::DATE BETWEEN 1 AND 365) AS is_active
          FROM {_ASSIGNMENT_SPANS} p JOIN {t.month_starts("2015-01-01", "2018-01-01")}
              ON month_start BETWEEN first_day AND final_day)
    GROUP BY 1, 2"""

PANEL_HISTORY_REPAIR = f"""
    WITH periods AS {_ASSIGNMENT_SPANS},
    winners AS (
        SELECT e.person_id, edge, first(provider_id ORDER BY first_day DESC, provider_id) AS winner
        FROM (SELECT person_id, first_day AS edge FROM periods
              UNION SELECT person_id, final_day + 1 FROM periods) e
        LEFT JOIN periods p ON p.person_id = e.person_id AND edge BETWEEN first_day AND final_day
        GROUP BY 1, 2),
    changes AS (
        FROM winners
        QUALIFY winner IS DISTINCT FROM lag(winner) OVER (PARTITION BY person_id ORDER BY edge))
    SELECT person_id, edge AS valid_from,
           lead(edge) OVER (PARTITION BY person_id ORDER BY edge) - 1 AS valid_to,
           winner AS provider_id
    FROM changes QUALIFY winner IS NOT NULL"""

PANEL_PERSON_MISMATCH = f"""
    SELECT person_id,
           CASE WHEN p.person_id IS NULL THEN 'no_person'
                WHEN providers > 1 THEN 'several_providers'
                WHEN held > 1 THEN 'repeated_row'
                WHEN held IS NULL THEN if(primarycare_prov_id IS NULL, NULL, 'no_open_row')
                WHEN lowest IS DISTINCT FROM primarycare_prov_id THEN 'differs'
                WHEN coalesce(delete_ind, 'Y') = 'Y' THEN 'provider_inactive' END AS finding,
           coalesce(held, 0) AS open_rows, lowest AS history_provider_id,
           primarycare_prov_id AS person_provider_id
    FROM person p FULL JOIN (
        SELECT person_id, count(*) AS held, count(DISTINCT provider_id) AS providers,
               min(provider_id) AS lowest
        FROM {PANEL_ASSIGNMENTS} GROUP BY 1) USING (person_id)
    LEFT JOIN mstr_lists ON item_id = lowest WHERE finding IS NOT NULL"""

CONTINUITY_OF_CARE = f"""
    SELECT *, {t.percent("own_visits", "visits")} AS percent FROM (
        SELECT coalesce(assigned, '(none)') AS provider_id, count(*) AS visits,
               count(DISTINCT person_id) AS patients,
               count(*) FILTER (rendering_provider_id = assigned) AS own_visits
        FROM (SELECT v.person_id, rendering_provider_id, provider_id AS assigned
              FROM {t.MEDICAL_VISITS} v LEFT JOIN {_ASSIGNMENT_SPANS} p ON p.person_id = v.person_id
                   AND enc_timestamp::DATE BETWEEN first_day AND final_day
              WHERE year(enc_timestamp) = 2017
              QUALIFY 1 = row_number() OVER (
                  PARTITION BY enc_id ORDER BY first_day DESC, provider_id))
        GROUP BY 1)"""

RANKED_PATIENT_PROVIDER_PAIRS = """
    SELECT person_id, item_id, count(*) AS visits
    FROM patient_encounter JOIN mstr_lists ON item_id = rendering_provider_id
    WHERE upper(trim(rep_group)) = 'MED' AND delete_ind <> 'Y'
      AND primary_care_ind = 'Y' AND licensed_ind = 'Y'
      AND enc_timestamp::DATE BETWEEN '2016-01-15' AND '2018-01-15'
    GROUP BY 1, 2 ORDER BY visits DESC, max(enc_timestamp) DESC, 1, 2"""
