"""DuckDB SQL equivalents of the duplicate patient clustering and merge queries."""

from careloom.plans import sql_terms as t

DUPLICATE_PATIENT_CLUSTERS = f"""
    WITH RECURSIVE keyed AS MATERIALIZED (
        SELECT person_id, {t.code("first_name")} AS given, {t.code("last_name")} AS surname,
               {t.day("date_of_birth")} AS born,
               nullif(regexp_extract(med_rec_nbr, '^0*([1-9][0-9]*)$', 1), '') AS chart
        FROM person),
    links AS MATERIALIZED (
        SELECT a.person_id AS here, b.person_id AS there
        FROM keyed a JOIN keyed b USING (given, surname, born)
        UNION SELECT a.person_id, b.person_id FROM keyed a JOIN keyed b USING (chart)),
    reach AS (
        SELECT person_id, person_id AS reached FROM person
        UNION SELECT person_id, there FROM reach JOIN links ON here = reached)
    SELECT person_id, min(reached) AS master_person_id, count(*) AS cluster_size
    FROM reach GROUP BY 1"""


def _rows_in(table: str) -> str:
    return (
        f"sum((SELECT count(*) FROM {table} r WHERE r.person_id = p.person_id))::BIGINT"
    )


PATIENT_RECORD_MERGE = f"""
    SELECT master_person_id AS person_id, count(*) AS records,
           sum(coalesce(len(policies), 0))::BIGINT AS policy_entries,
           sum(coalesce(len(family_info), 0))::BIGINT AS income_entries,
           sum(coalesce(len(problems), 0))::BIGINT AS problem_entries,
           {_rows_in("patient_encounter")} AS encounters,
           {_rows_in("patient_procedure")} AS procedures, {_rows_in("charges")} AS charges,
           {_rows_in("patient_medication")} AS prescriptions,
           {_rows_in("appointments")} AS appointments, {_rows_in("lab_order_tests")} AS tests,
           {_rows_in("patient_provider")} AS assignments
    FROM person p JOIN ({DUPLICATE_PATIENT_CLUSTERS}) c ON c.person_id = p.person_id
    GROUP BY master_person_id"""
