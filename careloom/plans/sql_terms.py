"""DuckDB SQL fragments shared by the ``sql`` modules.

Those modules are straightforward reference implementations of the standard runs, with hard-coded
constants and no performance tuning. They share no code with the Spark jobs, so they provide an
independent check of the results.
"""

NOW = "TIMESTAMP '2018-01-15 20:00:00'"
TODAY = "DATE '2018-01-15'"
MIN_DATE = "DATE '1900-01-01'"
MAX_DATE = "DATE '9999-12-31'"


def code(expr: str) -> str:
    """Trim and uppercase a code, converting blanks to null."""
    return f"nullif(upper(trim({expr}, ' ')), '')"


def day(expr: str, blank: str = "NULL") -> str:
    """Parse a ``YYYYMMDD`` date string, substituting ``blank`` for blank values."""
    return f"""CASE
        WHEN trim({expr}, ' ') = '' THEN {blank}
        WHEN regexp_full_match({expr}, ' *(19|[2-9][0-9])[0-9]{{6}} *')
        THEN try_strptime(trim({expr}, ' '), '%Y%m%d')::DATE END"""


def day_or_entry_date(expr: str, entry_timestamp: str) -> str:
    """Parse a date string, falling back to the date of ``entry_timestamp`` if blank or null."""
    return day(f"coalesce({expr}, '')", blank=f"{entry_timestamp}::DATE")


def age(birth_date: str, as_of: str) -> str:
    """Compute age in completed years as of the given date."""
    return f"(year({as_of}) - year({birth_date}) - (strftime({as_of}, '%m%d') < strftime({birth_date}, '%m%d'))::INT)"


def scaled_number(expr: str) -> str:
    """Parse a numeric string as an integer scaled by 10^10, or null if it is invalid."""
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?[0-9]{{0,10}}([.][0-9]{{0,10}})? *')
         AND regexp_matches({expr}, '[0-9]')
        THEN replace(trim({expr})::DECIMAL(20, 10)::VARCHAR, '.', '')::HUGEINT END"""


def rounded_divide(dividend: str, divisor: str) -> str:
    """Divide two integers, rounding half away from zero."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif(({divisor})::HUGEINT, 0)"
    magnitude = (
        f"((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    )
    return f"(sign({numerator}) * sign({denominator}) * {magnitude})"


def percent(numerator: str, denominator: str, digits: int = 9) -> str:
    """Compute a two-decimal percentage from two integers; null unless ``denominator`` is positive."""
    hundredths = rounded_divide(f"({numerator})::HUGEINT * 10000", denominator)
    percentage = f"({hundredths}::DECIMAL(35, 0) * 0.01)::DECIMAL({digits}, 2)"
    return f"(CASE WHEN {denominator} > 0 THEN {percentage} END)"


def guid(entity_type: str, *natural_key: str) -> str:
    """Generate a deterministic GUID from an entity type and natural key."""
    digest = (
        f"sha256(concat_ws('|', 'careloom.{entity_type}', {', '.join(natural_key)}))"
    )
    return rf"regexp_replace({digest}, '(.{{8}})(....)(....)(....)(.{{12}}).*', '\1-\2-\3-\4-\5')"


def entries(code_type: str) -> str:
    """Select the normalised ``code_tables`` entries for one code type."""
    return f"""(
        SELECT {code("code")} AS code, {code("maps_to")} AS maps_to, description, delete_ind,
               {code("order_type")} AS order_type, {code("system_id")} AS system_id
        FROM code_tables WHERE code_type = '{code_type}')"""


def unnest_person_array(array_col: str) -> str:
    """Unnest an array column of the person table, with 1-based positions."""
    return f"""(
        SELECT person_id, generate_subscripts({array_col}, 1)::INT AS place, unnest({array_col}) AS entry
        FROM person)"""


MOOD_DIAGNOSES = f"""(
    SELECT code FROM {entries("value_set")}
    WHERE maps_to IN ('2.16.840.1.113883.3.600.450', '2.16.840.1.113883.3.600.145'))"""

MOOD_DRUGS = f"""(
    SELECT d.code FROM {entries("drug")} d JOIN {entries("value_set")} v ON d.maps_to = v.code
    WHERE v.maps_to IN ('2.16.840.1.113883.3.600.470', '2.16.840.1.113883.3.600.469'))"""

IS_BEHAVIOURAL = (
    "regexp_matches(service, '^(90791|90792|90832|90834|90837|90853|96101|BHC)')"
)

IS_STANDING = "delete_ind <> 'Y' AND cancel_ind <> 'Y' AND resched_ind <> 'Y'"

CHARGES = f"""(
    SELECT DISTINCT *, {day("begin_date_of_service")} AS service_day,
           {code("service_item_id")} AS service
    FROM charges)"""

SERVICES = f"""(
    SELECT 'procedure' AS source, uniq_id AS record_id, person_id, enc_id, service_date AS raw_day,
           {day("service_date")} AS service_day, {code("service_item_id")} AS service, amount,
           coalesce(delete_ind = 'Y', true) AS is_void, NULL AS emr_uniq_id,
           [{", ".join(f"diagnosis_code_id_{slot}" for slot in range(1, 13))}] AS slots
    FROM patient_procedure
    UNION ALL
    SELECT 'charge', charge_id::VARCHAR, person_id, source_id, begin_date_of_service,
           service_day, service, amt, link_id IS NOT NULL, emr_uniq_id,
           [icd9cm_code_id, icd9cm_code_id_2, icd9cm_code_id_3, icd9cm_code_id_4]
    FROM {CHARGES})"""

SERVICE_DIAGNOSES = f"""(
    SELECT *, {code("raw_code")} AS dx
    FROM (SELECT *, generate_subscripts(slots, 1)::INT AS slot, unnest(slots) AS raw_code
          FROM {SERVICES})
    WHERE dx IS NOT NULL)"""

PROBLEMS = f"""(
    SELECT person_id, place, {code("entry.concept_id")} AS dx,
           {day_or_entry_date("entry.onset_date", "entry.create_timestamp")} AS dx_date
    FROM {unnest_person_array("problems")})"""

MEDICAL_VISITS = f"(SELECT * FROM patient_encounter WHERE {code('rep_group')} = 'MED')"


def month_starts(first_month: str, last_month: str) -> str:
    """Generate month start dates from ``first_month`` to ``last_month``, inclusive."""
    series = (
        f"generate_series(DATE '{first_month}', DATE '{last_month}', INTERVAL 1 MONTH)"
    )
    return f"(SELECT unnest({series})::DATE AS month_start)"
