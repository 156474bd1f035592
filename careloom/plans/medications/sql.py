"""DuckDB SQL definitions of the standard prescription reports."""

from careloom.plans import sql_terms as t

_PRESCRIPTIONS_WITH_SUPPLY = f"""(
    WITH dosed AS (
        SELECT *, {t.scaled_number("rx_quanity")} AS quantity,
               {t.scaled_number("rx_refills")} // 10000000000 AS refills,
               (dosage_form_amount_low * 10000)::HUGEINT * 1000000 * frequency_low::INT AS dose,
               {t.code("interval_unit_low")} AS unit, interval_low::INT AS every
        FROM (SELECT *, coalesce(
                  nullif(custom_dosage_order_id, '00000000-0000-0000-0000-000000000000'),
                  nullif(poeostrid, 0)::VARCHAR) AS wanted
              FROM patient_medication)
        LEFT JOIN dosage_orders ON dosage_id = wanted)
    SELECT *, {t.code("medid")} AS drug,
           {t.day_or_entry_date("start_date", "create_timestamp")} AS first_day,
           CASE WHEN wanted IS NULL THEN 'Sig Missing'
                WHEN coalesce(dose * every, 0) = 0 OR quantity IS NULL THEN 'Invalid Value'
                WHEN rtrim(rx_quanity, ' ') = '0' THEN 'RX quantity is zero'
                ELSE 'ok' END AS status,
           try_cast(CASE WHEN status <> 'ok' THEN NULL
                         WHEN unit = 'HOUR' THEN {t.rounded_divide("quantity * every", "dose * 24")}
                         WHEN unit IN ('WEEK', 'WEEKS') THEN {t.rounded_divide("quantity * 7", "dose")}
                         ELSE {t.rounded_divide("quantity", "dose * every")} END
                    * if(refills <> 0 AND rx_refills NOT LIKE '%.%', refills, 1) AS BIGINT)
               AS days_supply
    FROM dosed)"""

DAYS_SUPPLY = (
    f"SELECT uniq_id, person_id, status, days_supply FROM {_PRESCRIPTIONS_WITH_SUPPLY}"
)

_PILL_COUNTS = f"""(
    SELECT *, {t.scaled_number("doses_taken")} AS taken, {t.scaled_number("doses_due")} AS due
    FROM patient_medication)"""

_PILL_COUNT_AGGREGATES = """
    count(taken + due) AS counted, sum(taken) FILTER (due IS NOT NULL) AS all_taken,
    sum(due) FILTER (taken IS NOT NULL) AS all_due"""

RATE_REPORT = f"""
    SELECT uniq_id, {t.percent("taken", "due", 26)} AS percent, percent::VARCHAR AS percent_text,
           percent || '%' AS percent_label
    FROM {_PILL_COUNTS}"""

DOSE_RATES_BY_PATIENT = f"""
    SELECT person_id, counted, {t.percent("all_taken", "all_due", 38)} AS percent,
           percent || '%' AS percent_text
    FROM (SELECT person_id, {_PILL_COUNT_AGGREGATES} FROM {_PILL_COUNTS} GROUP BY 1)"""

MEDICATION_DAYS_COVERED = f"""
    WITH covered AS (
        SELECT DISTINCT person_id, drug, DATE '2017-01-01' + n::INT AS covered_day
        FROM {_PRESCRIPTIONS_WITH_SUPPLY} JOIN range(365) calendar (n)
            ON DATE '2017-01-01' - first_day + n BETWEEN 0 AND days_supply - 1
        WHERE drug IS NOT NULL AND days_supply >= 1)
    SELECT *, {t.percent("covered_days", "period_days")} AS percent FROM (
        SELECT person_id, drug AS medid, min(covered_day) AS first_date,
               (DATE '2018-01-01' - min(covered_day))::INT AS period_days,
               count(*)::INT AS covered_days, max(next_day - covered_day - 1)::INT AS longest_gap
        FROM (SELECT *, lead(covered_day, 1, DATE '2018-01-01') OVER (
                  PARTITION BY person_id, drug ORDER BY covered_day) AS next_day FROM covered)
        GROUP BY 1, 2)"""

MEDICATION_RUN_OUT = f"""
    WITH RECURSIVE fills AS MATERIALIZED (
        SELECT person_id, drug, (first_day - {t.TODAY})::HUGEINT AS starts, days_supply,
               row_number() OVER (PARTITION BY person_id, drug ORDER BY first_day) AS n
        FROM {_PRESCRIPTIONS_WITH_SUPPLY}
        WHERE days_supply >= 1 AND first_day <= {t.TODAY} AND drug IN {t.MOOD_DRUGS}),
    walk AS (
        SELECT person_id, drug, n, starts + days_supply AS runs_out, 0 AS lapses
        FROM fills WHERE n = 1
        UNION ALL
        SELECT f.person_id, f.drug, f.n, greatest(starts, runs_out) + days_supply,
               lapses + (starts > runs_out)::INT
        FROM walk w JOIN fills f ON f.person_id = w.person_id AND f.drug = w.drug AND f.n = w.n + 1)
    SELECT person_id, drug AS medid, max(n) AS prescriptions,
           {t.TODAY} + least(max(runs_out), {t.MAX_DATE} - {t.TODAY})::INT AS run_out_date,
           max(lapses)::BIGINT AS lapses, max(runs_out) <= 0 AS lapsed
    FROM walk GROUP BY 1, 2"""

PRESCRIPTION_QUALITY_BY_DRUG = f"""
    SELECT coalesce(drug, '(none)') AS medid, ok, sig_missing, invalid_value, zero_quantity,
           supplies[(len(supplies) + 1) // 2] AS median_days,
           {t.percent("all_taken", "all_due", 38)} AS dose_percent
    FROM (SELECT drug, count(*) FILTER (status = 'ok') AS ok,
                 count(*) FILTER (status = 'Sig Missing') AS sig_missing,
                 count(*) FILTER (status = 'Invalid Value') AS invalid_value,
                 count(*) FILTER (status = 'RX quantity is zero') AS zero_quantity,
                 list_sort(list(days_supply) FILTER (days_supply IS NOT NULL)) AS supplies,
                 {_PILL_COUNT_AGGREGATES}
          FROM {_PRESCRIPTIONS_WITH_SUPPLY} JOIN {_PILL_COUNTS} USING (uniq_id) GROUP BY 1)"""
