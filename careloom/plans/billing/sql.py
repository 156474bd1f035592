"""DuckDB SQL implementations of the standard billing reports and audits."""

from careloom.plans import sql_terms as t

PROCEDURE_PRICE_AUDIT = f"""
    SELECT uniq_id, current_price AS list_price,
           (amount - current_price)::DECIMAL(20, 2) AS difference,
           CASE WHEN current_price IS NULL THEN 'no_price' WHEN amount IS NULL THEN 'no_amount'
                WHEN amount < current_price THEN 'under' WHEN amount > current_price THEN 'over'
                ELSE 'match' END AS finding
    FROM patient_procedure LEFT JOIN (
        SELECT {t.code("service_item_id")} AS service, current_price,
               {t.day("eff_date", t.MIN_DATE)} AS first_day,
               {t.day("exp_date", t.MIN_DATE)} AS final_day
        FROM service_item_mstr
        WHERE {t.code("service_item_lib_id")} = 'MAIN' AND delete_ind = 'N'
          AND current_price IS NOT NULL)
        ON service = {t.code("service_item_id")}
       AND {t.day("service_date")} BETWEEN first_day AND final_day
    WHERE delete_ind <> 'Y'
    QUALIFY 1 = row_number() OVER (PARTITION BY uniq_id ORDER BY first_day DESC, current_price)"""

PROCEDURE_CHARGE_RECONCILIATION = f"""
    SELECT id AS uniq_id,
           CASE WHEN charted IS NULL THEN 'no_procedure'
                WHEN NOT live THEN if(lines > 0, 'billed_deleted', NULL)
                WHEN lines = 0 THEN 'unbilled' WHEN lines > 1 THEN 'billed_twice'
                WHEN billed <> charted THEN 'amount_differs' END AS finding,
           lines AS charges, billed, charted
    FROM (SELECT coalesce(uniq_id, emr_uniq_id) AS id, coalesce(delete_ind <> 'Y', false) AS live,
                 if(uniq_id IS NULL, NULL, coalesce(amount, 0)) AS charted,
                 count(charge_id) AS lines, coalesce(sum(amt), 0)::DECIMAL(29, 2) AS billed
          FROM patient_procedure
          FULL JOIN (FROM {t.CHARGES} WHERE link_id IS NULL AND emr_uniq_id IS NOT NULL)
              ON emr_uniq_id = uniq_id
          GROUP BY 1, 2, 3)
    WHERE finding IS NOT NULL"""

CHARGE_CHAIN_BALANCES = f"""
    WITH RECURSIVE lines AS MATERIALIZED {t.CHARGES},
    members AS (
        SELECT charge_id AS root_charge_id, link_id IS NOT NULL AS broken_link, charge_id,
               0 AS steps
        FROM lines WHERE link_id IS NULL OR link_id NOT IN (SELECT charge_id FROM lines)
        UNION ALL
        SELECT root_charge_id, broken_link, l.charge_id, steps + 1
        FROM members m JOIN lines l ON l.link_id = m.charge_id)
    SELECT root_charge_id, broken_link, count(*) AS charges, max(steps) AS depth,
           coalesce(sum(amt), 0)::DECIMAL(29, 2) AS net_amount,
           first(charge_id ORDER BY create_timestamp DESC, charge_id DESC) AS last_charge_id
    FROM members JOIN lines USING (charge_id) GROUP BY 1, 2 HAVING broken_link OR count(*) > 1"""

CHARGE_TOTALS_BY_PAYER_CLASS = f"""
    SELECT coalesce(in_year, '(all)') AS service_year, coalesce(payer, '(all)') AS payer_class,
           coalesce(unit, '(all)') AS department, count(*) AS charges,
           coalesce(sum(amt), 0)::DECIMAL(29, 2) AS net_amount,
           count(DISTINCT source_id) AS visits, count(DISTINCT person_id) AS patients
    FROM (SELECT c.*, year(service_day)::VARCHAR AS in_year,
                 coalesce({t.code("financial_class")}, '(none)') AS payer,
                 coalesce((SELECT min({t.code("department")}) FROM service_item_mstr i
                           WHERE {t.code("i.service_item_id")} = service), '(none)') AS unit
          FROM {t.CHARGES} c LEFT JOIN patient_encounter ON enc_id = source_id
          LEFT JOIN mstr_lists ON item_id = cob1_payer_id WHERE service_day IS NOT NULL)
    GROUP BY ROLLUP (in_year, payer, unit)"""

APPROX_FREQUENT_SERVICE_DIAGNOSES = f"""
    SELECT service AS service_item_id, {t.code("icd9cm_code_id")} AS code, count(*) AS charges
    FROM {t.CHARGES} WHERE link_id IS NULL AND service IS NOT NULL AND code IS NOT NULL
    GROUP BY 1, 2 QUALIFY count(*) * 1000 > sum(count(*)) OVER ()"""

SORTED_AMOUNTS_AND_LAGS = f"""
    SELECT service, list_sort(list(amt)), list_sort(list(create_timestamp::DATE - service_day))
    FROM {t.CHARGES}
    WHERE link_id IS NULL AND amt >= 0 AND service IS NOT NULL AND service_day IS NOT NULL
    GROUP BY 1"""
