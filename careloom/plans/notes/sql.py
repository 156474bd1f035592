"""DuckDB SQL equivalents of the standard visit note reports."""

from careloom.plans import sql_terms as t


def _case_insensitive_pattern(tag: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in tag)


def _extract_between_tags_sql(
    start_tag: str, end_tag: str | None, skipped: int = 0
) -> str:
    start_pattern = _case_insensitive_pattern(start_tag)
    value_pattern = (
        "(.*)" if end_tag is None else f"(.*?){_case_insensitive_pattern(end_tag)}"
    )
    pattern = f"'(?s){(start_pattern + '.*?') * skipped}{start_pattern}{value_pattern}'"
    extract_sql = f"regexp_replace(regexp_extract(note_text, {pattern}, 1), '{start_pattern}', '', 'g')"
    return rf"if(regexp_matches(note_text, {pattern}), trim({extract_sql}, e' \t\r\n'), NULL)"


EXTRACT_TAGGED_FIELDS = f"""
    SELECT enc_id, {_extract_between_tags_sql("<reason>", "</reason>")} AS reason,
           {_extract_between_tags_sql("<weight>", "</weight>")} AS weight, {_extract_between_tags_sql("Plan:", None)} AS plan,
           replace({_extract_between_tags_sql("<bp>", "</bp>")}, ' ', '') AS bp,
           replace({_extract_between_tags_sql("<bp>", "</bp>", skipped=1)}, ' ', '') AS bp_recheck
    FROM patient_encounter WHERE note_text IS NOT NULL"""

NOTE_BLOOD_PRESSURE_CONTROL = f"""
    SELECT *, {t.percent("controlled", "patients")} AS percent FROM (
        SELECT coalesce(site, '(none)') AS location_id, count(*) AS patients,
               count(*) FILTER (reading[1]::INT < 140 AND reading[2]::INT < 90) AS controlled
        FROM (SELECT location_id AS site, string_split(CASE
                  WHEN regexp_full_match(bp_recheck, '[0-9]{{2,3}}/[0-9]{{2,3}}') THEN bp_recheck
                  WHEN regexp_full_match(bp, '[0-9]{{2,3}}/[0-9]{{2,3}}') THEN bp END, '/')
                  AS reading
              FROM ({EXTRACT_TAGGED_FIELDS}) JOIN patient_encounter USING (enc_id)
              WHERE year(enc_timestamp) = 2017 AND reading IS NOT NULL
              QUALIFY 1 = row_number() OVER (
                  PARTITION BY person_id ORDER BY enc_timestamp DESC, enc_id DESC))
        GROUP BY 1)"""
