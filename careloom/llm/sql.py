"""DuckDB reference queries for the standard runs expressible in SQL, to cross-check operators."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

PHRASE_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWER_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents),
    worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
    windows AS (
        SELECT lang, unnest(w) AS w1, unnest(w[2:]) AS w2, unnest(w[3:]) AS w3 FROM worded),
    ones AS (SELECT lang, w1, count(*) AS f FROM windows GROUP BY ALL),
    twos AS (SELECT lang, w1, w2, count(*) AS f FROM windows WHERE w2 IS NOT NULL
             GROUP BY ALL HAVING f >= 10),
    threes AS (SELECT lang, w1, w2, w3, count(*) AS f FROM windows WHERE w3 IS NOT NULL
               GROUP BY ALL HAVING f >= 10),
    inside AS (SELECT lang, w1, w2, f FROM threes UNION ALL SELECT lang, w2, w3, f FROM threes),
    cuts AS (
        SELECT p.lang, p.w1 || ' ' || p.w2 AS phrase, p.f AS a, 1 AS k, x.f AS l, y.f AS r
        FROM twos p JOIN ones x ON (x.lang, x.w1) = (p.lang, p.w1)
                    JOIN ones y ON (y.lang, y.w1) = (p.lang, p.w2)
        WHERE NOT EXISTS (FROM inside i WHERE i.lang = p.lang AND i.w1 = p.w1 AND i.w2 = p.w2
                                          AND 100 * i.f >= 50 * p.f)
        UNION ALL
        SELECT p.lang, concat_ws(' ', p.w1, p.w2, p.w3), p.f, 1, x.f, y.f
        FROM threes p JOIN ones x ON (x.lang, x.w1) = (p.lang, p.w1)
                      JOIN twos y ON (y.lang, y.w1, y.w2) = (p.lang, p.w2, p.w3)
        UNION ALL
        SELECT p.lang, concat_ws(' ', p.w1, p.w2, p.w3), p.f, 2, x.f, y.f
        FROM threes p JOIN twos x ON (x.lang, x.w1, x.w2) = (p.lang, p.w1, p.w2)
                      JOIN ones y ON (y.lang, y.w1) = (p.lang, p.w3)),
    weakest AS (
        SELECT *, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score FROM cuts
        QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM ones GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000"""

FILL_IN_MIDDLE = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, sha256(concat('42:', doc_id)) AS digest,
               regexp_extract_all(body, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS u
        FROM documents),
    drawn AS (
        SELECT *, len(u) AS n,
               [('0x' || digest[start : start + 7])::BIGINT FOR start IN [1, 9, 17, 25]] AS h
        FROM split),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
               greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               coalesce(array_to_string(u[1 : low], ''), '') AS head,
               coalesce(array_to_string(u[low + 1 : high], ''), '') AS middle,
               coalesce(array_to_string(u[high + 1 : n], ''), '') AS tail,
               CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50
                    THEN 'plain' WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form,
           CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
           CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                            WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                            ELSE body END) AS output_sha256,
           sha256(body) AS restored_sha256
    FROM cut"""
