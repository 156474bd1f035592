"""Score probable duplicate patient records using typo-tolerant fuzzy matching.

Records with identical names and birth date form an equivalence *class*, and each pair of classes
that shares a blocking key is scored. Scoring follows the Fellegi-Sunter record linkage model: a
field's weight reflects how much more likely it is to agree for a match than for a non-match.
"""

import math
import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    explode,
    flatten,
    greatest,
    least,
    levenshtein,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_replace,
    soundex,
    struct,
    substring,
    translate,
    trim,
    when,
    xxhash64,
)

from careloom.functions.days import parse_date
from careloom.operators.changes import update_where
from careloom.operators.reshape import computed_once
from careloom.operators.skew import pairs_with_shared_key, salted_join
from careloom.plans.identity.clusters import chart_number
from careloom.sources.chart import Chart
from careloom.sources.scratch import materialize


class FieldModel(NamedTuple):
    """Match model parameters for one comparison field.

    Attributes:
        equal: Probability that the field agrees exactly in two records of the same patient.
        slip: Probability that it differs between such records by a typo of up to ``max_edits``.
        max_edits: Maximum edit distance treated as a typo.
        usual_values: Approximate cardinality, used to smooth value frequencies in small tables.
    """

    equal: float
    slip: float
    max_edits: int
    usual_values: int


FIELDS = {
    "first": FieldModel(equal=0.90, slip=0.08, max_edits=2, usual_values=1_000),
    "last": FieldModel(equal=0.70, slip=0.15, max_edits=2, usual_values=5_000),
    "birth": FieldModel(equal=0.96, slip=0.03, max_edits=2, usual_values=25_000),
    "chart": FieldModel(equal=0.30, slip=0.0, max_edits=0, usual_values=1_000_000),
    "site": FieldModel(equal=0.50, slip=0.0, max_edits=0, usual_values=10),
}

# Expected fraction of records that are duplicate registrations.
DUPLICATE_SHARE = 0.04

# Ratio of unrelated records within typo distance of a value to records with that exact value.
TYPO_NEIGHBOURS = 10

_IDENTITY_FIELDS = ("first", "last", "birth")

_ACCENTED = "".join(map(chr, range(0xE0, 0x180)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def probable_duplicates(chart: Chart, min_score: float = 0.5) -> DataFrame:
    """Return record pairs with ``score``, the estimated probability that they are the same patient.

    ``match_weight`` is the score as log odds, which still distinguishes near-certain pairs. Record
    ``a`` has the lower id. Names, birth dates and visit counts are included so that staff can
    review a pair, and choose the record to keep, without opening the charts.

    Each class is represented by its lowest-id record, which is paired with the other members and
    with every matching class. A member that shares its chart number with a lower-id member is
    paired with that one instead. Even a class of placeholder values therefore yields at most one
    row per member.
    """
    records = materialize(comparable_records(chart), "records")
    record_count = max(records.count(), 1)
    records = materialize(
        _with_representative_ids(_with_value_frequencies(records)), "classes"
    )

    person_id, class_rep_id, chart_rep_id = map(
        col, ("person_id", "class_leader", "chart_leader")
    )
    blocking_key = explode(array_compact(_blocking_keys(record_count, min_score)))
    record_keys = materialize(
        records.filter(person_id == chart_rep_id).select(
            person_id, blocking_key.alias("key")
        ),
        "keys",
    )
    can_match_without_chart = (
        _max_match_score((*_IDENTITY_FIELDS, "site"), record_count) >= min_score
    )
    rep_id = when(person_id > chart_rep_id, chart_rep_id).when(
        (person_id > class_rep_id) & can_match_without_chart, class_rep_id
    )
    pairs = pairs_with_shared_key(record_keys).union(
        records.select(rep_id.alias("a_id"), person_id).dropna()
    )
    for side, other_side in ("ab", "ba"):
        side_records = records.select(person_id, struct("*")).toDF(f"{side}_id", side)
        pairs = salted_join(
            materialize(pairs, "pairs"),
            side_records,
            [f"{side}_id"],
            f"{other_side}_id",
        )
    pairs = materialize(pairs.select("a", "b"), "pairs")

    review_columns = ("name", "date_of_birth", "visits")
    return (
        _with_scores(pairs, record_count)
        .filter(col("score") >= min_score)
        .select(
            *(col(f"{side}.person_id").alias(f"person_id_{side}") for side in "ab"),
            "score",
            "match_weight",
            *(
                col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in review_columns
                for side in "ab"
            ),
            "equal_fields",
            "slipped_fields",
        )
    )


def comparable_records(chart: Chart) -> DataFrame:
    """Return each person with the comparison ``FIELDS``; ``site`` is the most visited location."""
    visits = (
        chart["patient_encounter"]
        .groupBy("person_id", "location_id")
        .count()
        .groupBy("person_id")
        .agg(
            F.sum("count").alias("visits"),
            max_by("location_id", struct("count", "location_id")).alias("site"),
        )
    )
    birth_date = parse_date("date_of_birth")
    persons = chart["person"].select(
        "person_id",
        concat_ws(", ", "last_name", "first_name").alias("name"),
        birth_date.alias("date_of_birth"),
        _normalize_name("first_name").alias("first"),
        _normalize_name("last_name").alias("last"),
        when(birth_date.isNotNull(), trim("date_of_birth")).alias("birth"),
        chart_number().alias("chart"),
    )
    return persons.join(visits, "person_id", "left").fillna(0, "visits")


def _normalize_name(name_col: str) -> Column:
    """Lowercase a name and strip accents and non-letters; return null if the result is empty."""
    unaccented = translate(lower(name_col), _ACCENTED, _UNACCENTED)
    return nullif(regexp_replace(unaccented, r"\P{L}", ""), lit(""))


def _with_value_frequencies(records: DataFrame) -> DataFrame:
    """Add a ``holders`` struct with the number of records that share each field's value."""
    values = records.unpivot("person_id", list(FIELDS), "field", "value")
    value_counts = values.groupBy("field", "value").count()
    count_columns = (
        F.max(when(col("field") == name, col("count"))).alias(name) for name in FIELDS
    )
    frequencies = (
        salted_join(values, value_counts, ["field", "value"], "person_id", "left")
        .groupBy("person_id")
        .agg(struct(*count_columns).alias("holders"))
    )
    return materialize(records.join(frequencies, "person_id"), "holders")


def _with_representative_ids(records: DataFrame) -> DataFrame:
    """Add the lowest id per class, and the lowest id per class and chart number.

    Records missing a name or birth date must also share a chart number to be in the same class.
    """
    is_incomplete = concat(*_IDENTITY_FIELDS).isNull()
    group_keys = {
        "class_leader": struct(
            *_IDENTITY_FIELDS, when(is_incomplete, col("chart")).alias("chart")
        ),
        "chart_leader": struct(*_IDENTITY_FIELDS, "chart"),
    }
    keyed_records = result = records.withColumns(
        {f"{name}_of": key for name, key in group_keys.items()}
    )
    for name in group_keys:
        representatives = keyed_records.groupBy(f"{name}_of").agg(
            F.min("person_id").alias(name)
        )
        result = salted_join(result, representatives, [f"{name}_of"], "person_id").drop(
            f"{name}_of"
        )
    return result


def _max_match_score(fields: Iterable[str], record_count: int) -> Column:
    """Return the best score against a record that agrees on ``fields`` and is null elsewhere."""
    agreement_weights = (
        _weight(name, lit(0), col(f"holders.{name}"), record_count) for name in fields
    )
    return _match_probability(
        _log_odds(
            (greatest(weight, lit(0)) for weight in agreement_weights), record_count
        )
    )


def _blocking_keys(record_count: int, min_score: float) -> Column:
    """Build hashed blocking keys so that each common data entry error leaves at least one intact.

    A typo in one name preserves the other name and its own prefix or suffix. A typo in the birth
    date preserves the year or the month and day. A group of keys is omitted if even full agreement
    on its fields could not reach ``min_score``. Only class representatives get keys that do not
    include the chart number.
    """
    first, last, birth, chart_nbr = map(col, ("first", "last", "birth", "chart"))
    keys_by_fields = {
        ("first", "last", "birth", "site"): [
            (birth, first, substring(last, 1, 2)),
            (birth, first, substring(last, -2, 2)),
            (birth, last, substring(first, 1, 2)),
            (birth, last, substring(first, -2, 2)),
            (birth, soundex(first), soundex(last)),
            (
                birth,
                when(first < last, first).when(first >= last, last),
                greatest(first, last),
            ),
            (first, last, substring(birth, 1, 4)),
            (first, last, substring(birth, 5, 4)),
        ],
        ("chart", "site"): [(chart_nbr,)],
        tuple(FIELDS): [(chart_nbr, first), (chart_nbr, last), (chart_nbr, birth)],
    }

    key_arrays = []
    for fields, keys in keys_by_fields.items():
        hashes = (
            when(
                concat(*parts).isNotNull(),
                xxhash64(lit(len(key_arrays)), lit(i), *parts),
            )
            for i, parts in enumerate(keys)
        )
        is_eligible = lit("chart" in fields) | (col("person_id") == col("class_leader"))
        can_match = _max_match_score(fields, record_count) >= min_score
        key_arrays.append(when(is_eligible & can_match, array(*hashes)))
    return flatten(array_compact(array(*key_arrays)))


def _weight(
    field: str, edit_distance: Column, value_count: Column, record_count: int
) -> Column:
    """Return a field's log-likelihood ratio, or null if it is missing. Common values weigh less."""
    model = FIELDS[field]
    u_probability = value_count / (record_count + model.usual_values)
    return log(
        when(edit_distance == 0, model.equal / u_probability)
        .when(
            edit_distance <= model.max_edits,
            model.slip / least(u_probability * TYPO_NEIGHBOURS, lit(1)),
        )
        .when(edit_distance.isNotNull(), 1 - model.equal - model.slip)
    )


def _log_odds(weights: Iterable[Column], record_count: int) -> Column:
    prior = lit(math.log(DUPLICATE_SHARE / record_count))
    return sum((coalesce(weight, lit(0)) for weight in weights), prior)


def _match_probability(log_odds: Column) -> Column:
    return F.round(1 / (1 + exp(-log_odds)), 6)


def _with_scores(pairs: DataFrame, record_count: int) -> DataFrame:
    """Score each pair, weighting by the more frequent value so that the score is symmetric."""
    names_swapped = (col("a.first") == col("b.last")) & (
        col("a.last") == col("b.first")
    )
    corrected_b = col("b")
    for first_path, last_path in (("first", "last"), ("holders.first", "holders.last")):
        corrected_b = corrected_b.withField(first_path, col(f"b.{last_path}"))
        corrected_b = corrected_b.withField(last_path, col(f"b.{first_path}"))
    distance_exprs = {
        f"{name}_edits": levenshtein(f"a.{name}", f"b.{name}") for name in FIELDS
    }
    distances = {name: col(f"{name}_edits") for name in FIELDS}
    weights = (
        _weight(
            name,
            distances[name],
            greatest(f"a.holders.{name}", f"b.holders.{name}"),
            record_count,
        )
        for name in FIELDS
    )
    equal_fields = (when(distances[name] == 0, name) for name in sorted(FIELDS))
    typo_fields = (
        when(distances[n].between(1, FIELDS[n].max_edits), n) for n in sorted(FIELDS)
    )
    return (
        computed_once(
            update_where(pairs, names_swapped, {"b": corrected_b}), **distance_exprs
        )
        .withColumn("log_odds", _log_odds(weights, record_count))
        .withColumns(
            {
                "score": _match_probability(col("log_odds")),
                "match_weight": F.round("log_odds", 3),
                "equal_fields": concat_ws("|", *equal_fields),
                "slipped_fields": concat_ws("|", *typo_fields),
            }
        )
    )
