"""Column expressions for manually entered codes, Y/N flags and generated IDs."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    substring,
    trim,
    upper,
    when,
)

ZERO_GUID = "00000000-0000-0000-0000-000000000000"


def is_blank(column: Column | str) -> Column:
    """Return true if a string is empty or only spaces. Null input returns null."""
    return trim(column) == ""


def clean_code(code: Column | str) -> Column:
    """Normalize a code for comparison: trim it, uppercase it and convert blank to null."""
    trimmed = trim(code)
    return when(trimmed != "", upper(trimmed))


def starts_with_any(code: Column, prefixes: Iterable[str]) -> Column:
    """Return true if a code starts with any of ``prefixes``."""
    return code.rlike("^(?:" + "|".join(map(re.escape, prefixes)) + ")")


def is_yes(flag_col: str) -> Column:
    """Return true if a flag is ``Y`` and false otherwise, including when it is null."""
    return col(flag_col).eqNullSafe("Y")


def is_not_deleted() -> Column:
    """Return true if a row is not soft-deleted. A null ``delete_ind`` does not pass a filter."""
    return col("delete_ind") != "Y"


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps those rows."""
    return coalesce(condition, lit(False))


def first_matching_label(
    rules: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, in the order given."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def deterministic_guid(namespace: str, *key_cols: Column | str) -> Column:
    """Generate a row ID by hashing a namespace and the row's non-null natural key.

    Unlike a random ID, it is stable across task retries and reruns, so references to the row stay
    consistent across tables. With 128 bits of hash, it is no more likely than a random ID to
    collide with an existing one.
    """
    digest = sha2(concat_ws("|", lit(f"careloom.{namespace}"), *key_cols), 256)
    groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return concat_ws(
        "-", *(substring(digest, start, length) for start, length in groups)
    )
