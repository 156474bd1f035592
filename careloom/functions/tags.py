"""Extraction of tag-delimited values from free text."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
)


@dataclass(frozen=True)
class TaggedField:
    """Extraction settings for a tag-delimited value. Tags match literally, ignoring ASCII case.

    Attributes:
        start_tag: Text before the value.
        end_tag: Text after the value; None if the value runs to the end of the text.
        remove_spaces: Whether to also remove spaces inside the value.
        start_position: 1-based character position at which the search for the start tag begins.
        occurrence: 1-based occurrence of the start tag to use, counted from that position.
    """

    start_tag: str
    end_tag: str | None = None
    remove_spaces: bool = False
    start_position: int = 1
    occurrence: int = 1

    def __post_init__(self) -> None:
        if "" in (self.start_tag, self.end_tag):
            raise ValueError("a tag cannot be empty")
        if self.start_position < 1 or self.occurrence < 1:
            raise ValueError("start_position and occurrence count from 1")


def extract_tagged_value(text: Column, field: TaggedField) -> Column:
    """Extract a field's value from text of any length, returning null if either tag is missing.

    Repeated start tags are removed from the value, then leading and trailing spaces, tabs and
    line breaks are trimmed.
    """
    if field.start_position > 1:
        text = substr(text, lit(field.start_position))
    start_pattern = re.escape(field.start_tag)
    skip_pattern = f"(?>.+?(?={start_pattern}))" * (field.occurrence - 1)
    capture_pattern = (
        f"({start_pattern}.*)"
        if field.end_tag is None
        else f"({start_pattern}.*?){re.escape(field.end_tag)}"
    )
    # The pattern always matches at the first start tag, with or without a capture, so text with
    # many unclosed tags is scanned once. Capturing the tag distinguishes '' from no match.
    extracted = regexp_extract(
        text, f"(?is)(?={start_pattern})(?:{skip_pattern}{capture_pattern})?", 1
    )
    untagged = regexp_replace(nullif(extracted, lit("")), f"(?i){start_pattern}", "")
    value = btrim(untagged, lit(" \t\r\n"))
    return replace(value, lit(" "), lit("")) if field.remove_spaces else value
