"""Extract the main text of HTML pages by inferring each host's template.

This follows the method of Arasu and Garcia-Molina. Tokens generated by the same template fragment
have the same per-page counts, so they form an *equivalence class* with one occurrence vector.
Classes that recur, are consistently ordered and nest make up the template; the rest is data.

Each page is parsed once and materialized. After that only tokens are shuffled: those that match the
template are joined back to their page, and the page text is never shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from careloom.llm.arrays import sizes_to_offsets, slice_by_size
from careloom.llm.page_layout import (
    PAGE_TYPE,
    Line,
    MatchedPage,
    Region,
    TemplateToken,
    parse_page,
)
from careloom.llm.texts import stream_texts
from careloom.operators.skew import salted_join
from careloom.session import session_defaults
from careloom.sources.scratch import ANCHOR_COLUMNS, anchored_table, materialize

# A class is ordered if its tokens appear in the same order on at least this fraction of its pages.
MIN_ORDERED_SHARE = 0.8

# Similar siblings are treated as one list if the standard deviation of their count across pages
# exceeds this value. Otherwise each one is a separate layout element.
MAX_LAYOUT_DEVIATION = 0.9

# Compress heavily, since the parsed pages and the extracted text are on disk at the same time.
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}

_TOKEN_KEYS = ["host", "role"]
_CLASS_KEYS = ["host", "parent", "vector"]


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer each host's template from ``url`` and ``html``, returning one row per template token.

    All tags and text nodes are considered, regardless of name. A class must occur on more than one
    page. Classes are split at element boundaries, so each nests inside the class of its ``parent``.
    Text must have the same occurrence vector as its enclosing markup; otherwise it is data that
    happens to repeat. If most text with a given vector is such data, all of it is treated as data,
    because those pages are duplicates.

    The output has the class key (``host``, ``parent``, ``vector``) and the token's ``role`` and
    ``is_text``. Containers are slots, which also have the mean amount of variable prose (``data``)
    and template prose (``fixed``), and whether they are independent of similar siblings
    (``stands_alone``). The input may be arbitrarily skewed by host. Pages with no host are ignored.
    """
    with _parse_pages(pages.select("url", "html")) as parsed:
        return _infer_from_parsed(parsed)


def with_main_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, one article block per line.

    The article is the slot with the most data across the host, according to ``templates`` (inferred
    from ``pages`` if omitted). Nested containers filled by the template are dropped; other repeated
    text, such as headings, is kept. Tags and exact class names identify the boilerplate that a
    template cannot: variable content such as comments, and boilerplate on a host's only page.
    Character references are decoded. Whitespace in a block, or a single ``<br>``, becomes one space.

    Null or empty ``html`` produces an empty string, and ties between slots go to the first. Apart
    from one sort, runtime is linear in page size at any length or depth. Duplicate rows count as
    separate pages and get identical results. Empty input produces empty output. Other columns pass
    through unchanged, including nulls, but an existing ``text`` column is overwritten.
    """
    extract_articles_udf = arrow_udf(_extract_articles, "array<int>")
    text = array_join(transform("places", lambda index: col("texts")[index]), "\n")
    with _parse_pages(pages) as parsed:
        templates = _infer_from_parsed(parsed) if templates is None else templates
        tokens = _explode_tokens(parsed).select(
            *ANCHOR_COLUMNS, "page", "token", *_TOKEN_KEYS
        )
        template_tokens = (
            salted_join(tokens, templates, _TOKEN_KEYS, "page")
            .groupBy(ANCHOR_COLUMNS)
            .agg(collect_list(struct(*TemplateToken._fields)).alias("known"))
        )
        matched = parsed.join(template_tokens, ANCHOR_COLUMNS, "left")
        articles = matched.withColumn(
            "places", extract_articles_udf("regions", "lines", "known")
        )
        return materialize(articles.select("row.*", text.alias("text")), "main-texts")


@contextmanager
def _parse_pages(pages: DataFrame) -> Iterator[DataFrame]:
    """Yield the materialized parsed pages, with ``host`` and the pass-through columns in ``row``."""
    arrow_type = to_arrow_type(DataType.fromDDL(PAGE_TYPE))

    def parse_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(parse_page, htmls.to_pylist()), arrow_type)

    passthrough_cols = (
        pages[f"`{name}`"] for name in pages.drop("html", "text").columns
    )
    parsed = pages.select(
        struct(*passthrough_cols).alias("row"),
        _extract_host().alias("host"),
        stream_texts(parse_batch, PAGE_TYPE, "html").alias("parsed"),
    ).select("row", "host", "parsed.*")
    with (
        session_defaults(pages.sparkSession, _PARQUET_COMPRESSION_CONF),
        anchored_table(parsed, "parsed-pages") as materialized,
    ):
        yield materialized


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def _explode_tokens(parsed: DataFrame) -> DataFrame:
    with_host = parsed.where(col("host").isNotNull())
    exploded = with_host.select(
        "host", *ANCHOR_COLUMNS, posexplode("tokens").alias("token", "fields")
    )
    return exploded.select(
        "host",
        *ANCHOR_COLUMNS,
        col(ANCHOR_COLUMNS[-1]).alias("page"),
        "token",
        "fields.*",
    )


def _infer_from_parsed(parsed: DataFrame) -> DataFrame:
    tokens = _explode_tokens(parsed)
    # Represent each occurrence vector by a hash, which allows partial aggregation before the shuffle.
    vectors = tokens.groupBy(*_TOKEN_KEYS, "parent", "slot", "is_text").agg(
        count("*").alias("pages"),
        bit_xor(xxhash64("page", "occurrences")).alias("vector"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("fill").alias("fill"),
        (stddev_pop("alike") <= MAX_LAYOUT_DEVIATION).alias("stands_alone"),
    )
    recurring = materialize(vectors.where(col("pages") > 1), "recurring-tokens")
    nested = materialize(_filter_nested_tokens(recurring), "classes")
    valid = nested.join(
        _filter_ordered_classes(nested, tokens), _CLASS_KEYS, "left_semi"
    )
    return materialize(
        _with_slot_metrics(materialize(valid, "valid-classes")), "templates"
    )


def _filter_nested_tokens(recurring: DataFrame) -> DataFrame:
    """Keep all markup, plus text tokens that always co-occur with their parent element or slot."""
    markup = recurring.where(~col("is_text"))
    texts = recurring.where("is_text")
    for ancestor_col in ("parent", "slot"):
        ancestors = markup.select("host", col("role").alias(ancestor_col), "vector")
        texts = texts.join(
            ancestors.withColumn(f"with_{ancestor_col}", lit(True)),
            ancestors.columns,
            "left",
        )
    is_nested = coalesce("with_parent", "with_slot", lit(False))
    balance = F.sum(when(is_nested, col("fill")).otherwise(-col("fill"))).alias(
        "balance"
    )
    duplicate_page_vectors = (
        texts.groupBy("host", "vector").agg(balance).where(col("balance") < 0)
    )
    nested_texts = texts.where(is_nested).join(
        duplicate_page_vectors, ["host", "vector"], "left_anti"
    )
    return markup.unionByName(nested_texts.select(markup.columns))


def _filter_ordered_classes(classes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the classes whose token order is consistent across pages."""
    ordered_roles = sort_array(collect_list(struct("token", "role")))["role"]
    token_positions = tokens.select("page", "token", *_TOKEN_KEYS)
    return (
        salted_join(
            token_positions, classes.select("role", *_CLASS_KEYS), _TOKEN_KEYS, "page"
        )
        .groupBy(*_CLASS_KEYS, "page")
        .agg(xxhash64(ordered_roles).alias("order"))
        .groupBy(*_CLASS_KEYS, "order")
        .count()
        .groupBy(*_CLASS_KEYS)
        .agg((F.max("count") / F.sum("count")).alias("share"))
        .where(col("share") >= MIN_ORDERED_SHARE)
    )


def _with_slot_metrics(template: DataFrame) -> DataFrame:
    fixed_totals = (
        template.where("is_text")
        .groupBy("host", "slot")
        .agg(F.sum("fill").alias("written"))
    )
    fixed = coalesce("written", lit(0))
    metrics = {
        "data": (col("fill") - fixed) / col("occurrences"),
        "fixed": fixed / col("occurrences"),
        "stands_alone": col("stands_alone"),
    }
    is_slot = col("role") == col("slot")
    metric_cols = (
        when(is_slot, metric).alias(name) for name, metric in metrics.items()
    )
    joined = template.join(fixed_totals, ["host", "slot"], "left")
    return joined.select(*_CLASS_KEYS, "role", "is_text", *metric_cols)


def _extract_articles(regions: pa.Array, lines: pa.Array, known: pa.Array) -> pa.Array:
    sizes = sum(
        pc.list_value_length(list_array).to_numpy() for list_array in (regions, lines)
    )
    columns = {Region: regions, Line: lines, TemplateToken: known}
    articles = []
    for chunk in slice_by_size(sizes, 100_000):
        records = (
            _to_records(list_array[chunk], record_type)
            for record_type, list_array in columns.items()
        )
        articles += (page.article() for page in map(MatchedPage, *records))
    return pa.array(articles, pa.list_(pa.int32()))


def _to_records[T](
    list_array: pa.Array, record_type: Callable[..., T]
) -> list[list[T]]:
    """Convert Arrow lists of structs to lists of records, treating null lists as empty."""
    records = list(
        map(
            record_type,
            *(field.to_pylist() for field in list_array.flatten().flatten()),
        )
    )
    offsets = sizes_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())
    return [records[start:end] for start, end in pairwise(offsets.tolist())]
