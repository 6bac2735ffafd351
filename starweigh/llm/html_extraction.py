"""Extract the main text of web pages by inferring site templates (Arasu and Garcia-Molina 2003).

A page is a sequence of tokens: its block elements and text blocks, each identified by its path.
Tokens from the same part of a template occur equally often on every page of a layout, so they
share an occurrence vector. The recurring equivalence classes of these tokens, if ordered and
nested, form the template. The remaining content fills its slots. The article is the slot with the
most text, together with the adjacent prose under the same headline.

A page that contains one token of a class contains all of them. Class size is therefore bounded by
page size, and extraction needs only the classes on that page, however many its host has.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    lower,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starweigh.llm.frames import join_results, spread, store, temp_column_name
from starweigh.llm.kernels import slots
from starweigh.llm.kernels import templates as kernel
from starweigh.operators.joins import can_broadcast, lookup
from starweigh.storage.scratch import scratch_scope

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_LAYOUT_KEYS = ("host", "layout")
# Shift hashes right by this many bits so their sum over all pages of a host cannot overflow.
_SPARE_BITS = 36


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer templates from (url, html) pages and materialize one row per equivalence class.

    Each layout of a host is inferred independently. Every class that contains markup and occurs on
    two distinct pages is kept, regardless of the host's page count. Occurrence vectors are compared
    by hash sums, so a host's pages never need to be shuffled to a single task.
    """
    with scratch_scope(pages.sparkSession) as scope:
        return scope.keep(store(_find_equivalence_classes(_build_outlines(pages))))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column containing each page's article blocks, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Menus, headers,
    footers, sidebars, notices, ads, forms and comments are removed, even if they vary between
    pages. Text inside the article is treated as template only if every such article contains it.
    If ``templates`` is omitted, they are inferred from ``pages``.

    Null or empty HTML yields empty text, and empty input yields an empty DataFrame. HTML is parsed
    in full regardless of length or depth. A page with no URL, or the only page of its host, has no
    template and is treated entirely as slots. Duplicate rows each get their text, and an article
    shared by several pages is retained on each. If two parts tie on weight, both are kept. Other
    columns are preserved, but an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array, page_templates: pa.Array) -> pa.Array:
        return slots.extract_main_texts(html, page_templates)

    template_col = temp_column_name()
    text = extract_text_udf(col("html").cast("binary"), template_col)
    return (
        with_template(pages, templates, template_col)
        .withColumn("text", text)
        .drop(template_col)
    )


def with_template(
    pages: DataFrame, templates: DataFrame | None = None, output_col: str = "template"
) -> DataFrame:
    """Add a JSON column of each page's nested equivalence classes, or null if it has none."""
    skeleton_col = temp_column_name()
    with scratch_scope(pages.sparkSession) as scope:
        outlines = _build_outlines(pages)
        classes = (
            store(_find_equivalence_classes(outlines))
            if templates is None
            else templates
        )
        nested = scope.keep(
            store(
                _build_nested_templates(outlines, classes).toDF(
                    skeleton_col, output_col
                )
            )
        )
        page_lookup = outlines.select(
            "page", col("skeleton").alias(skeleton_col)
        ).distinct()
        # Both join strategies shuffle the HTML at most once.
        use_broadcast = can_broadcast(nested)
        page_lookup = scope.keep(
            store(
                page_lookup
                if use_broadcast
                else lookup(page_lookup, nested, on=skeleton_col)
            )
        )
    joined = join_results(
        spread(pages, "url"), page_lookup, {"page": _page_hash()}, salt=col("url")
    )
    if use_broadcast:
        joined = joined.drop(output_col).join(broadcast(nested), skeleton_col, "left")
    return joined.drop(skeleton_col)


def _host_hash() -> Column:
    hostname = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    return when(hostname != "", xxhash64(hostname))


def _page_hash() -> Column:
    return xxhash64(_host_hash(), "html")


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Tokenize each non-empty page that has a host, and materialize the result."""
    keys = (_host_hash().alias("host"), _page_hash().alias("page"))
    html_df = pages.select(*keys, col("html").cast("binary"))
    html_df = spread(html_df.filter("host IS NOT NULL AND length(html) > 0"), "page")
    return store(html_df.mapInArrow(kernel.outline_pages, kernel.OUTLINE_SCHEMA))


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Return (host, layout, element, pages, times, tokens); ``element`` identifies the class."""
    occurrences = outlines.select(*_LAYOUT_KEYS, "page", "content", inline("tokens"))
    occurrence_hash = shiftrightunsigned(xxhash64("page", "times"), _SPARE_BITS)
    token_stats = occurrences.groupBy(*_LAYOUT_KEYS, "token", "parent", "kind").agg(
        count("*").alias("pages"),
        F.sum(occurrence_hash).alias("vector"),
        *(F.sum(name).alias(name) for name in ("times", "position", "chars")),
        # Duplicate pages match on every token, so they provide no evidence of a template.
        (F.min("content") != F.max("content")).alias("recurs"),
    )
    token_struct = struct("position", "token", "parent", "kind", "chars")
    grouped_tokens = token_stats.filter("recurs").groupBy(
        *_LAYOUT_KEYS, "pages", "times", "vector"
    )
    classes = grouped_tokens.agg(
        F.min(when(col("kind") != kernel.TEXT, col("token"))).alias("element"),
        sort_array(collect_list(token_struct)).alias("tokens"),
    )
    # Text that recurs without any markup of its own is a shared article, not a template.
    return classes.filter("element IS NOT NULL").drop("vector")


def _build_nested_templates(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Return (skeleton, template). Layouts with no classes use the host's most common layout."""

    @arrow_udf("string")
    def build_template_udf(class_lists: pa.Array) -> pa.Array:
        return pa.array(
            [kernel.build_template(row.as_py()) for row in class_lists], pa.string()
        )

    elements = F.filter("tokens", lambda token: token["kind"] != kernel.TEXT)["token"]
    skeletons = store(
        outlines.groupBy(*_LAYOUT_KEYS, "skeleton").agg(
            F.min(elements).alias("elements")
        )
    )
    layout_support = store(
        classes.groupBy(*_LAYOUT_KEYS).agg(F.max("pages").alias("support"))
    )
    fallback_layout = F.max(struct("support", "layout"))["layout"].alias("commonest")
    joined = lookup(skeletons, layout_support, on=_LAYOUT_KEYS)
    joined = lookup(
        joined,
        store(layout_support.groupBy("host").agg(fallback_layout)),
        on="host",
        like=skeletons,
    )
    class_keys = joined.selectExpr(
        "host",
        "IF(support IS NULL, commonest, layout) AS layout",
        "skeleton",
        "explode(elements) AS element",
    )
    matched = lookup(class_keys, classes, on=[*_LAYOUT_KEYS, "element"]).filter(
        "pages IS NOT NULL"
    )
    sorted_classes = sort_array(collect_list(struct("pages", "times", "tokens")))
    # Materialize first to avoid starting Python workers for empty partitions.
    skeleton_classes = store(
        matched.groupBy("skeleton").agg(sorted_classes.alias("classes"))
    )
    return skeleton_classes.select("skeleton", build_template_udf("classes"))
