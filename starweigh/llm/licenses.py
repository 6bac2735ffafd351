"""License detection in Spark SQL using the Dice coefficient of word bigrams.

A license can be a whole file, a header or a single line, so templates are compared with the full
text, each paragraph, each line and each run of paragraphs or words that looks like legal text. Two
sets can reach a Dice coefficient of t only if neither is more than (2 - t) / t times the size of
the other, so a size filter prunes most templates.

Long licenses contain a lot of ordinary language. They use a separate vocabulary and separate runs
so that their common bigrams do not obscure the boundaries of short notices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from starweigh.llm.frames import KEY, Corpus, evaluate_once, store
from starweigh.llm.license_templates import RIGHTS_RESERVED, default_templates
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import scratch_scope

DICE_THRESHOLD = 0.8
# Templates with more bigrams than this are long. They skip the version check because their
# versions differ in more than the version number.
LONG_TEMPLATE_BIGRAMS = 400

# Matches the year and holder in a copyright line, which vary between copies of a license.
_COPYRIGHT_PATTERN = (
    r"(?im)^[^\w\n©]*+(?:copyright|©|\(c\)) *+(?:©|\(c\)|\d).*?(?=\. |all rights|$)"
)
# Matches negated clauses such as "not licensed under ...".
_NEGATION_PATTERN = (
    r"(?i)(?:\bnot|n['’]t|\bnever|\bno\s++longer)\s++(?:licen[cs]ed|released|distributed)\s++under"
    r"\b(?:(?!\bbut\b|\n\s*\n)[^.;:!?]|\.\d){0,100}+"
)
# Matches each non-final part of an SPDX identifier and its trailing separator. Removing the
# separators makes the identifier a single token, so "MIT-0" does not match "MIT".
_SPDX_PART_PATTERN = r"(?i)((?:spdx-licen[cs]e-identifier:\s*+|\G(?!\A))[a-z0-9]++)[-.](?!only\b|or-later\b)(?=\w)"
# Matches the bigram that identifies the license version in a template.
_VERSION_PATTERN = r"\d+\.\d+|version\s+\d+\b(?!\.\d)|identifier:\s*\w+"
# Paragraphs end at a line with no letters or digits, so a bare comment marker counts as blank.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# A paragraph counts as legal text if at least this fraction of its bigrams occur in the templates.
_MIN_LEGAL_FRACTION = 0.5
# Word runs are also merged across gaps of up to this many unknown bigrams, e.g. a holder's name.
_NAME_BIGRAMS = 8
# Position offset for word runs, so they do not collide with the positions of other passages.
_FIRST_WORD_RUN = 2**31
_UNBOUNDED_GAP = 2**31
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Add ``license`` and ``dice`` for the best match, and ``licenses`` for all detected licenses.

    ``templates`` are (license ID, text) pairs and default to those in ``license_templates``.
    Matching ignores case, punctuation, line breaks, the "licence" spelling variant, copyright lines
    and negated clauses such as "not licensed under ...". Each passage is assigned to the most
    similar template that passes the version check and meets the threshold, with ties going to the
    license ID that sorts first. "All rights reserved" is the best match only if nothing else
    matches. A word run can match anywhere in the text, but must identify its license unambiguously.

    If nothing matches, as with null or empty text, ``license`` and ``dice`` are null and
    ``licenses`` is empty. Text is never truncated, and duplicate rows each get a result.
    ``doc_id`` must be an integer or null. Empty input produces empty output. Other columns pass
    through unless they share a name with an output column, in which case they are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A Dice coefficient lies above 0 and at most at 1, not at {threshold}"
        )
    spark, corpus = docs.sparkSession, Corpus(docs)
    min_size_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    template_texts = default_templates() if templates is None else templates
    with scratch_scope(spark) as scope:
        all_templates = store(_build_template_bigrams(spark, template_texts))
        short_templates = all_templates.filter("NOT is_long")
        texts = _clean_license_text(corpus.texts(), "text")
        passages = _with_known_bigrams(
            _with_distinct_bigrams(_split_passages(texts)), short_templates
        )
        min_known_bigrams = size("bigrams") * min(min_size_ratio, _MIN_LEGAL_FRACTION)
        legal_passages = store(
            passages.filter(size("familiar") >= greatest(min_known_bigrams, lit(1)))
        )
        candidates = legal_passages.drop("is_paragraph").unionByName(
            _merge_legal_paragraphs(legal_passages)
        )
        matches = _score_against_templates(
            candidates, short_templates, min_size_ratio
        ).filter(col("dice") >= threshold)
        word_runs = _with_known_bigrams(
            _find_known_bigram_runs(texts, all_templates, min_size_ratio),
            short_templates,
        )
        run_matches = _score_against_templates(
            word_runs, all_templates, min_size_ratio
        ).filter(col("dice") >= threshold)
        matches = matches.unionByName(
            _drop_ambiguous_matches(run_matches, short_templates)
        )

        annotated_docs = corpus.with_findings(
            scope.keep(store(_aggregate_matches_by_document(matches)))
        )
    return annotated_docs.withColumn("licenses", coalesce("licenses", array()))


def _build_template_bigrams(
    spark: SparkSession, template_texts: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return (template, license, bigrams, is_long, version) for each template with any bigrams.

    ``version`` is the hash of the version bigram, or null.
    """
    rows = (
        (template_id, *template) for template_id, template in enumerate(template_texts)
    )
    templates = create_small_dataframe(
        spark, rows, "template int, license string, passage string"
    ).coalesce(1)
    version_tokens = split(
        regexp_substr(lower("passage"), lit(_VERSION_PATTERN)), r"\W+"
    )
    bigram_sets = _with_distinct_bigrams(
        _clean_license_text(templates, "passage").withColumn("named", version_tokens)
    )
    return bigram_sets.filter("size(bigrams) > 0").selectExpr(
        "template",
        "license",
        "bigrams",
        f"size(bigrams) > {LONG_TEMPLATE_BIGRAMS} AS is_long",
        "IF(is_long OR named IS NULL, NULL, xxhash64(named[0], named[1])) AS version",
    )


def _clean_license_text(df: DataFrame, col_name: str) -> DataFrame:
    """Strip copyright lines and negated clauses, and collapse each SPDX identifier to one token."""
    for pattern, replacement, keyword in (
        (_NEGATION_PATTERN, "", "under"),
        (_SPDX_PART_PATTERN, "$1", "spdx-"),
    ):
        has_keyword = contains(col_name, lit(keyword)) | contains(
            col_name, lit(keyword.upper())
        )
        replaced = when(has_keyword, regexp_replace(col_name, pattern, replacement))
        df = df.withColumn(col_name, replaced.otherwise(col(col_name)))
    return df.withColumn(
        col_name, evaluate_once(regexp_replace(col_name, _COPYRIGHT_PATTERN, ""))
    )


def _split_passages(texts: DataFrame) -> DataFrame:
    """Explode each text into passages: its paragraphs in order, then the full text and its lines.

    The full text and individual lines are omitted if they duplicate a paragraph.
    """
    with_paragraphs = texts.withColumn(
        "paragraphs", evaluate_once(split("text", _PARAGRAPH_BREAK_PATTERN))
    )
    extra_passages = array_except(
        concat(array("text"), split("text", "\n")), "paragraphs"
    )
    exploded_passages = posexplode(concat("paragraphs", extra_passages)).alias(
        "place", "passage"
    )
    with_counts = with_paragraphs.withColumn("n_paragraphs", size("paragraphs"))
    return with_counts.select(*KEY, "n_paragraphs", exploded_passages).selectExpr(
        *KEY,
        "place",
        "place < n_paragraphs AS is_paragraph",
        "false AS is_long",
        "passage",
    )


def _with_ordered_bigrams(df: DataFrame) -> DataFrame:
    """Replace ``passage`` with ``pairs``, the hashes of its normalized bigrams in text order."""
    normalized = replace(lower("passage"), lit("licenc"), lit("licens"))
    tokenized = df.withColumn(
        "words", evaluate_once(regexp_extract_all(normalized, lit(_WORD_PATTERN), 0))
    )
    bigram_hashes = expr(
        "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
    )
    return tokenized.withColumn("pairs", evaluate_once(bigram_hashes)).drop(
        "passage", "words"
    )


def _with_distinct_bigrams(df: DataFrame) -> DataFrame:
    """Replace ``passage`` with ``bigrams``, the distinct hashes of its normalized bigrams."""
    return (
        _with_ordered_bigrams(df)
        .withColumn("bigrams", evaluate_once(array_distinct("pairs")))
        .drop("pairs")
    )


def _vocabulary(templates: DataFrame) -> str:
    """Collect the distinct template bigram hashes into a comma-separated list of SQL literals."""
    vocabulary = templates.select(explode("bigrams")).distinct().collect()
    return ", ".join(f"{bigram}L" for (bigram,) in vocabulary) or "NULL"


def _with_known_bigrams(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``familiar``, the bigrams in the template vocabulary. Long runs keep all bigrams."""
    known_bigrams_sql = (
        f"filter(bigrams, bigram -> bigram IN ({_vocabulary(templates)}))"
    )
    return passages.withColumn(
        "familiar", evaluate_once(expr(f"IF(is_long, bigrams, {known_bigrams_sql})"))
    )


def _merge_legal_paragraphs(passages: DataFrame) -> DataFrame:
    """Merge each run of two or more legal paragraphs into one passage with a negative ``place``."""
    legal_paragraphs = passages.filter(
        f"is_paragraph AND size(familiar) >= {_MIN_LEGAL_FRACTION} * size(bigrams)"
    )
    run_id = col("place") - row_number().over(Window.partitionBy(*KEY).orderBy("place"))
    bigram_aggs = (
        array_distinct(flatten(collect_list(col_name))).alias(col_name)
        for col_name in ("bigrams", "familiar")
    )
    by_run = legal_paragraphs.withColumn("run", run_id).groupBy(*KEY, "is_long", "run")
    merged_runs = by_run.agg(
        (-1 - F.min("place")).alias("place"), count("*").alias("length"), *bigram_aggs
    )
    return merged_runs.filter("length > 1").drop("run", "length")


def _find_known_bigram_runs(
    texts: DataFrame, templates: DataFrame, min_size_ratio: float
) -> DataFrame:
    """Return one passage per maximal run of in-vocabulary bigrams, within or across lines.

    Runs from the long-template vocabulary are flagged ``is_long``. One of them spans all gaps,
    from the first hit to the last.
    """

    def build_spans_sql(hits_col: str, max_gap: int) -> str:
        starts_sql = f"filter({hits_col}, (hit, i) -> coalesce(hit - get({hits_col}, i - 1) > {max_gap + 1}, true))"
        ends_sql = f"filter({hits_col}, (hit, i) -> coalesce(get({hits_col}, i + 1) - hit > {max_gap + 1}, true))"
        # Pack start and length into one bigint: array_union uses hashing for numbers, not structs.
        return f"zip_with({starts_sql}, {ends_sql}, (a, z) -> shiftleft(bigint(a + 1), 32) + z - a + 1)"

    doc_bigrams = _with_ordered_bigrams(texts.withColumnRenamed("text", "passage"))
    run_arrays = []
    length_sql = f"int(span % {2**32})"
    bigrams_sql = (
        f"array_distinct(slice(pairs, int(shiftright(span, 32)), {length_sql}))"
    )
    for is_long, max_gaps in (
        (False, (0, _NAME_BIGRAMS)),
        (True, (_NAME_BIGRAMS, _UNBOUNDED_GAP)),
    ):
        template_subset, hits_col = (
            templates.filter(col("is_long") == is_long),
            f"hits_{len(run_arrays)}",
        )
        min_size = int(
            (template_subset.agg(F.min(size("bigrams"))).first()[0] or 0)
            * min_size_ratio
        )
        positions_sql = f"transform(pairs, (pair, i) -> IF(pair IN ({_vocabulary(template_subset)}), i, NULL))"
        doc_bigrams = doc_bigrams.withColumn(
            hits_col, evaluate_once(array_compact(expr(positions_sql)))
        )
        spans_sql = f"array_union({', '.join(build_spans_sql(hits_col, max_gap) for max_gap in max_gaps)})"
        filtered_spans_sql = f"filter({spans_sql}, span -> {length_sql} >= {min_size})"
        candidates_sql = (
            f"IF(size({hits_col}) < {min_size}, array(), {filtered_spans_sql})"
        )
        run_sql = f"struct({is_long} AS is_long, {bigrams_sql} AS bigrams)"
        run_arrays.append(expr(f"transform({candidates_sql}, span -> {run_sql})"))
    exploded_runs = doc_bigrams.select(
        *KEY, posexplode(concat(*run_arrays)).alias("place", "run")
    )
    return exploded_runs.selectExpr(
        *KEY, f"place + {_FIRST_WORD_RUN} AS place", "run.*"
    )


def _drop_ambiguous_matches(matches: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep matches that are long or overlap their own license more than any other.

    A word run ends at an out-of-vocabulary name. The remaining fragment, such as "released under
    the", can be similar to a template without identifying its license.
    """
    if not (template_rows := templates.collect()):
        return matches
    hash_lists = (
        ", ".join(f"{bigram}L" for bigram in row.bigrams) for row in template_rows
    )
    template_bigrams = array(*(expr(f"array({hashes})") for hashes in hash_lists))
    license_ids = lit([row.license for row in template_rows])

    def compute_overlap(bigrams: Column, license_id: Column) -> Column:
        overlap_size = size(array_intersect("familiar", bigrams))
        return struct(
            overlap_size.alias("shared"),
            (license_id != col("license")).alias("is_other"),
        )

    max_overlap = array_max(zip_with(template_bigrams, license_ids, compute_overlap))
    with_overlap = matches.withColumn("widest", evaluate_once(max_overlap))
    return with_overlap.filter("is_long OR NOT widest.is_other").drop("widest")


def _score_against_templates(
    passages: DataFrame, templates: DataFrame, min_size_ratio: float
) -> DataFrame:
    """Return ``license`` and ``dice`` per passage-template pair of compatible size and version.

    Templates are broadcast because they come from driver memory and do not grow with the corpus.
    """
    with_size = passages.select(
        *KEY, "place", "is_long", size("bigrams").alias("size"), "familiar"
    )
    # Overlap with one template cannot exceed overlap with the whole vocabulary, so the same lower
    # bound can be used to prefilter passages.
    candidates = with_size.filter(size("familiar") >= col("size") * min_size_ratio)

    template_size = size("bigrams")
    compatible_sizes = sequence(
        ceil(template_size * min_size_ratio), floor(template_size / min_size_ratio)
    )
    exploded_sizes = explode(compatible_sizes.cast("array<int>")).alias("size")
    size_lookup = broadcast(templates.select("template", "is_long", exploded_sizes))
    candidate_pairs = candidates.join(size_lookup, ["is_long", "size"])
    candidate_pairs = candidate_pairs.join(
        broadcast(templates.drop("is_long")), "template"
    )
    version_matches = candidate_pairs.filter(
        "version IS NULL OR array_contains(familiar, version)"
    )
    overlap_size = size(array_intersect("familiar", "bigrams"))
    dice = 2 * overlap_size / (col("size") + template_size)
    return version_matches.select(
        *KEY, "place", "is_long", "familiar", "license", dice.alias("dice")
    )


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    """Aggregate each passage's best match into (id, tie, license, dice, licenses) per document."""
    by_passage = matches.repartition(*KEY).groupBy(*KEY, "place")
    best_per_passage = by_passage.agg(
        expr("min(struct(-dice AS rank, license)) AS match")
    )
    best_match = F.min(struct(col("license") == RIGHTS_RESERVED, "rank", "license"))
    by_document = best_per_passage.select(*KEY, "match.*").groupBy(*KEY)
    return by_document.agg(
        best_match["license"].alias("license"),
        (-best_match["rank"]).alias("dice"),
        sort_array(collect_set("license")).alias("licenses"),
    )
