"""Detect benchmark contamination in documents with a prefix-filtered set join in Spark SQL.

Each window of a benchmark item is a set of word shingles, and a document that contains the window
contains all of them. With shingles ordered by ascending frequency, the prefix filter for full set
containment needs only the first token (Chaudhuri, Ganti and Kaushik 2006), so only each window's
rarest shingle is joined. Its position then determines the window's candidate span in the document
(Xiao et al. 2008), which is verified by an exact word comparison.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from starweigh.llm.frames import KEY, Corpus, evaluate_once, store
from starweigh.operators.joins import lookup
from starweigh.storage.scratch import scratch_scope

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maximum number of 64-bit rows in the bitmap filter, regardless of benchmark size.
_SIEVE_ROWS = 2**20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to the documents.

    A window is any ``window_words`` consecutive words of a benchmark item (item_id, text), or the
    whole item if it is shorter. Matching ignores ASCII case and word separators. ``n_hit`` counts
    the words covered by any matching window, and ``item_ids`` lists those windows' items.

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    Items that share an id count as one item. An item with a null id contributes to ``n_hit`` but is
    not listed. Texts are never truncated, and every copy of a duplicate row gets its result.
    ``doc_id`` is a nullable integer. Empty input gives empty output, and an empty benchmark flags
    no documents. Other columns pass through; any that share a result column's name are replaced.
    """
    corpus = Corpus(docs)
    with scratch_scope(docs.sparkSession) as scope:
        windows = store(_windows(benchmark, window_words))
        shingle_sets = store(_build_shingle_sets(windows))
        postings = store(_build_postings(corpus.texts(), shingle_sets))
        candidates = store(
            _candidates(
                postings, store(_select_rarest_shingles(shingle_sets, postings))
            )
        )
        hits = scope.keep(
            store(_verify_candidates(corpus.texts_with(candidates), windows))
        )
    empty_item_ids = array().cast(hits.schema["item_ids"].dataType)
    return corpus.with_findings(hits).withColumns(
        {
            "n_words": coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast(
                "bigint"
            ),
            "n_hit": coalesce("n_hit", lit(0)).cast("bigint"),
            "item_ids": coalesce("item_ids", empty_item_ids),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that contain any benchmark window, leaving the columns unchanged."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    flagged = find_contamination(wrapped, benchmark, window_words=window_words)
    return flagged.filter("NOT contaminated").select("row.*")


def _words(text: str) -> Column:
    is_ascii = octet_length(text) == length(text)
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(is_ascii, lower(text)).otherwise(ascii_lowered)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return (phrase, item_ids, owners) for each distinct window, with words joined by spaces.

    ``owners`` is a hash of ``item_ids`` that serves as a fixed-size key for a list of any length.
    """
    items = benchmark.select("item_id", evaluate_once(_words("text")).alias("words"))
    phrases = f"""transform(sequence(1, greatest(size(words) - {window_words} + 1, 1)),
                            start -> array_join(slice(words, start, {window_words}), ' '))"""
    windows = items.filter("size(words) > 0").selectExpr(
        f"explode({phrases}) AS phrase", "item_id"
    )
    grouped = windows.groupBy("phrase").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return grouped.withColumn("owners", md5(to_json("item_ids")))


def _shingle_word_arrays() -> Column:
    """Return the words of the shingle at each position in ``words``, null-padded past the end."""
    shifted = (
        F.slice("words", shift + 1, size("words")).alias(f"word_{shift}")
        for shift in range(SHINGLE_WORDS)
    )
    return arrays_zip(*shifted)


def _shingle_hash(width: int) -> Column:
    """Hash the first ``width`` words of the ``run`` column, skipping nulls."""
    return xxhash64(*(f"run.word_{shift}" for shift in range(width)))


def _build_shingle_sets(windows: DataFrame) -> DataFrame:
    """Return (phrase, size, offset, shingle). Windows below the shingle width give one short shingle."""
    phrases = windows.select("phrase").withColumn("words", split("phrase", " "))
    ngrams = phrases.select(
        "phrase",
        size("words").alias("size"),
        posexplode(_shingle_word_arrays()).alias("offset", "run"),
    )
    valid_ngrams = ngrams.filter(f"offset = 0 OR offset + {SHINGLE_WORDS} <= size")
    return valid_ngrams.withColumn("shingle", _shingle_hash(SHINGLE_WORDS)).drop("run")


def _build_postings(texts: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return (id, tie, n_words, position, shingle) for each possible benchmark shingle match.

    A broadcast bitmap of the benchmark's shingles filters out nearly all others without a shuffle.
    """
    widths = shingle_sets.select(least("size", lit(SHINGLE_WORDS))).distinct().collect()
    shingles = [_shingle_hash(width) for (width,) in widths or [(SHINGLE_WORDS,)]]
    tokenized = texts.select(*KEY, evaluate_once(_words("text")).alias("words"))
    ngrams = tokenized.select(
        *KEY, size("words").alias("n_words"), _shingle_word_arrays().alias("runs")
    ).select(*KEY, "n_words", posexplode_outer("runs").alias("position", "run"))
    postings = ngrams.withColumn("shingle", explode(array(*shingles))).drop("run")

    bitmap_row = pmod(shiftrightunsigned("shingle", 6), lit(_SIEVE_ROWS))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = shingle_sets.groupBy(bitmap_row.alias("row")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined = postings.withColumn("row", bitmap_row).join(broadcast(bitmap), "row")
    return joined.filter(bit_mask.bitwiseAND(col("bits")) != 0).select(
        *postings.columns
    )


def _select_rarest_shingles(shingle_sets: DataFrame, postings: DataFrame) -> DataFrame:
    """Return (shingle, offset, size) for each window's least frequent shingle in the documents."""
    frequencies = store(postings.groupBy("shingle").agg(count("*").alias("frequency")))
    with_frequency = lookup(shingle_sets, frequencies, on="shingle").fillna(
        0, "frequency"
    )
    rarest = F.min(struct("frequency", "shingle", "offset", "size")).alias("token")
    prefixes = with_frequency.groupBy("phrase").agg(rarest).select("token.*")
    return prefixes.filter("frequency > 0").drop("frequency").distinct()


def _candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the candidate (start, size) spans where a window could match in each document."""
    joined = lookup(postings, prefixes, on="shingle").withColumn(
        "start", expr("position - offset")
    )
    long_enough = joined.filter("size <= n_words")
    in_bounds = long_enough.filter("start >= 0 AND start + size <= n_words")
    return in_bounds.groupBy(*KEY).agg(
        collect_set(struct("start", "size")).alias("places")
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return (id, tie, n_hit, item_ids) for the documents with an exact window match."""
    tokenized = candidates.select(
        *KEY, "places", evaluate_once(_words("text")).alias("words")
    )
    phrases = """transform(places, place -> struct(place.start AS start, place.size AS size,
                     array_join(slice(words, place.start + 1, place.size), ' ') AS phrase))"""
    candidate_phrases = store(tokenized.selectExpr(*KEY, f"inline({phrases})"))
    window_phrases = store(windows.select("phrase", "owners"))
    matches = lookup(candidate_phrases, window_phrases, on="phrase").filter(
        "owners IS NOT NULL"
    )
    hit_positions = expr("flatten(collect_set(sequence(start, start + size - 1)))")
    hits = matches.groupBy(*KEY).agg(
        size(array_distinct(hit_positions)).alias("n_hit"),
        collect_set("owners").alias("owners"),
    )
    item_lists = store(windows.select("owners", "item_ids").distinct())
    hit_items = lookup(
        store(hits.withColumn("owners", explode("owners"))), item_lists, on="owners"
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
    return hit_items.groupBy(*KEY, "n_hit").agg(item_ids.alias("item_ids"))
