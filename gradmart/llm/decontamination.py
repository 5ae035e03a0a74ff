"""Detect benchmark contamination in documents using only DataFrame functions.

Each benchmark item gets a window size close to its length, and every document is fingerprinted with SimHash over
windows of those sizes. Items are indexed at every offset, so an exact copy has a window at distance zero wherever it
starts. Multi-index Hamming search finds every window within the radius, which also catches edited copies. A few
inserted words can push a window outside the radius, so items are also indexed with windows short enough to fit in the
longest run that an edited copy must leave intact. Each match is expanded well beyond the item's length, neighbouring
matches are merged, and the text is verified by weighted shingle overlap.

The corpus is scanned once and never shuffled; only the matched passages are shuffled.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.llm.documents import select_texts_with_id
from gradmart.llm.simhash import (
    STRIDES,
    simhash,
    window_fingerprints,
    window_size,
    with_block_keys,
)
from gradmart.llm.staging import keep, workspace
from gradmart.operators.joins import lookup

# Index rows have six numeric columns. A larger index is broadcast in chunks, each requiring a corpus scan.
MAX_BROADCAST_ROWS = 2_000_000

# Exact-match windows of this size are selective enough, and cheap when the stride equals the window size.
EXACT_MATCH_WORDS = 8


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 7,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the best passage per document and matched item: `doc_id`, `item_id`, `start`, `n_words`, `similarity`.

    `benchmark` has `item_id` and `text`. Words are lowercased runs of letters and digits, and `start` is a zero-based
    word offset. A passage spans its first to last matching shingle and may be 1.5 times the item's length.
    `similarity` is the weight of the matching shingles divided by the item's total shingle weight; shingles shared by
    more items weigh less. An exact copy is always found, regardless of case, punctuation and spacing. A copy with word
    substitutions, deletions or insertions is always found if it retains the `threshold` fraction of shingles by both
    count and weight. Other copies are found if a window's fingerprint stays within `radius` bits. Ties go to the
    earliest passage.

    Texts and items with no words never match, and an item shorter than a shingle is treated as one shingle. Items with
    identical words are deduplicated to the smallest `item_id`. Rows with a null `doc_id` are dropped; rows sharing a
    `doc_id` are all searched and their results aggregated. Other columns are ignored, empty input gives empty output,
    and texts are never truncated.
    """
    tokenized = select_texts_with_id(documents).select(
        "doc_id", _words("text").alias("words")
    )
    with workspace(documents.sparkSession, "decontamination") as stage:
        items = stage(_prepare_benchmark_items(benchmark))
        sized_items = _with_window_sizes(items, shingle_words, threshold, radius)
        windows = with_block_keys(
            window_fingerprints(tokenized, _compute_strides(sized_items) or {1: 1})
        )
        index_chunks = _split_for_broadcast(
            stage(_build_fingerprint_index(sized_items, radius)), max_broadcast_rows
        )
        candidates = reduce(
            lambda a, b: a.union(b),
            (stage(_find_candidates(windows, chunk)) for chunk in index_chunks),
        )

        weights = _compute_shingle_weights(items, shingle_words, items.count())
        scored = _verify_candidates(lookup(candidates, weights, ["item"]), threshold)
        matches = (
            scored.groupBy("doc_id", "item", "item_id")
            .agg(F.max("match").alias("best"))
            .dropna(subset="best")
        )
        start = (-F.col("best.earliness")).alias("start")
        return keep(
            matches.select(
                "doc_id", "item_id", start, "best.n_words", "best.similarity"
            ),
            "benchmark-passages",
        )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag, match count `n_items` and maximum `similarity` (0 if none)."""
    matches = find_benchmark_passages(documents, benchmark, **options).groupBy("doc_id")
    matches = matches.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = (
        select_texts_with_id(documents)
        .select("doc_id")
        .distinct()
        .join(matches, "doc_id", "left")
        .fillna(0)
    )
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def find_residual_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matches: DataFrame,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs in `matches` whose document still contains a shingle of the item.

    Use this to recheck texts trimmed after the search. Edge cases are handled as in `find_benchmark_passages`.
    """
    width = F.least(F.size("words"), F.lit(shingle_words))
    items = _prepare_benchmark_items(benchmark).select(
        "item_id", width.alias("width"), _shingles(F.col("words"), width).alias("own")
    )
    matched_docs = select_texts_with_id(documents).join(
        matches.select("doc_id", F.col("item_id").alias("held")), "doc_id"
    )
    pairs = matched_docs.join(items, F.col("held").eqNullSafe(F.col("item_id")))
    residual = pairs.where(
        F.arrays_overlap("own", _shingles(_words("text"), F.col("width")))
    )
    return residual.select("doc_id", "item_id").distinct()


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words: Column, width: Column) -> Column:
    """Return all shingles in order. `words` is wrapped in a single-element array so it is evaluated only once."""

    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, width), " ")
        )

    return F.transform(F.array(words), build_shingles)[0]


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", _words("text").alias("words")).where(
        F.size("words") > 0
    )
    return (
        items.groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )


def _with_window_sizes(
    items: DataFrame, shingle_words: int, threshold: float, radius: int
) -> DataFrame:
    """Add each item's primary window `size` and `radius`, plus a row for any shorter exact-match window size.

    Two runs of retained shingles are separated by at least `shingle_words - 1` missing ones. This gives an upper bound
    on the number of runs in a copy at the threshold, and hence a lower bound on the length of its longest run.
    """
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    min_retained = F.ceil(F.round(num_shingles * threshold, 6))
    max_runs = F.floor((num_shingles - min_retained) / max(shingle_words - 1, 1)) + 1
    intact_run_length = F.least(
        F.ceil(min_retained / max_runs) + shingle_words - 1, F.size("words")
    )
    sizes = F.array(
        window_size(F.size("words")),
        F.least(window_size(intact_run_length), F.lit(EXACT_MATCH_WORDS)),
    )
    sized_items = items.select(
        "*", F.posexplode(F.array_distinct(sizes)).alias("shorter", "size")
    )
    is_primary = F.col("shorter") == 0
    span_length = F.when(is_primary, F.size("words")).otherwise(intact_run_length)
    return sized_items.withColumns(
        {"radius": F.when(is_primary, radius).otherwise(0), "room": span_length}
    )


def _compute_strides(sized_items: DataFrame) -> dict[int, int]:
    """Choose a stride per window size so that the shortest span (`room`) contains a full window at any offset."""
    spans = sized_items.groupBy("size").min("room").collect()
    return {
        size: (
            size
            if size == EXACT_MATCH_WORDS and span >= 2 * size - 1
            else STRIDES[size]
        )
        for size, span in spans
    }


def _build_fingerprint_index(items: DataFrame, radius: int) -> DataFrame:
    """Index each item window's fingerprint under every block key needed to match it within the radius."""
    offsets = items.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size")))
    )
    window = F.slice("words", F.col("offset") + 1, F.col("size")).alias("window")
    windows = offsets.select(
        "item", "size", "radius", "offset", F.size("words").alias("length"), window
    )
    windows = windows.withColumn("fingerprint", simhash(F.col("window")))
    keyed = with_block_keys(windows.where("radius > 0"), radius).union(
        with_block_keys(windows.where("radius = 0"))
    )
    return keyed.select(
        "key",
        F.col("fingerprint").alias("indexed"),
        "radius",
        "item",
        "offset",
        "length",
    )


def _split_for_broadcast(index: DataFrame, max_rows: int) -> list[DataFrame]:
    """Split the index into chunks, counting rows to verify that each has at most `max_rows`."""
    num_chunks = 1
    while True:
        chunk_id = F.pmod(F.xxhash64("key", "item", "offset"), F.lit(num_chunks))
        (largest_count,) = index.groupBy(chunk_id).count().agg(F.max("count")).first()
        if (largest_count or 0) <= max_rows:
            return [index.where(chunk_id == i) for i in range(num_chunks)]
        num_chunks = ceil(num_chunks * largest_count / max_rows)


def _find_candidates(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Extract a candidate passage around the item position implied by each fingerprint match.

    The position is rounded down to a multiple of a quarter of the item's length, so neighbouring matches produce one
    passage. The passage is padded by half the item's length on each side.
    """
    matches = windows.join(F.broadcast(index), "key").where(
        "bit_count(fingerprint ^ indexed) <= radius"
    )
    quarter_length = F.shiftright(F.col("length") + 3, 2)
    item_start = F.col("position") - F.col("offset")
    start = F.greatest(
        item_start - F.pmod(item_start, quarter_length) - 2 * quarter_length, F.lit(0)
    )
    passage = F.array_join(
        F.slice("words", start + 1, F.col("length") + 5 * quarter_length), " "
    )
    return matches.groupBy("doc_id", "item", passage.alias("passage")).agg(
        F.min(start).alias("start")
    )


def _compute_shingle_weights(
    items: DataFrame, shingle_words: int, item_count: int
) -> DataFrame:
    """Return each item's `width`-word shingles, grouped by their inverse document frequency (IDF) across items."""
    item_cols = ["item", "item_id", "width"]
    width = F.least(F.size("words"), F.lit(shingle_words))
    shingles = F.array_distinct(_shingles(F.col("words"), width))
    item_shingles = items.withColumn("width", width).select(
        *item_cols, F.explode(shingles).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(item_count / F.count("*")).alias("weight")
    )
    groups = lookup(item_shingles, weights, ["shingle"]).groupBy(*item_cols, "weight")
    groups = groups.agg(F.collect_list("shingle").alias("shingles")).groupBy(*item_cols)
    return groups.agg(
        F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias("weighted")
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Add a `match` struct, null when similarity is below the threshold. Better matches compare greater."""

    def sum_weights(selector: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "weighted",
            F.lit(0.0),
            lambda acc, group: acc
            + group["weight"] * F.size(selector(group["shingles"])),
        )

    passages = candidates.withColumn(
        "held", _shingles(F.split("passage", " "), F.col("width"))
    )
    matched_weight = sum_weights(lambda shingles: F.array_intersect("held", shingles))
    passages = passages.withColumn(
        "similarity", matched_weight / sum_weights(lambda shingles: shingles)
    )
    overlap = F.array_intersect("held", F.flatten("weighted.shingles"))
    first, last = (
        F.array_position("held", F.try_element_at(overlap, F.lit(i))).cast("int") - 1
        for i in (1, -1)
    )
    span = (-(F.col("start") + first)).alias("earliness"), (
        last - first + F.col("width")
    ).alias("n_words")
    return passages.withColumn(
        "match", F.when(F.col("similarity") >= threshold, F.struct("similarity", *span))
    )
