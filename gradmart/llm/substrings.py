"""Deduplicate passages that appear in an earlier document by compacting a De Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1. Only edges
that also occur in an earlier document are kept, each identified by its source: the coordinates of that earlier
occurrence. Joining heads to tails compacts a document's edges into walks. The nodes where any walk enters or leaves
a source are the graph's junctions, and the nonbranching path between two junctions is a unitig. Each unitig's words
are digested once, at its source, however many documents traverse it; a document's words must match that digest
before they are removed. N-gram hashes therefore only generate candidates, and documents are never compared pairwise.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from gradmart.llm.arrays import concat_ranges
from gradmart.llm.documents import select_texts_with_id, quoted
from gradmart.llm.repeats import Occurrences, Repeats, find_repeats
from gradmart.llm.staging import keep, workspace
from gradmart.llm.words import Words, split_batches_by_size
from gradmart.operators.joins import lookup

WINDOW_WORDS = 13
# Walks are joined to a source's unitigs in sections of this many nodes, so that no row holds an entire long document.
SECTION_NODES = 256

_UNITIG_SCHEMA = pa.schema(
    {
        "source_id": pa.int64(),
        "first": pa.int64(),
        "last": pa.int64(),
        "spelling": pa.binary(),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ADDED_COLUMNS_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "removed_spans": _SPANS_TYPE}
)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, min_words: int = 0
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also appears in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, so the earliest copy of a passage is kept, as are repeats within one document. Duplicate spans shorter than
    `min_words` are kept too. All rows and columns are preserved, as is the remaining whitespace in `text`. Adds
    `n_words`, `n_removed` and `removed_spans` (zero-based word indices, end exclusive), replacing any input columns
    with those names.

    Null, empty or too-short text is returned unchanged, and a fully removed text becomes empty. A row with a null
    `doc_id` is neither modified nor used as a source. Duplicate rows do not count as earlier than each other and get
    the same result; different texts with the same `doc_id` lose only passages found in an earlier text, but may
    retain some of them. Empty input produces empty output. Texts are read in full, regardless of length.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_texts_with_id(documents)
    with workspace(documents.sparkSession, "substrings") as stage:
        walks = stage(
            _select_covering_walks(
                _compact_edges(stage(_repeated_edges(texts, window))), window
            )
        )
        unitigs = stage(
            _build_unitigs(texts.join(_find_junctions(walks), "doc_id"), window)
        )
        candidates = keep(_claims(walks, unitigs, window), "repeated-passages")

    retained_columns = [
        name
        for name in documents.columns
        if name.lower() not in _ADDED_COLUMNS_SCHEMA.names
    ]
    passthrough_columns = [name for name in retained_columns if name.lower() != "text"]
    packed_df = documents.select(
        "doc_id",
        F.struct(*map(quoted, passthrough_columns)).alias("others"),
        F.col("text").cast("string"),
    )
    joined_df = lookup(packed_df, candidates, ["doc_id"]).drop("doc_id")
    schema = StructType(
        [
            joined_df.schema["others"],
            StructField("text", StringType()),
            *from_arrow_schema(_ADDED_COLUMNS_SCHEMA),
        ]
    )
    deduplicated_df = joined_df.mapInArrow(
        partial(_remove_verified_spans, min_words=min_words), schema
    )
    return deduplicated_df.select(
        *(
            F.col("others")[name].alias(name) if name in passthrough_columns else name
            for name in retained_columns
        ),
        *_ADDED_COLUMNS_SCHEMA.names,
    )


def _repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """Find edges that also occur in an earlier document, with their source `tail` node and offset (`shift`) from it."""

    def extract_edges(batch: pa.RecordBatch) -> Occurrences:
        hashes, counts = Words(batch["text"]).ngrams(window)
        return Occurrences(
            hashes,
            np.repeat(batch["doc_id"].to_numpy(), counts),
            concat_ranges(0, counts),
        )

    def format_edges(edges: Repeats) -> pa.RecordBatch:
        shift = edges.position - edges.source_position
        return pa.record_batch(
            {
                "doc_id": edges.doc_id,
                "source_id": edges.source_id,
                "shift": shift,
                "tail": edges.source_position,
            }
        )

    return find_repeats(
        texts,
        extract_edges,
        format_edges,
        "doc_id long, source_id long, shift long, tail long",
    )


def _compact_edges(edges: DataFrame) -> DataFrame:
    """Compact the edges into maximal paths, from node `first` to `last`, that a document shares with a source.

    A node where one edge's head matches the next edge's tail is interior to a path and is dropped. The unmatched
    nodes are the path endpoints.
    """
    path_keys = ["doc_id", "source_id", "shift"]
    tails = edges.select(
        *path_keys, F.col("tail").alias("node"), F.lit(True).alias("leaves")
    )
    heads = edges.select(
        *path_keys, (F.col("tail") + 1).alias("node"), F.lit(True).alias("arrives")
    )
    endpoints = tails.join(heads, [*path_keys, "node"], "full").where(
        "leaves is null or arrives is null"
    )
    endpoints = endpoints.repartition("doc_id").distinct()
    next_node = F.lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    return (
        endpoints.withColumn("last", next_node)
        .where("leaves")
        .select(*path_keys, F.col("node").alias("first"), "last")
    )


def _select_covering_walks(walks: DataFrame, window: int) -> DataFrame:
    """Select a subset of the walks that covers the same words.

    Among near-duplicates the source changes every few edges, and the resulting short walks would hash each word up
    to `window` times. A contiguous run of edges is fully covered by its first, last and every `window`-th edge.
    """
    start = F.col("first") + F.col("shift")
    end = F.col("last") + F.col("shift")
    doc_window = Window.partitionBy("doc_id").orderBy(start, end, "source_id", "shift")
    is_interior = F.lag(end).over(doc_window).eqNullSafe(start) & F.lead(start).over(
        doc_window
    ).eqNullSafe(end)
    has_aligned_edge = start + F.pmod(-start, F.lit(window)) < end
    return (
        walks.withColumn("needed", ~is_interior | has_aligned_edge)
        .where("needed")
        .drop("needed")
    )


def _find_junctions(walks: DataFrame) -> DataFrame:
    """Find the nodes where the graph branches in each source. Their number is bounded by the source's word count."""
    junctions = F.sort_array(
        F.array_union(F.collect_set("first"), F.collect_set("last"))
    )
    return walks.groupBy(F.col("source_id").alias("doc_id")).agg(
        junctions.alias("junctions")
    )


def _build_unitigs(sources: DataFrame, window: int) -> DataFrame:
    """Build the paths between consecutive junctions of each source, with a digest of their words."""

    def hash_unitigs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            unitigs = []
            for source, text in zip(
                batch.drop_columns("text").to_pylist(), _texts_as_bytes(batch)
            ):
                words = text.split()
                unitigs += [
                    (
                        source["doc_id"],
                        first,
                        last,
                        _hash_words(words[first : last + window - 1]),
                    )
                    for first, last in pairwise(source["junctions"])
                ]
            yield pa.record_batch(
                [list(column) for column in zip(*unitigs)], schema=_UNITIG_SCHEMA
            )

    return sources.mapInArrow(hash_unitigs, from_arrow_schema(_UNITIG_SCHEMA))


def _claims(walks: DataFrame, unitigs: DataFrame, window: int) -> DataFrame:
    """Collect each document's candidate spans: the word range and expected digest of every unitig it traverses."""
    sections = unitigs.groupBy(
        "source_id", F.expr(f"first div {SECTION_NODES}").alias("section")
    ).agg(F.collect_set(F.struct("first", "last", "spelling")).alias("unitigs"))
    section_ids = F.expr(
        f"sequence(first div {SECTION_NODES}, (last - 1) div {SECTION_NODES})"
    )
    joined_df = lookup(
        walks.withColumn("section", F.explode(section_ids)),
        sections,
        ["source_id", "section"],
    )
    walk_unitigs = F.filter(
        "unitigs",
        lambda unitig: (unitig["first"] >= joined_df["first"])
        & (unitig["last"] <= joined_df["last"]),
    )
    candidates = F.transform(
        walk_unitigs,
        lambda unitig: F.struct(
            (unitig["first"] + joined_df["shift"]).alias("start"),
            (unitig["last"] + joined_df["shift"] + window - 1).alias("end"),
            unitig["spelling"].alias("spelling"),
        ),
    )
    return joined_df.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list(candidates))).alias("claims")
    )


def _remove_verified_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        words, texts = Words(batch["text"]), _texts_as_bytes(batch)
        removed_spans = [[] for _ in texts]
        for row, candidates in enumerate(batch["claims"].to_pylist()):
            if candidates:
                removed_spans[row] = [
                    span
                    for span in _verify_spans(texts[row], candidates)
                    if span[1] - span[0] >= min_words
                ]
                word_starts = (
                    words.starts[words.offsets[row] : words.offsets[row + 1]]
                    - words.text_offsets[row]
                )
                texts[row] = _remove_spans(texts[row], word_starts, removed_spans[row])
        yield pa.record_batch(
            {
                "others": batch["others"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in spans)
                        for spans in removed_spans
                    ],
                    pa.int64(),
                ),
                "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
            }
        )


def _verify_spans(text: bytes, candidates: list[dict]) -> list[tuple[int, int]]:
    """Return the merged word spans of the candidates whose digest matches the text. `candidates` must be sorted."""
    words, spans = text.split(), []
    for candidate in candidates:
        start, end = candidate["start"], candidate["end"]
        if end <= len(words) and _hash_words(words[start:end]) == candidate["spelling"]:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((start, end))
    return spans


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span with its trailing whitespace. A span that ends the text also loses its leading whitespace."""
    segments, offset = [], 0
    for start, end in spans:
        segments.append(text[offset : word_starts[start]])
        if end == len(word_starts):
            return b"".join(segments).rstrip()
        offset = word_starts[end]
    return b"".join([*segments, text[offset:]])


def _hash_words(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes | None]:
    """Return the texts as bytes, because `bytes.split` splits on exactly the ASCII whitespace that delimits words."""
    return batch["text"].cast(pa.large_binary()).to_pylist()
