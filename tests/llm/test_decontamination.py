"""Test SimHash fingerprints, full index recall within the Hamming radius, and detection of injected benchmark items."""

import re
from collections import Counter
from math import log1p
from random import Random

import pytest
from pyspark.sql import functions as F

from gradmart.llm import jobs, staging
from gradmart.llm.decontamination import find_benchmark_passages, flag_contaminated
from gradmart.llm.simhash import STRIDES, simhash, window_fingerprints, with_block_keys
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(hashes: list[int]) -> int:
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_passage_matches(documents, items) -> list[tuple]:
    """Return the weighted shingle containment of each item in each whole document, where it is at least 0.8."""

    def extract_shingles(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[shift:] for shift in range(5))))

    item_shingles, doc_shingles = (
        {key: extract_shingles(text) for key, text in rows}
        for rows in (items, documents)
    )
    item_freqs = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def sum_idf_weights(shingles: set[tuple]) -> float:
        return sum(
            count * log1p(len(item_shingles) / freq)
            for freq, count in Counter(map(item_freqs.get, shingles)).items()
        )

    pairs = (
        (doc_id, item_id, shingles & doc_shingles[doc_id])
        for item_id, shingles in item_shingles.items()
        for doc_id in doc_shingles
    )
    scored = [
        (
            doc_id,
            item_id,
            sum_idf_weights(shared) / sum_idf_weights(item_shingles[item_id]),
        )
        for doc_id, item_id, shared in pairs
        if shared
    ]
    return [row for row in scored if row[2] >= 0.8]


def make_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, items, "item_id long, text string"
    ).withColumns({"size": F.lit(0), "doc_id": F.lit(1)})


@pytest.mark.parametrize("sizes", [list(STRIDES), [3], [12, 40]])
def test_window_fingerprints_are_bitwise_majority_of_word_hashes(spark, sizes):
    texts = [
        (length, random_words(Random(length), length)) for length in (0, 1, 15, 131)
    ]
    words_df = create_local_dataframe(spark, texts, "doc_id long, words array<string>")
    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    hashed = words_df.select("doc_id", word_hashes, simhash(F.col("words"))).collect()
    assert all(
        fingerprint == reference_simhash(hashes) for _, hashes, fingerprint in hashed
    )
    assert_rows_equal(
        window_fingerprints(words_df, {size: STRIDES[size] for size in sizes}).drop(
            "words"
        ),
        [
            (doc_id, size, start, reference_simhash(hashes[start : start + size]))
            for doc_id, hashes, _ in hashed
            for size in sizes
            for start in range(0, len(hashes) - size + 1, STRIDES[size])
        ],
    )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng = Random(radius)
    schema = "number long, size int, fingerprint long"
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    evenly_spread_mask = sum(1 << i % 4 * 16 + i // 4 for i in range(radius))
    flip_masks = [
        evenly_spread_mask,
        *(
            sum(1 << bit for bit in rng.sample(range(64), radius))
            for _ in fingerprints[1:]
        ),
    ]
    index = create_local_dataframe(
        spark,
        [(i, 8, to_signed_int64(bits)) for i, bits in enumerate(fingerprints)],
        schema,
    )
    queries = create_local_dataframe(
        spark,
        [
            (i, 8, to_signed_int64(fingerprints[i] ^ mask))
            for i, mask in enumerate(flip_masks)
        ],
        schema,
    )
    matches = with_block_keys(queries).join(
        with_block_keys(index, radius), ["key", "number"]
    )
    assert matches.select("number").distinct().count() == len(fingerprints)


def test_finds_copies_at_every_offset_using_only_native_functions(
    spark, as_if_large, monkeypatch
):
    original_store, plans = staging._store, []

    def spy_store(df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, folder)

    monkeypatch.setattr(staging, "_store", spy_store)
    rng = Random(1)
    items = [
        (length, random_words(rng, length))
        for length in (4, 7, 11, 19, 38, 39, 63, 300)
    ]
    rows = [(-doc_id, random_prose(rng, 400)) for doc_id in range(1, 20)]
    expected = []
    for item_id, item in items:
        rows.append(
            (
                -100 - item_id,
                f"{random_prose(rng, 30)} {' '.join(item[: len(item) // 2])} {random_prose(rng, 30)}",
            )
        )
        for start in range(17):
            reformatted = ",\n".join(item).upper() if start % 2 else " ".join(item)
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *random_words(rng, start),
                            reformatted,
                            *random_words(rng, start % 3),
                        ]
                    ),
                )
            )
            expected.append((len(rows) - 1, item_id, start, len(item), 1.0))
    benchmark = make_benchmark_df(
        spark, [(item_id, " ".join(item)) for item_id, item in items]
    )
    assert_rows_equal(
        find_benchmark_passages(
            make_documents_df(spark, rows), benchmark, max_broadcast_rows=10_000
        ),
        expected,
    )
    assert not any(
        name in plan
        for plan in plans
        for name in ("InArrow", "InPandas", "EvalPython", "Cartesian")
    )


def test_edits_reduce_similarity_by_shingle_weight_and_templates_are_downweighted(
    spark,
):
    rng = Random(2)
    template = random_words(rng, 12)
    question = random_words(rng, 88)
    items = [(1, template + question), (2, template + random_words(rng, 40))]
    rows = [
        (1, ["edit", *template[1:], *question]),
        (2, [*template, *question[:-1], "edit"]),
        (3, template),
    ]
    unique_weight = log1p(2 / 1)
    shared_weight = log1p(2 / 2)
    total_weight = 8 * shared_weight + 88 * unique_weight
    matches = find_benchmark_passages(
        make_documents_df(spark, [(doc_id, " ".join(words)) for doc_id, words in rows]),
        make_benchmark_df(
            spark, [(item_id, " ".join(words)) for item_id, words in items]
        ),
    )
    assert_rows_equal(
        matches,
        [
            (1, 1, 1, 99, 1 - shared_weight / total_weight),
            (2, 1, 0, 99, 1 - unique_weight / total_weight),
        ],
    )


def test_finds_nearly_all_copies_with_one_word_substituted(spark):
    rng = Random(3)
    items = [random_words(rng, rng.randint(40, 70)) for _ in range(40)]
    edited = [
        [*random_words(rng, 9), *item[:20], "edit", *item[21:], "end"] for item in items
    ]
    flagged = flag_contaminated(
        make_documents_df(spark, enumerate(map(" ".join, edited))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    assert flagged.where("contaminated").count() >= 38


def test_edited_copy_detection_matches_brute_force_for_short_and_long_items(spark):
    rng, texts = Random(4), []
    items = [random_words(rng, length) for length in (*range(24, 70, 3), 130, 280, 600)]
    for item in items:
        for num_removed, num_inserted in [
            (1, 1),
            (1, 0),
            (3, 0),
            (0, 1),
            (0, 3),
            (0, 10),
        ]:
            for edit_offsets in (
                [len(item) // 2],
                range(rng.randrange(5, 24), len(item) - 5, 28),
            ):
                edited = list(item)
                for offset in reversed(edit_offsets):
                    edited[offset : offset + num_removed] = random_words(
                        rng, num_inserted
                    )
                texts.append(
                    " ".join(
                        [
                            *random_words(rng, rng.randrange(40)),
                            *edited,
                            *random_words(rng, 9),
                        ]
                    )
                )
    documents = list(enumerate(texts))
    benchmark = list(enumerate(map(" ".join, items)))
    expected = reference_passage_matches(documents, benchmark)
    matches = find_benchmark_passages(
        make_documents_df(spark, documents), make_benchmark_df(spark, benchmark)
    )
    assert_rows_equal(matches.select("doc_id", "item_id", "similarity"), expected)
    assert 170 < len(expected) < len(texts)


def test_job_matches_brute_force_on_sample_data(spark, sample_folder):
    documents = (
        jobs.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    matches = reference_passage_matches(
        documents, jobs.read_table(spark, sample_folder, "benchmark").collect()
    )
    scores_by_doc = {
        doc_id: [score for matched_id, _, score in matches if matched_id == doc_id]
        for doc_id, _ in documents
    }
    expected = [
        (doc_id, bool(scores), len(scores), max(scores, default=0.0))
        for doc_id, scores in scores_by_doc.items()
    ]
    assert_rows_equal(jobs.benchmark_contamination(spark, sample_folder), expected)


def test_returns_first_passage_when_scores_tie(spark):
    rng = Random(5)
    item = random_words(rng, 30)
    words = [
        *item[:-1],
        *random_words(rng, 100),
        *item,
        *item,
        *random_words(rng, 100),
        *item,
    ]
    matches = find_benchmark_passages(
        make_documents_df(spark, [(1, " ".join(words))]),
        make_benchmark_df(spark, [(7, " ".join(item))]),
    )
    assert_rows_equal(matches, [(1, 7, 129, 30, 1.0)])


def test_handles_edge_case_documents_and_items(spark):
    texts = dict(edge_case_rows())
    suffix = " ".join(texts[8].split()[-30:])
    items = [
        (1, None),
        (2, " ?! "),
        (4, texts[10]),
        (3, texts[10].upper()),
        (None, suffix),
        (5, "One"),
        (5, "nowhere"),
    ]
    flagged = flag_contaminated(
        make_documents_df(spark, edge_case_rows()),
        make_benchmark_df(spark, items),
        threshold=1.0,
    )
    contaminated_ids = {-(2**63), 4, 5, 8, 10, 2**63 - 1}
    assert_rows_equal(
        flagged,
        [
            (doc_id, doc_id in contaminated_ids, *[int(doc_id in contaminated_ids)] * 2)
            for doc_id in texts
            if doc_id is not None
        ],
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b c")]), ([(1, "a b c")], [])])
def test_flags_nothing_when_either_table_is_empty(spark, rows, items):
    flagged = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(flagged, [(doc_id, False, 0, 0.0) for doc_id, _ in rows])
