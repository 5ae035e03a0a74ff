"""Test that the Jaccard similarity join returns the same pairs and groups as a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradmart.llm import clusters, jaccard, overlaps
from gradmart.llm.bitmaps import Bitmaps, build_parity_bitmaps
from gradmart.llm.jaccard import (
    SimilaritySettings,
    find_near_duplicate_groups,
    similar_pairs,
)
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_prose,
    split,
    random_words,
)


def shingle_sets(rows, n: int = 5) -> dict[int, frozenset]:
    words_by_doc = {
        doc_id: [word.lower() for word in split(text)]
        for doc_id, text in rows
        if doc_id is not None
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        )
        for doc_id, words in words_by_doc.items()
    }


def reference_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    return [
        (left, right, len(a & b), len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(sorted(sets.items()), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def reference_duplicate_groups(rows) -> list[tuple]:
    sets = shingle_sets(rows)
    components = {doc_id: {doc_id} for doc_id in sets}
    for left, right, *_ in reference_similar_pairs(sets):
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate near-duplicate chains, many close to the threshold, and texts sharing boilerplate, with random IDs."""
    rng = Random(seed)
    boilerplate, texts = random_prose(rng, 70), []
    for length in (6, 14, 30, 60, 60, 120, 400):
        variants = [random_prose(rng, length)]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 40)
                )
            )
        texts += variants
    texts += [
        f"{boilerplate} {random_prose(rng, rng.randint(1, 25))}" for _ in range(40)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "LANE_DOCUMENTS", 7)
    monkeypatch.setattr(overlaps, "LANE_SHINGLES", 500)
    monkeypatch.setattr(overlaps, "BUNDLE_SIZE", 5_000)
    rows = make_near_duplicate_rows(seed=1)
    expected = reference_duplicate_groups(rows)
    assert 20 < len({component for *_, component in expected}) < 200
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = make_near_duplicate_rows(seed=2)
    sets = shingle_sets(rows, 3)
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in sorted(sets.items(), reverse=True)
    }
    pairs, members = similar_pairs(
        make_documents_df(spark, rows),
        SimilaritySettings(shingle_words=3, threshold=0.6, fragments=5),
    )
    assert_rows_equal(
        pairs,
        reference_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()},
            Fraction(3, 5),
        ),
    )
    paired_ids = [
        doc_id
        for pair in reference_similar_pairs(sets, Fraction(3, 5))
        for doc_id in pair[:2]
    ]
    assert_rows_equal(
        members,
        [
            (doc_id, len(shingles), canonical_ids[shingles], paired_ids.count(doc_id))
            for doc_id, shingles in sets.items()
        ],
    )


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    words = random_words(Random(3), 15)
    at_threshold = [(21, " ".join(words[:12])), (22, " ".join(words[:14]))]
    below_threshold = [(23, " ".join(words[3:]))]
    rows = edge_case_rows() + at_threshold + below_threshold
    actual = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert_rows_equal(actual, reference_duplicate_groups(rows))
    component_ids = {row.doc_id: row.component_id for row in actual.collect()}
    assert [component_ids[doc_id] for doc_id in (1, 2, 3, 5, 8, 22, 23)] == [
        1,
        2,
        3,
        4,
        7,
        21,
        23,
    ]


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_groups(make_documents_df(spark, [])), [])


def test_candidate_pairs_scale_linearly_with_near_duplicates(spark, monkeypatch):
    rng = Random(4)
    original_count = jaccard._SimilarityJoin.count
    pair_counts = []
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "count",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_count(join, pairs),
    )
    base_text = random_prose(rng, 200)
    rows = [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(600)]
    assert {
        row.component_id
        for row in find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


def make_templated_rows(count: int, length: int) -> list[tuple]:
    """Generate templated texts with two variants of every 15th word, so all are similar but few reach the threshold."""
    rng = Random(6)
    template = random_words(rng, length)
    return [
        (
            doc_id,
            " ".join(
                word + rng.choice("xy") * (i % 15 == 0)
                for i, word in enumerate(template)
            ),
        )
        for doc_id in range(count)
    ]


def make_pairs_df(spark, id_exprs: str, count: int):
    """Build candidate pairs of 3,000-shingle sets in a single pool, deriving the document IDs from `id`."""
    size_exprs = "3000L left_size, 3000L right_size"
    return spark.sql(
        f"select {id_exprs}, {size_exprs}, 0L pool from range({count})"
    ).where("left_id < right_id")


def test_long_templated_texts_are_pruned_before_pairing(spark, monkeypatch):
    rng = Random(7)
    original_count = jaccard._SimilarityJoin.count
    pair_counts = []
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "count",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_count(join, pairs),
    )
    rows = make_templated_rows(120, 2_000)
    # These texts are long enough to use double-width bitmaps.
    rows += [
        (1_000 + doc_id, f"{text} {random_prose(rng, 440 + 20 * doc_id)}")
        for doc_id, text in rows[:6]
    ]
    expected = reference_duplicate_groups(rows)
    assert len({component for *_, component in expected}) == 122
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )
    assert pair_counts[0] < 20 * len(rows) and pair_counts[1] < len(rows)


@pytest.mark.parametrize("documents, journeys", [(400, 1), (800, 2)])
def test_shingle_set_is_shuffled_once_per_lane_even_for_all_pairs(
    spark, documents, journeys
):
    pairs = make_pairs_df(
        spark, f"id div {documents} left_id, id % {documents} right_id", documents**2
    )
    (shuffled_shingles,) = (
        overlaps._get_pair_documents(overlaps._assign_bundles(pairs), "bundle")
        .agg(F.sum("size"))
        .first()
    )
    assert shuffled_shingles <= journeys * documents * 3_000


def test_pairs_of_skewed_document_are_spread_across_bundles(spark):
    bundles = (
        overlaps._assign_bundles(
            make_pairs_df(spark, "0L left_id, id right_id", 50_000)
        )
        .groupBy("bundle")
        .count()
    )
    assert max(count for _, count in bundles.collect()) < 5_000


def test_bitmap_distance_never_exceeds_set_difference_across_widths():
    hashes = np.random.default_rng(0).integers(2**64, size=80_000, dtype=np.uint64)
    sizes = np.array([0, 3, 500, 520, 2_040, 2_060, 9_000, 79_980, 80_000])
    bitmaps = Bitmaps(
        build_parity_bitmaps(np.concatenate([hashes[:size] for size in sizes]), sizes)
    )
    left, right = np.indices((len(sizes), len(sizes))).reshape(2, -1)
    estimated = bitmaps.differing_bits(left, right)
    exact = np.abs(sizes[left] - sizes[right])
    assert (estimated <= exact).all() and (estimated >= np.minimum(exact, 16)).all()


def test_count_shared_values_returns_intersection_sizes(monkeypatch):
    monkeypatch.setattr(overlaps, "_PROBES_AT_ONCE", 3_000)
    rng = Random(8)
    rows = [rng.sample(range(40), rng.randint(0, 30)) for _ in range(200)]
    left, right = np.array([rng.choices(range(200), k=900) for _ in range(2)])
    actual = overlaps.count_shared_values(
        np.array(sum(rows, [])), np.array([*map(len, rows)]), left, right
    )
    assert actual.tolist() == [
        len({*rows[i]} & {*rows[j]}) for i, j in zip(left, right)
    ]


def test_duplicate_ids_use_max_text_and_texts_exceeding_a_batch_are_not_truncated(
    spark,
):
    long_text = " ".join(f"{i:0100}" for i in range(50_000))
    rows = [
        (1, "a b"),
        (1, "z y"),
        (2, "a b"),
        (3, "z y"),
        (4, long_text),
        (5, f"{long_text} end"),
    ]
    expected = [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 49_996, 4), (5, 49_997, 4)]
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


def test_chain_spanning_multiple_blocks_forms_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(clusters, "LINKS_PER_BLOCK", 8)
    chain = Random(5).sample(range(1, 100), 24)
    edges = create_local_dataframe(
        spark, [*zip(chain, chain[1:]), (200, 201)], "left_id long, right_id long"
    )
    expected = [(doc_id, min(chain)) for doc_id in chain if doc_id != min(chain)]
    assert_rows_equal(clusters.find_clusters(edges), [*expected, (201, 200)])


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)
