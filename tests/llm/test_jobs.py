"""Test the built-in jobs and the corpus pipeline on sample tables and synthetic cases."""

from collections import defaultdict
from functools import partial
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gradmart.llm import jobs
from gradmart.llm.staging import keep, workspace
from gradmart.llm.tokenizing import resolve_tokenizer_path
from gradmart.operators.parallel import run_concurrently
from gradmart.sources.inline import create_local_dataframe
from gradmart.sql_files import get_job_sql
from tests.comparing import assert_rows_equal, assert_results_equal, sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    make_documents_df,
    edge_case_rows,
    random_prose,
)
from tests.llm.test_classifiers import random_low_quality_text


def write_tables(spark, folder: Path, documents, labels, items) -> str:
    documents.write.parquet(str(folder / "documents.parquet"))
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    create_local_dataframe(spark, items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def tokens_by_document(sequences) -> dict[int | None, list[int]]:
    tokens = defaultdict(list)
    for row in sequences.collect():
        for doc_id, segment in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        ):
            tokens[doc_id] += segment.tolist()
    return tokens


@pytest.mark.parametrize("job", [jobs.near_duplicates, jobs.repeated_passages])
def test_job_matches_reference_sql(spark, data_root, job):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.001/documents.parquet")
        ).create_view("documents")
        assert_results_equal(
            job(spark, str(data_root / "sf0.001")),
            connection.sql(get_job_sql(job)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "job, label, folds, fold, least_right",
    [
        (jobs.quality_scores, "quality", 5, 0, 0.97),
        (jobs.toxicity_scores, "toxic", 3, 1, 0.92),
    ],
)
def test_classifier_meets_holdout_accuracy_without_label_leakage(
    spark, sample_folder, tmp_path, job, label, folds, fold, least_right
):
    labels = jobs.read_table(spark, sample_folder, "labels")
    scored = sorted_rows(job(spark, sample_folder))
    true_labels = dict(labels.select("doc_id", label).collect())
    assert all(
        held_out == (crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, held_out, *_ in scored
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in true_labels
    ]
    assert sum(is_correct) >= least_right * len(is_correct)
    positive_ids = {
        doc_id
        for doc_id, held_out, *_ in scored
        if held_out and true_labels.get(doc_id)
    }
    flagged_ids = {
        doc_id
        for doc_id, held_out, _, predicted in scored
        if held_out and predicted and doc_id in true_labels
    }
    assert len(positive_ids & flagged_ids) >= 0.8 * len(positive_ids) and len(
        positive_ids & flagged_ids
    ) >= 0.9 * len(flagged_ids)

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    flipped_labels = labels.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        Path(sample_folder) / "documents.parquet"
    )
    assert_rows_equal(job(spark, str(tmp_path)), scored)


def test_checksums_match_stored_texts_and_tokens(spark, tmp_path):
    source = write_tables(
        spark, tmp_path, make_documents_df(spark, [(7, "é"), (5, None)]), [], []
    )
    shards = jobs.shuffled_shards(spark, source)
    assert_rows_equal(
        shards.drop("shard"),
        [(5, 16, 0, "rows", 0, None), (7, 18, crc32("é".encode()), "rows", 0, None)],
    )
    stored = jobs.stored_token_ids(spark, source)
    assert_rows_equal(stored.where("doc_id = 5"), [(5, 0, 1, crc32(b"\x02\0\0\0"))])
    assert_rows_equal(stored.where("doc_id = 7").select("start", "n_tokens"), [(1, 2)])
    assert_rows_equal(
        jobs.packed_sequences(spark, source).where("doc_id = 5"),
        [(5, 0, 0, 1, crc32(b"\x01\0\0\0"), 0, 2)],
    )


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = Random(1)
    clean = {doc_id: random_prose(rng, rng.randint(80, 300)) for doc_id in range(100)}
    low_quality = {doc_id: random_low_quality_text(rng) for doc_id in range(100, 140)}
    item = random_prose(rng, 30)
    boilerplate = random_prose(rng, 60)
    unique_text = random_prose(rng, 100)
    injected = {
        200: clean[1],
        201: clean[2] + " " + apply_random_edits(rng, "a b", 1),
        202: f"{boilerplate} {random_prose(rng, 100)}",
        203: f"{unique_text}\n{boilerplate}",
        204: f"{clean[3]} {clean[4]}",
        205: f"{random_prose(rng, 60)} {item} {random_prose(rng, 60)}",
    }
    docs = make_documents_df(
        spark, (clean | low_quality | injected).items()
    ).withColumn("n_chars", F.length("text").cast("long"))
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 135)]
    source = write_tables(spark, tmp_path, docs, labels, [(1, item)])
    expected_dtypes = docs.dtypes

    remaining_ids = set(clean | low_quality | injected)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {200, 201}, {204}, {205}]
    ):
        docs, remaining_ids = (
            keep(stage(spark, docs, source), "stage"),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    texts = clean | {202: injected[202], 203: unique_text}
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in texts.items()],
    )
    assert (
        set(tokens_by_document(corpus_pipeline.pack_sequences(spark, docs, source)))
        == remaining_ids
    )


def test_benchmark_items_do_not_leak_into_output_sequences(spark, tmp_path):
    rng = Random(2)
    quoted_item = random_prose(rng, 40)
    repeated_item = random_prose(rng, 40)
    unique_texts = [random_prose(rng, 60) for _ in range(4)]
    item_prefix = " ".join(quoted_item.split()[:20])
    texts = [
        f"{unique_texts[0]} {item_prefix}",
        f"{unique_texts[1]} {quoted_item}",
        f"{unique_texts[2]} {repeated_item}",
        f"{unique_texts[3]} {repeated_item}",
    ]
    source = write_tables(
        spark,
        tmp_path,
        make_documents_df(spark, enumerate(texts)),
        [],
        [(1, quoted_item), (None, repeated_item)],
    )
    corpus_pipeline.run(spark, source, str(tmp_path / "sequences"))

    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(jobs.TOKENIZER_FILENAME, None))
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in ((0, texts[0]), (3, unique_texts[3]))
    }
    actual = tokens_by_document(spark.read.parquet(str(tmp_path / "sequences")))
    assert actual == {
        doc_id: [*ids, jobs.SEQUENCE_END_ID] for doc_id, ids in encoded.items()
    }


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    rows = edge_case_rows()
    docs = make_documents_df(spark, rows)
    boundary_ids = (-(2**63), 2**63 - 1)
    source = write_tables(
        spark,
        tmp_path,
        docs,
        [(None, 1), (1, None)],
        [(None, None), (1, dict(rows)[10])],
    )
    dropped_ids = {
        "quality": (),
        "near_duplicates": (5, 8, 10, 2**63 - 1),
        "repeated_passages": (8, 10, 2**63 - 1),
        "decontamination": (10, *boundary_ids),
    }

    def check_stage(name: str, stage) -> None:
        actual = stage(spark, docs, source)
        trimmed_rows = [(8, "and more")] * (name == "repeated_passages")
        assert actual.dtypes == docs.dtypes
        assert_rows_equal(
            actual.select("doc_id", "text"),
            [row for row in rows if row[0] not in dropped_ids[name]] + trimmed_rows,
        )

    run_concurrently(
        spark, [partial(check_stage, *stage) for stage in corpus_pipeline.STAGES[:-1]]
    )


@pytest.mark.parametrize(
    "rows, packed",
    [(edge_case_rows(), {-(2**63), 1, 2, 3, 4, 6, 7, 9, None}), ([], set())],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed):
    source = write_tables(
        spark,
        tmp_path,
        make_documents_df(spark, rows),
        [(None, 1), (1, None)],
        [(None, None)],
    )
    assert set(tokens_by_document(corpus_pipeline.run(spark, source))) == packed


def test_workspace_cleans_up_its_temp_tables_on_failure(spark):
    with pytest.raises(ConnectionError), workspace(spark, "test") as stage:
        temp_df = stage(spark.range(3))
        persisted_df = keep(temp_df, "test")
        temp_files = temp_df.inputFiles()
        raise ConnectionError
    assert persisted_df.count() == 3 and not any(
        Path(file.removeprefix("file://")).exists() for file in temp_files
    )
