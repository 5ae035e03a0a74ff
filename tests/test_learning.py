"""Test models against brute-force results where the solution is unique, and on held-out data otherwise."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradmart import TableStore, open_warehouse, tables
from gradmart.learning.absorption import predict_absorption, score_absorption
from gradmart.learning.imputation import impute_ratings
from gradmart.learning.pay import pay_model, score_pay
from gradmart.learning.segments import (
    SEGMENT_TABLE,
    fill_empty_segments,
    rating_segments,
)
from gradmart.operators.effects import NotConvergedError, fit_effects, with_predictions
from gradmart.sources.inline import create_local_dataframe
from tests.comparing import assert_rows_equal, assert_results_equal, run_sql

LATEST_OUTCOMES_SQL = """
    SELECT f.id_alumni, f.take_home_pay::DOUBLE AS pay, split_part(kode_field, ':', 3) AS status,
           jenjang, tahun_lulus, nama_provinsi, label_tingkat_instansi
    FROM fact_outcome f
    LEFT JOIN dim_waktu USING (id_waktu) LEFT JOIN dim_alumni USING (id_alumni) LEFT JOIN dim_prodi USING (prodi_sk)
    LEFT JOIN dim_perusahaan USING (perusahaan_sk) LEFT JOIN dim_kuesioner ON item_sk = status_alumni_sk
    WHERE f.id_alumni IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.id_alumni ORDER BY tanggal_refresh DESC NULLS LAST, id_fact DESC) = 1
"""
MEAN_SCORES_SQL = """
    SELECT id_alumni, item_sk, avg(skor) AS score
    FROM fact_range_evaluasi JOIN dim_kuesioner ON item_sk = id_indikator_evaluasi
    WHERE jenis_skala = 'range' AND skor BETWEEN 1 AND 5 AND id_alumni IS NOT NULL
    GROUP BY ALL
"""
both_warehouses = pytest.mark.parametrize(
    "folder", ["sample_folder", "dirty_folder"], indirect=True
)


@pytest.fixture
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_graduate(table) -> pd.DataFrame:
    return table.to_pandas().set_index("id_alumni").sort_index()


def score_matrix(folder: str) -> pd.DataFrame:
    return (
        run_sql(folder, MEAN_SCORES_SQL)
        .to_pandas()
        .pivot(index="id_alumni", columns="item_sk", values="score")
    )


def log_loss(pdf: pd.DataFrame, probability) -> float:
    return -np.log(np.where(pdf.absorbed, probability, 1 - probability)).mean()


def test_absorption_model_outperforms_base_rate(spark, data_root):
    scored_pdf = index_by_graduate(
        predict_absorption(spark, str(data_root / "sf0.1")).toArrow()
    )
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert len(holdout_pdf) > 1000
    assert log_loss(holdout_pdf, holdout_pdf.probability) < 0.95 * log_loss(
        holdout_pdf, train_pdf.absorbed.mean()
    )


def test_absorption_labels_and_persisted_model(spark, dirty, dirty_folder, target):
    predictions_df = predict_absorption(spark, dirty, target)
    scored_pdf = index_by_graduate(predictions_df.toArrow())
    latest_pdf = index_by_graduate(run_sql(dirty_folder, LATEST_OUTCOMES_SQL))
    labelled_pdf = latest_pdf[latest_pdf.status.notna() & (latest_pdf.status != "0")]
    assert scored_pdf.absorbed.equals(
        labelled_pdf.status.isin(["1", "3", "4", "6", "7"])
    )
    assert (scored_pdf.held_out == (scored_pdf.index % 5 == 0)).all()
    train_pdf = scored_pdf[~scored_pdf.held_out]
    assert log_loss(train_pdf, train_pdf.probability) < log_loss(
        train_pdf, train_pdf.absorbed.mean()
    )

    rescored_pdf = index_by_graduate(
        score_absorption(dirty, TableStore(spark, target)).toArrow()
    )
    assert rescored_pdf.index.equals(latest_pdf.index)
    assert np.allclose(
        rescored_pdf.probability[scored_pdf.index], scored_pdf.probability
    )


def test_held_out_outcomes_are_excluded_from_training(spark, dirty):
    outcomes_df = dirty[tables.OUTCOMES]
    train_warehouse = dirty.with_tables(
        {tables.OUTCOMES: outcomes_df.where("id_alumni % 5 <> 0")}
    )
    assert_results_equal(
        predict_absorption(spark, dirty).where("NOT held_out"),
        predict_absorption(spark, train_warehouse),
    )


@pytest.mark.parametrize("graduates", [[], [5], [1, 5]])
def test_absorption_handles_empty_or_single_class_training_data(
    spark, folder_of, graduates
):
    rows = {
        tables.QUESTIONNAIRE: [{"kode_field": "1:f8:1"}],
        tables.OUTCOMES: [
            {"id_alumni": graduate_id, "status_alumni_sk": 1}
            for graduate_id in graduates
        ],
    }
    predictions = predict_absorption(spark, folder_of(rows)).collect()
    assert len(predictions) == len(graduates) and all(
        0 < row.probability < 1 for row in predictions
    )


@both_warehouses
def test_expected_pay_matches_least_squares_fit(spark, folder, target):
    paid_pdf = index_by_graduate(run_sql(folder, LATEST_OUTCOMES_SQL)).query("pay > 0")
    design_matrix = pd.get_dummies(
        paid_pdf.drop(columns=["pay", "status"]), dummy_na=True
    ).to_numpy(float)
    expected = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log(paid_pdf.pay), rcond=None)[0]
    )

    result_df = pay_model(spark, folder, target)
    fitted_pdf = index_by_graduate(result_df.toArrow())
    assert fitted_pdf.index.equals(paid_pdf.index)
    assert np.allclose(fitted_pdf.expected_pay, expected, rtol=1e-9)
    assert np.allclose(fitted_pdf.pay_ratio, paid_pdf.pay / expected, rtol=1e-9)
    assert_results_equal(
        score_pay(open_warehouse(spark, folder), TableStore(spark, target)), result_df
    )


def test_fits_collinear_factors_and_predicts_mean_for_unseen_categories(spark):
    schema = "town string, region string, value double"
    factors = ["town", "region"]
    train_df = create_local_dataframe(
        spark, [("a", "north", 1.0), ("a", "north", 3.0), (None, None, 8.0)], schema
    )
    unseen_df = create_local_dataframe(spark, [("z", "south", None)], schema)
    fitted_df = with_predictions(
        train_df.union(unseen_df),
        fit_effects(train_df, factors, "value"),
        factors,
        "fitted",
    )
    assert_rows_equal(
        fitted_df.select("town", "fitted"),
        [("a", 2.0), ("a", 2.0), (None, 8.0), ("z", 4.0)],
    )


def test_distributed_solver_matches_in_memory_solver(spark):
    rows = [
        ("a", "x", 1.0),
        ("a", "x", 2.0),
        ("a", None, 4.0),
        ("b", None, 9.0),
        (None, "x", 3.0),
        ("b", "x", None),
    ]
    df = create_local_dataframe(spark, rows, "town string, trade string, value double")
    factors = ["town", "trade"]
    assert_results_equal(
        fit_effects(df, factors, "value", local_limit=2),
        fit_effects(df, factors, "value"),
    )


@pytest.mark.parametrize("pay, expected", [(0, []), (5, [(1, Decimal(5), 5.0, 1.0)])])
def test_pay_model_on_one_graduate(spark, folder_of, pay, expected):
    assert_rows_equal(
        pay_model(
            spark,
            folder_of({tables.OUTCOMES: [{"id_alumni": 1, "take_home_pay": pay}]}),
        ),
        expected,
    )


@both_warehouses
def test_segments_are_compact_and_distances_are_measured_to_centroids(
    spark, folder, target
):
    scores_pdf = score_matrix(folder)
    profiles_pdf = scores_pdf.fillna(scores_pdf.mean())
    assignments_pdf = index_by_graduate(
        rating_segments(spark, folder, target).toArrow()
    )
    assert assignments_pdf.indicators_scored.equals(scores_pdf.count(axis=1))
    assert set(assignments_pdf.segment) == {0, 1, 2, 3}
    residuals_pdf = profiles_pdf - profiles_pdf.groupby(
        assignments_pdf.segment
    ).transform("mean")
    assert np.allclose(assignments_pdf.distance, (residuals_pdf**2).sum(axis=1))
    assert (
        assignments_pdf.distance.sum()
        <= 0.75 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )

    stored_segments = sorted(TableStore(spark, target).read(SEGMENT_TABLE).collect())
    assert [row.graduates for row in stored_segments] == assignments_pdf.groupby(
        "segment"
    ).size().tolist()
    assert np.allclose(
        [row.mean_profile for row in stored_segments],
        profiles_pdf.groupby(assignments_pdf.segment).mean(),
    )


@pytest.mark.parametrize("scores", [[], [3, 3], [1] * 200 + [2, 3, 4]])
def test_identical_profiles_share_a_segment_and_distinct_profiles_get_their_own(
    spark, folder_of, scores
):
    ratings = [
        {"id_alumni": key, "id_indikator_evaluasi": 1, "skor": score}
        for key, score in enumerate(scores)
    ]
    folder = folder_of(
        {tables.QUESTIONNAIRE: [{"jenis_skala": "range"}] * 2, tables.RATINGS: ratings}
    )
    assignments = rating_segments(spark, folder).collect()
    assert len({row.segment for row in assignments}) == len(set(scores))
    assert [row.distance for row in assignments] == [0] * len(scores)


def test_unused_centroids_are_reseeded_from_profiles(spark):
    profiles_df = create_local_dataframe(
        spark,
        [([value],) for value in (1.0, 1.0, 2.0, 4.0, 5.0)],
        "profile array<double>",
    )
    _, summary = fill_empty_segments(profiles_df, [[3.0], [3.0], [90.0]], segments=4)
    assert sorted(row.segment for row in summary) == [0, 1, 2, 3]
    assert sorted(row.mean_profile for row in summary) == [[1.0], [2.0], [4.0], [5.0]]


@both_warehouses
def test_imputes_exactly_the_held_out_and_missing_scores(spark, folder):
    indicators = run_sql(
        folder, "SELECT item_sk FROM dim_kuesioner WHERE jenis_skala = 'range'"
    )["item_sk"]
    scores_pdf = score_matrix(folder).reindex(columns=indicators.to_pylist())
    expected = [
        (graduate_id, item_sk, None if np.isnan(score) else score)
        for graduate_id, scores in scores_pdf.iterrows()
        for item_sk, score in scores.items()
        if np.isnan(score) or (graduate_id + item_sk) % 10 == 0
    ]
    imputed_df = impute_ratings(spark, folder)
    assert_rows_equal(
        imputed_df.where(F.col("predicted").between(1, 5)).drop("predicted"), expected
    )


def test_imputation_outperforms_mean_baseline_without_holdout_leakage(
    spark, sample_folder
):
    imputed_df = impute_ratings(spark, sample_folder)
    holdout_pdf = imputed_df.toArrow().to_pandas().dropna()
    train_pdf = (
        run_sql(sample_folder, MEAN_SCORES_SQL)
        .to_pandas()
        .query("(id_alumni + item_sk) % 10 != 0")
    )
    mean_baseline = holdout_pdf.item_sk.map(train_pdf.groupby("item_sk").score.mean())
    assert len(holdout_pdf) > 1000
    assert np.linalg.norm(
        holdout_pdf.predicted - holdout_pdf.actual
    ) < 0.9 * np.linalg.norm(mean_baseline - holdout_pdf.actual)

    warehouse = open_warehouse(spark, sample_folder)
    reversed_scale = F.expr(
        "if((id_alumni + id_indikator_evaluasi) % 10 = 0, 6 - skor, skor)"
    )
    altered_warehouse = warehouse.with_tables(
        {tables.RATINGS: warehouse[tables.RATINGS].withColumn("skor", reversed_scale)}
    )
    assert_results_equal(
        impute_ratings(spark, altered_warehouse).drop("actual"),
        imputed_df.drop("actual"),
    )


@pytest.mark.parametrize("local_limit", [1_000, 1], ids=["in memory", "by Spark"])
def test_pay_model_returns_geometric_means_or_raises_if_not_converged(
    spark, folder_of, local_limit, monkeypatch
):
    rows = {
        tables.GRADUATES: [
            {"tahun_lulus": cohort} for cohort in ("2023", "2023", "2024")
        ],
        tables.OUTCOMES: [
            {"id_alumni": key, "take_home_pay": pay}
            for key, pay in enumerate((2, 8, 9), start=1)
        ],
    }
    fitted_df = pay_model(spark, folder_of(rows), local_limit=local_limit)
    assert_rows_equal(
        fitted_df.drop("take_home_pay"), [(1, 4.0, 0.5), (2, 4.0, 2.0), (3, 9.0, 1.0)]
    )
    monkeypatch.setattr("gradmart.operators.effects.MAX_STEPS_PER_TERM", 0)
    with pytest.raises(NotConvergedError):
        pay_model(spark, folder_of(rows), local_limit=local_limit)
