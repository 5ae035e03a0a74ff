"""Predict graduate absorption probability using logistic regression on programme, cohort, funding and ratings."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.model.policy import MAX_SCORE, MIN_SCORE
from gradmart.plans.answers import get_latest_outcomes, classify_outcome
from gradmart.plans.indicators import (
    RATING_SCALE,
    get_indicator_keys,
    compute_mean_scores,
)
from gradmart.plans.star import Versions
from gradmart.sources.inline import create_local_dataframe
from gradmart.sources.scratch import checkpoint
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Source, Warehouse, open_warehouse

MODEL_NAME = "absorption_model"
CATEGORICAL_COLUMNS = (
    "tahun_lulus",
    "label_sumber_biaya",
    "id_prodi",
    "jenjang",
    "jurusan",
)

HOLDOUT_MODULUS = 5
NUM_HASHED_FEATURES = 1 << 14
MAX_ITERATIONS = 30
# L2 penalty weight in equivalent training rows, so its effect decreases as the dataset grows.
REGULARIZATION_STRENGTH = 10.0
PROBABILITY_EPSILON = 1e-6


def build_absorption_features(
    warehouse: Warehouse, indicators: Sequence[int]
) -> DataFrame:
    """Build each graduate's `features` vector and `absorbed` label (from the latest outcome; null if unknown)."""
    latest_outcomes = get_latest_outcomes(
        warehouse, ["status_code", *CATEGORICAL_COLUMNS], Versions.AS_ANSWERED
    )
    graduates = latest_outcomes.join(
        compute_mean_scores(warehouse, indicators), "id_alumni", "left"
    )
    outcome = classify_outcome(F.col("status_code"), warehouse.policy)
    scores = F.col("scores")
    midpoint = (MIN_SCORE + MAX_SCORE) / 2
    feature_exprs = {
        **{column: F.col(column).cast("string") for column in CATEGORICAL_COLUMNS},
        "unrated": scores.isNull().cast("double"),
        **{
            f"score_{key}": F.coalesce(scores[index] - midpoint, F.lit(0.0))
            for index, key in enumerate(indicators)
        },
    }
    absorbed = F.when(outcome != "unclassified", outcome == "absorbed").alias(
        "absorbed"
    )
    return _with_features(graduates, feature_exprs).select(
        "id_alumni", absorbed, "features"
    )


def fit_absorption_model(
    train_df: DataFrame, iterations: int = MAX_ITERATIONS
) -> LogisticRegressionModel:
    """Fit the model on labelled rows from `build_absorption_features`, with `iterations` as the iteration limit."""
    examples = train_df.select(
        "features",
        F.col("absorbed").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    # Add one low-weight dummy row per class so the fit is defined for single-class or empty training data.
    dummy_df = create_local_dataframe(
        train_df.sparkSession, [(0.0, 1e-4), (1.0, 1e-4)], "label double, weight double"
    )
    dummy_df = _with_features(dummy_df, {"unrated": F.lit(0.0)}).drop("unrated")
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION_STRENGTH / max(train_df.count(), 1),
        standardization=False,
        maxIter=iterations,
        tol=1e-4,
    )
    return estimator.fit(examples.unionByName(dummy_df))


def with_probability(
    model: LogisticRegressionModel, features_df: DataFrame
) -> DataFrame:
    """Add the predicted absorption `probability`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    return model.transform(features_df).select(
        *features_df.columns, clipped.alias("probability")
    )


def predict_absorption(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and save the absorption model, then score every graduate with a known outcome.

    The career office can use the scores to prioritize graduates with a low `probability`. One in five graduates is
    `held_out` from training for unbiased evaluation. Use `score_absorption` to apply the saved model to a later
    load. Training stops at convergence or when it reaches the `iterations` limit.
    """
    warehouse = open_warehouse(spark, source)
    indicators = get_indicator_keys(warehouse, RATING_SCALE)
    labelled_df = checkpoint(
        build_absorption_features(warehouse, indicators).where(
            F.col("absorbed").isNotNull()
        )
    )
    held_out = F.col("id_alumni") % HOLDOUT_MODULUS == 0
    store = TableStore(spark, target)
    model_dir = f"{MODEL_NAME}/{uuid4().hex}"
    with store.edit() as transaction:
        fit_absorption_model(labelled_df.where(~held_out), iterations).save(
            f"{store.root}/{model_dir}"
        )
        transaction.notes[MODEL_NAME] = {"folder": model_dir, "indicators": indicators}
    model, _ = load_absorption_model(store)
    return with_probability(model, labelled_df).select(
        "id_alumni", "absorbed", held_out.alias("held_out"), "probability"
    )


def load_absorption_model(
    store: TableStore,
) -> tuple[LogisticRegressionModel, list[int]]:
    """Load the store's latest model and the indicator keys it was trained on.

    Unlike a freshly fitted model, it references no session or training data, so it can be serialized to executors.
    """
    metadata = store.latest().notes[MODEL_NAME]
    return (
        LogisticRegressionModel.load(f"{store.root}/{metadata['folder']}"),
        metadata["indicators"],
    )


def score_absorption(warehouse: Warehouse, store: TableStore) -> DataFrame:
    """Score every graduate in a later load with the saved model, without retraining."""
    model, indicators = load_absorption_model(store)
    return with_probability(
        model, build_absorption_features(warehouse, indicators)
    ).select("id_alumni", "probability")


def _with_features(df: DataFrame, feature_exprs: dict[str, Column]) -> DataFrame:
    """Add hashed `features`. No vocabulary is needed, so model size is fixed even with many or unseen categories."""
    hasher = FeatureHasher(
        inputCols=list(feature_exprs),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(feature_exprs))
