"""Tests comparing the models with simple baselines on holdout data."""

import numpy as np
import pandas as pd
import pytest

from clientela.feeds import CUSTOMER_KEY, PROFILES
from clientela.models import queries
from clientela.models.customer_type import compute_holdout_accuracy, predict_types
from clientela.models.purchases import compute_holdout_error, predict_purchases
from clientela.models.segments import segment_customers
from tests.compare import assert_rows, assert_same_table
from tests.tables import make_records_df

EDGE_CASE_ROWS = [
    ("9001", None, None, None, None),
    ("9002", " ", "NaN", "", "35 min"),
    ("9003", None, "-5", "never seen", "0"),
    ("x", "a", "10", None, "10"),
]


@pytest.fixture(scope="module")
def shoppers():
    """Synthetic profiles of four customer types, with purchases and minutes increasing by type."""
    rng = np.random.default_rng(1)
    type_index = rng.choice(4, 3_000, p=[0.4, 0.3, 0.2, 0.1])
    return pd.DataFrame(
        {
            "code": range(len(type_index)),
            "type": np.array(list("abcd"))[type_index],
            "amount": np.exp(rng.normal(8 + type_index, 0.6)).round(2),
            "diet": rng.choice(["vegano", "omnívoro"], len(type_index)),
            "minutes": np.exp(rng.normal(2.5 + type_index / 2, 0.4)).round(1),
        }
    )


def make_profiles_df(spark, shoppers):
    return make_records_df(
        spark, PROFILES, [*shoppers.astype(str).to_numpy(), *EDGE_CASE_ROWS]
    )


def split_train_test(shoppers):
    return shoppers[shoppers.code % 5 != 0], shoppers[shoppers.code % 5 == 0]


def make_shoppers(types, amounts):
    """Build synthetic profiles where minutes and diet are random noise."""
    rng, size = np.random.default_rng(2), len(types)
    columns = {"code": range(size), "type": types, "amount": np.round(amounts, 2)}
    noise = {"diet": rng.choice(3, size), "minutes": rng.integers(5, 90, size)}
    return pd.DataFrame(columns | noise)


def nearest_centroid_accuracy(shoppers):
    train, test = split_train_test(shoppers)
    centroids = np.log(train.amount).groupby(train.type).mean()
    predicted_types = np.log(test.amount).map(
        lambda log_amount: (centroids - log_amount).abs().idxmin()
    )
    return (predicted_types == test.type).mean()


def median_baseline_error(shoppers):
    train, test = split_train_test(shoppers)
    return (
        np.log(test.type.map(train.groupby("type").amount.median()) / test.amount)
        .abs()
        .mean()
    )


def test_type_model_beats_nearest_centroid_baseline(spark, shoppers):
    predictions_df = predict_types(make_profiles_df(spark, shoppers))
    assert compute_holdout_accuracy(predictions_df) > nearest_centroid_accuracy(
        shoppers
    )
    assert_rows(predictions_df.select("predicted_type").distinct(), "abcd")


@pytest.mark.parametrize(
    ("count", "step", "noise"), [(2, 0.049, 0.001), (40, 0.3, 0.03), (500, 0.03, 0.01)]
)
def test_type_model_matches_baseline_on_close_or_numerous_classes(
    spark, count, step, noise
):
    rng = np.random.default_rng(count)
    types = rng.integers(count, size=6_000)
    shoppers = make_shoppers(types, 1_000 * np.exp(rng.normal(types * step, noise)))
    accuracy = compute_holdout_accuracy(
        predict_types(make_profiles_df(spark, shoppers))
    )
    assert accuracy >= nearest_centroid_accuracy(shoppers) - 0.01


@pytest.mark.parametrize(("high_share", "noise"), [(0.2, 0), (0.45, 0.1)])
def test_purchase_model_matches_baseline_on_skewed_and_bimodal_amounts(
    spark, high_share, noise
):
    rng = np.random.default_rng(3)
    amounts = np.where(rng.random(4_000) < high_share, 400, 100) * rng.lognormal(
        0, noise, 4_000
    )
    shoppers = make_shoppers(rng.integers(3, size=4_000), amounts)
    error = compute_holdout_error(predict_purchases(make_profiles_df(spark, shoppers)))
    assert error <= 1.02 * median_baseline_error(shoppers)


def test_purchase_model_beats_baseline_when_minutes_are_predictive(spark):
    shoppers = make_shoppers([0] * 3_000, [0] * 3_000).eval("amount = 10 * minutes")
    error = compute_holdout_error(predict_purchases(make_profiles_df(spark, shoppers)))
    assert error < 0.2 * median_baseline_error(shoppers)


def test_type_model_is_robust_to_duplicated_outliers(spark, shoppers):
    outliers = shoppers.iloc[[1] * 1_500].assign(type="a", amount=90_000.0)
    with_outliers_df = predict_types(
        make_profiles_df(spark, pd.concat([shoppers, outliers]))
    )
    baseline_df = predict_types(make_profiles_df(spark, shoppers))
    assert compute_holdout_accuracy(with_outliers_df) == pytest.approx(
        compute_holdout_accuracy(baseline_df), abs=0.01
    )


def test_purchase_model_matches_per_type_median_baseline(spark, shoppers):
    predictions_df = predict_purchases(make_profiles_df(spark, shoppers))
    assert compute_holdout_error(predictions_df) < 1.02 * median_baseline_error(
        shoppers
    )


@pytest.mark.parametrize(
    ("predict", "change", "prediction"),
    [
        (predict_types, {"type": "z"}, "predicted_type"),
        (predict_purchases, {"amount": 1.0}, "predicted_amount"),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, shoppers, predict, change, prediction
):
    train, test = split_train_test(shoppers)
    baseline_df = predict(make_profiles_df(spark, shoppers))
    perturbed_df = predict(
        make_profiles_df(spark, pd.concat([test.assign(**change), train]))
    )
    assert_same_table(
        baseline_df.select(CUSTOMER_KEY, prediction),
        perturbed_df.select(CUSTOMER_KEY, prediction),
    )


@pytest.mark.parametrize("predict", [predict_types, predict_purchases])
def test_predictions_are_null_without_training_rows(spark, predict):
    predictions_df = predict(
        make_records_df(spark, PROFILES, [("5", "a", "10", None, "10")])
    )
    assert_rows(predictions_df.select(predictions_df.columns[2:]), [("test", None)])


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_every_profile_gets_valid_prediction(spark, data_dir, capsys):
    types = queries.impute_customer_type(spark, data_dir).toPandas()
    assert types.predicted_type.isin(types.known_type[types.row_role == "train"]).all()
    amounts = queries.impute_average_purchases(spark, data_dir).toPandas()
    assert len(amounts) == len(types)
    assert amounts.predicted_amount.between(0, np.inf, inclusive="neither").all()
    assert capsys.readouterr().out.count("on the test rows") == 2


def test_segments_have_lower_inertia_than_purchase_quintiles(spark, sample_dir):
    segments = queries.customer_segments(spark, sample_dir).toPandas()
    log_features = np.log(segments[["mean_purchases", "mean_minutes"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.mean_purchases.is_monotonic_increasing

    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == segments.segment).mean() > 0.98

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    quintiles = pd.qcut(segments.mean_purchases.rank(method="first"), 5, labels=False)
    assert compute_inertia(segments.segment) < compute_inertia(quintiles)


def test_segmentation_handles_fewer_points_than_clusters(spark):
    rows = [
        ("1", None, "10", None, "5"),
        ("01", None, "30", None, "5"),
        ("2", None, "20", "", "5"),
    ]
    segments_df = segment_customers(
        make_records_df(spark, PROFILES, [*rows, *EDGE_CASE_ROWS])
    )
    assert_rows(segments_df, [(1, 20.0, 5.0, 0), (2, 20.0, 5.0, 0)])
    assert_rows(segment_customers(make_records_df(spark, PROFILES, EDGE_CASE_ROWS)), [])
