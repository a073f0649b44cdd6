"""Check statistics and predictions for fourteen ratings against values computed independently of this library."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastemill.operators import baseline, predictors
from tastemill.operators.bins import Binning
from tastemill.operators.evaluation import evaluate_predictor
from tastemill.operators.neighbors import (
    find_neighbors,
    explode_neighbor_lists,
    filter_positive_neighbors,
)
from tastemill.operators.profiles import Profiles
from tastemill.operators.rules import POSITIVE_COSINE, SimilarityRule
from tests.comparing import assert_same_rows, collect_rows

RATINGS_BY_USER = {
    1: {1: 5, 2: 3, 3: 4},
    2: {1: 4, 2: 2, 4: 5},
    3: {1: 1, 3: 5, 4: 3},
    4: {2: 4, 3: 2, 4: 1},
    5: {1: 3, 4: 3},
}
TRAIN = [
    (user, item, rating)
    for user, item_ratings in RATINGS_BY_USER.items()
    for item, rating in item_ratings.items()
]
# User 9 and movie 7 are not in the training set.
TEST = [(1, 4, 2), (2, 3, 3), (3, 2, 4), (4, 1, 5), (5, 2, 4), (9, 1, 4), (1, 7, 3)]
TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def train(ratings_of):
    return ratings_of(TRAIN)


@pytest.fixture(scope="module")
def held_out(ratings_of):
    return ratings_of(TEST)


@pytest.fixture(scope="module")
def profiles(train):
    return Profiles.of(train)


def test_averages_and_deviations(train):
    assert_same_rows(baseline.global_average(train), [(14, 3.214286)], TOLERANCE)
    model = baseline.BaselineModel.fit(train)
    assert_same_rows(
        model.users,
        [(1, 3, 4.0), (2, 3, 3.666667), (3, 3, 3.0), (4, 3, 2.333333), (5, 2, 3.0)],
        TOLERANCE,
    )
    expected_items = [
        (1, 4, 3.25, 0.0625),
        (2, 3, 3.0, -0.111111),
        (3, 3, 3.666667, 0.25),
        (4, 4, 3.0, 0.0),
    ]
    assert_same_rows(model.items, expected_items, TOLERANCE)


def test_find_neighbors_breaks_ties_by_lower_id_and_excludes_zero_variance_users(
    profiles,
):
    assert dict(collect_rows(find_neighbors(profiles, 2).drop("sims"))) == {
        1: [2, 4],
        2: [1, 3],
        3: [2, 4],
        4: [3, 1],
    }


def test_positive_neighbor_lists_are_prefixes_of_unfiltered_lists(profiles):
    positive_neighbors = explode_neighbor_lists(
        find_neighbors(profiles, 2, POSITIVE_COSINE)
    )
    assert_same_rows(positive_neighbors.select("user_id", "other_id"), [(1, 2), (2, 1)])
    assert_same_rows(
        explode_neighbor_lists(filter_positive_neighbors(find_neighbors(profiles, 2))),
        positive_neighbors,
    )


@pytest.mark.parametrize(
    ("predictor", "expected"),
    [
        (predictors.baseline, [4.0, 4.0, 2.777778, 2.5, 2.777778, 3.214286, 4.0]),
        (
            predictors.cosine,
            [4.43887, 3.750982, 3.463859, 2.063471, 3.0, 3.214286, 4.0],
        ),
        (predictors.jaccard, [4.0, 4.0, 2.777778, 2.52381, 2.410714, 3.214286, 4.0]),
        (
            predictors.make_knn_predictor(2),
            [5.0, 2.895881, 3.0, 2.259029, 3.0, 3.214286, 4.0],
        ),
        (
            predictors.make_knn_predictor(1),
            [5.0, 3.666667, 4.25, 5.0, 3.0, 3.214286, 4.0],
        ),
        (
            predictors.make_knn_predictor(1, binning=Binning(1, 1)),
            [5.0, 3.666667, 4.25, 5.0, 3.0, 3.214286, 4.0],
        ),
    ],
)
def test_predictions(train, held_out, predictor, expected):
    predicted = predictor(train, held_out).select("user_id", "item_id", "prediction")
    assert_same_rows(
        predicted, [(*row[:2], value) for row, value in zip(TEST, expected)], TOLERANCE
    )


@pytest.mark.parametrize(
    ("predictor", "mae"),
    [
        (predictors.global_mean, 0.826531),
        (predictors.user_mean, 1.302721),
        (predictors.item_mean, 0.911565),
    ],
)
def test_mean_absolute_error(train, held_out, predictor, mae):
    assert_same_rows(
        evaluate_predictor(predictor, train, held_out), [(7, mae)], TOLERANCE
    )


@pytest.mark.parametrize(
    "prediction",
    [
        "if(user_id = 9, NULL, 3D)",
        "double('NaN')",
        "explode(array(1D, 2D))",
        "explode(array_repeat(3D, int(user_id < 9)))",
    ],
)
def test_evaluation_requires_exactly_one_valid_prediction_per_row(
    train, held_out, prediction
):
    with pytest.raises(PySparkException, match="no single prediction"):
        evaluate_predictor(
            lambda _, pairs: pairs.withColumn("prediction", F.expr(prediction)),
            train,
            held_out,
        ).collect()


def test_narrower_numeric_types_give_the_same_predictions(train, held_out):
    narrow_train, narrow_test = (
        df.selectExpr("int(user_id)", "smallint(item_id)", "int(rating)", "rated_at")
        for df in (train, held_out)
    )
    assert_same_rows(
        predictors.make_knn_predictor(100)(narrow_train, narrow_test),
        predictors.make_knn_predictor(100)(train, held_out),
    )


def test_replication_above_bin_count_assigns_users_to_all_bins(profiles):
    assert_same_rows(
        Binning(3, 7).memberships(profiles.users),
        [(user, bin_id) for user in RATINGS_BY_USER for bin_id in range(3)],
    )


def test_invalid_parameters_raise_value_error(profiles):
    for invalid_call in (
        lambda: Binning(0, 1),
        lambda: Binning(4, 0),
        lambda: SimilarityRule("euclid"),
        lambda: find_neighbors(profiles, 0),
    ):
        with pytest.raises(ValueError):
            invalid_call()


# Every user's mean rating is 3. Movie 1 has deviations (1, 1, -1, 0) and movie 2 has (1, 0.5, -1, 0.5), so their cosine
# similarity is 2.5 / sqrt(3 * 2.5). Movie 3 has (0.5, 0, -0.5, -0.5) and similarity 1 / sqrt(3 * 0.75) to movie 1.
MOVIE_PREFERENCE_RATINGS = [
    *(
        (1, movie, rating)
        for movie, rating in {1: 5, 2: 5, 3: 4, 11: 1, 12: 1, 13: 2}.items()
    ),
    *((2, movie, rating) for movie, rating in {1: 5, 2: 4, 3: 3, 21: 1, 22: 2}.items()),
    *(
        (3, movie, rating)
        for movie, rating in {1: 1, 2: 1, 3: 2, 31: 5, 32: 5, 33: 4}.items()
    ),
    *((4, movie, rating) for movie, rating in {2: 4, 3: 2}.items()),
]


def test_item_knn_predicts_from_similar_movies(ratings_of):
    # 3 + 2 * (0.912871 * 0.5 - 0.666667 * 0.5) / (0.912871 + 0.666667)
    predicted = predictors.item_knn(
        ratings_of(MOVIE_PREFERENCE_RATINGS), ratings_of([(4, 1), (4, 11)])
    )
    assert_same_rows(
        predicted.select("item_id", "prediction"), [(1, 3.155871), (11, 3.0)], TOLERANCE
    )
