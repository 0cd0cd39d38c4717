"""Test that the models beat simple baselines on holdout data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nightledger.definitions import load_sql_definition
from nightledger.models.cancellation import cancellation_risk
from nightledger.models.forecast import arrivals_forecast
from nightledger.models.ratings import expected_stay_rating
from nightledger.models.recommendations import hotel_recommendations
from nightledger.models.segments import guest_segments
from nightledger.sources.tables import read_tables
from tests.awkward_data import write_tables
from tests.support import collect_sorted, run_sql


def run_sql_definition(folder, name):
    return run_sql(folder, load_sql_definition(name))


@pytest.fixture(params=["sample_tables", "large_sample_tables"])
def realistic_tables(request):
    return request.getfixturevalue(request.param)


def test_cancellation_risk_scores_every_holdout_booking(spark, tables):
    scored = collect_sorted(cancellation_risk(spark, tables))
    holdout = [
        row[:2]
        for row in run_sql_definition(tables, "cancellation_labels")
        if not row[2]
    ]
    assert [row[:2] for row in scored] == sorted(holdout)
    assert all(0 < probability < 1 for *_, probability in scored)


def test_cancellation_risk_meets_min_auc_and_beats_baseline_log_loss(
    spark, realistic_tables
):
    scored = cancellation_risk(spark, realistic_tables).toPandas()
    label = scored.cancelled
    probability = scored.cancel_probability
    auc = (probability.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()
    base_rate = np.mean(
        [
            row[1]
            for row in run_sql_definition(realistic_tables, "cancellation_labels")
            if row[2]
        ]
    )

    def log_loss(prediction):
        return -np.log(np.where(label, prediction, 1 - prediction)).mean()

    assert auc >= 0.64
    assert log_loss(probability) < log_loss(base_rate)


def test_cancellation_risk_does_not_leak_holdout_labels(spark, sample_tables):
    bookings_df = read_tables(spark, sample_tables)["bookings"]
    status = when(F.year("check_in_date") > 2024, "cancelled").otherwise(
        col("booking_status")
    )
    before, after = (
        collect_sorted(cancellation_risk(spark, {"bookings": df}).drop("cancelled"))
        for df in (
            bookings_df,
            bookings_df.withColumn("booking_status", status).repartition(5),
        )
    )
    assert before == after


def test_rating_is_predicted_for_every_completed_holdout_stay(spark, tables):
    predicted = collect_sorted(expected_stay_rating(spark, tables))
    assert [row[:2] for row in predicted] == sorted(
        run_sql_definition(tables, "stays_to_rate")
    )
    assert all(1 <= rating <= 5 for *_, rating in predicted)


def test_predicted_ratings_beat_mean_baseline(spark, realistic_tables):
    source = read_tables(spark, realistic_tables)
    holdout = (
        expected_stay_rating(spark, source)
        .join(source["reviews"], "booking_id")
        .toPandas()
    )
    [(mean,)] = run_sql_definition(realistic_tables, "mean_past_rating")

    def rmse(prediction):
        return math.sqrt(((holdout.rating - prediction) ** 2).mean())

    assert rmse(holdout.predicted_rating) <= 0.97 * rmse(mean)


def test_predicted_ratings_do_not_leak_holdout_reviews(spark, sample_tables):
    source = read_tables(spark, sample_tables)
    before_df = expected_stay_rating(spark, source)
    other_reviews_df = source["reviews"].join(before_df, "booking_id", "left_anti")
    after_df = expected_stay_rating(spark, {**source, "reviews": other_reviews_df})
    assert collect_sorted(before_df.drop("review_count")) == collect_sorted(
        after_df.drop("review_count")
    )


def monthly_arrivals(folder):
    return Counter(
        {row[:2]: row[2] for row in run_sql_definition(folder, "monthly_arrivals")}
    )


def test_forecast_covers_twelve_months_for_every_hotel_with_history(spark, tables):
    arrivals = monthly_arrivals(tables)
    hotels = {hotel for hotel, month in arrivals if month.year < 2025}
    expected_keys = product(hotels, [date(2025, month, 1) for month in range(1, 13)])
    forecasts = collect_sorted(arrivals_forecast(spark, tables))
    assert [row[:3] for row in forecasts] == sorted(
        (*key, arrivals[key]) for key in expected_keys
    )
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)


def test_forecast_beats_seasonal_naive_baseline(spark, realistic_tables):
    arrivals = monthly_arrivals(realistic_tables)
    rows = arrivals_forecast(spark, realistic_tables).collect()
    model_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    naive_error = sum(
        abs(actual - arrivals[h, month.replace(year=2024)])
        for h, month, actual, _ in rows
    )
    assert model_error < 0.9 * naive_error


def test_forecast_does_not_leak_holdout_year(spark, sample_tables):
    source = read_tables(spark, sample_tables)
    history_only = {
        **source,
        "bookings": source["bookings"].where(F.year("check_in_date") < 2025),
    }
    before, after = (
        collect_sorted(arrivals_forecast(spark, input_tables).drop("actual_arrivals"))
        for input_tables in (source, history_only)
    )
    assert before == after


def test_forecast_includes_very_old_arrivals(spark, tmp_path):
    def make_stay(booking_id, hotel, year):
        return (
            booking_id,
            1,
            hotel,
            1,
            *[date(year, 12, 1)] * 2,
            date(year, 12, 2),
            1,
            "completed",
        )

    # Hotel 3's drop in arrivals makes overall growth negative, so older years get larger weights.
    stays = [
        make_stay(1, 1, 2003),
        make_stay(2, 2, 1),
        make_stay(3, 3, 2022),
        make_stay(4, 3, 2024),
    ]
    folder = write_tables(
        tmp_path,
        hotels=[(hotel, "Inn", "Aston", "North", "USA", 3, 1) for hotel in (1, 2, 3)],
        bookings=stays + [make_stay(10 + n, 3, 2023) for n in range(100)],
    )
    forecasts = collect_sorted(arrivals_forecast(spark, folder))
    assert all(0 <= row[3] < math.inf for row in forecasts)
    assert all(row[3] > 0 for row in forecasts if row[0] == 1)


def test_segments_include_guest_features(spark, tables):
    guests = collect_sorted(guest_segments(spark, tables))
    expected = np.array(sorted(run_sql_definition(tables, "guest_habits")), float)
    np.testing.assert_allclose(np.array([row[:5] for row in guests], float), expected)
    assert {row[5] for row in guests} <= {1, 2, 3, 4}


def test_segments_are_compact(spark, realistic_tables):
    guests = np.array(guest_segments(spark, realistic_tables).collect(), float)
    log_features = np.log1p(guests[:, 1:5].clip(0))
    segment = guests[:, 5].astype(int) - 1
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array([points[segment == index].mean(0) for index in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segment).mean() >= 0.95
    assert ((points - centroids[segment]) ** 2).sum() <= 0.65 * (points**2).sum()
    assert centroids[:, 1].argmax() == 0


def get_guest_visits(folder):
    """Return each guest's training-period hotels, favourite among those, and holdout hotels."""
    visited = defaultdict(set)
    favourite = {}
    holdout = defaultdict(set)
    for guest, hotel, is_history in run_sql_definition(folder, "hotel_visits"):
        (visited if is_history else holdout)[guest].add(hotel)
        if is_history:
            favourite[guest] = hotel
    return visited, favourite, holdout


def test_recommendations_match_brute_force_ranking(spark, tables):
    visited, favourite, _ = get_guest_visits(tables)
    popularity = Counter(hotel for hotels in visited.values() for hotel in hotels)
    cooccurrences = Counter(
        frozenset([favourite[g], h]) for g, hotels in visited.items() for h in hotels
    )

    def rank_candidates(guest):
        def sort_key(hotel):
            pair_count = cooccurrences[frozenset([favourite[guest], hotel])]
            return (-pair_count, 0 if pair_count else -popularity[hotel], hotel)

        return sorted(popularity.keys() - visited[guest], key=sort_key)

    assert collect_sorted(hotel_recommendations(spark, tables)) == sorted(
        (guest, rank, hotel)
        for guest in visited
        for rank, hotel in enumerate(rank_candidates(guest)[:5], start=1)
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample_tables):
    visited, _, holdout = get_guest_visits(large_sample_tables)
    popularity = Counter(hotel for hotels in visited.values() for hotel in hotels)
    popular = sorted(popularity, key=lambda hotel: (-popularity[hotel], hotel))
    baseline_hits = sum(
        len(
            holdout[guest].intersection(
                [hotel for hotel in popular if hotel not in seen][:5]
            )
        )
        for guest, seen in visited.items()
    )
    recommendations = hotel_recommendations(spark, large_sample_tables).collect()
    assert (
        sum(hotel in holdout[guest] for guest, _, hotel in recommendations)
        > 2 * baseline_hits
    )
