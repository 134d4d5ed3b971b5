"""Tests for models on synthetic markets with known structure, and for holdout accuracy."""

import numpy as np
import pyarrow.compute as pc
import pytest

from marketlake.models import anomalies, clusters, factors, volatility
from marketlake.plans import models
from marketlake.sources.datasets import read_table
from tests.support.compare import assert_same_rows, sql_result
from tests.support.prices import quotes_with_returns
from tests.support.rows import time_at, make_quote, make_silver_df, values


def test_volatility_model_beats_constant_baseline_on_holdout(spark, sample_dir):
    daily_features = sql_result("baselines/volatility_days", sample_dir)
    forecast = models.volatility_forecast(spark, sample_dir).toArrow()
    expected = daily_features.filter(
        pc.field("held_out") & (pc.field("days_since") == 1)
    )
    common_columns = ["id", "vs_currency", "quote_date", "actual"]
    assert_same_rows(forecast.select(common_columns), expected.select(common_columns))

    baseline = np.log(daily_features.filter(~pc.field("held_out"))["actual"]).mean()
    actual = np.log(forecast["actual"])
    predicted = np.log(forecast["predicted"])
    assert np.abs(predicted - actual).mean() < np.abs(baseline - actual).mean()


def test_volatility_forecast_has_no_same_day_leakage(spark, lake):
    rng = np.random.default_rng(2)
    base_returns = {
        f"coin{n}": rng.normal(0, 0.001 * 2**n, 24 * 10 - 1) for n in range(6)
    }
    shocked_returns = {
        coin: np.append(series[:-24], series[-24:] * 9)
        for coin, series in base_returns.items()
    }
    base_forecast, shocked_forecast = (
        volatility.backtest(
            quotes_with_returns(spark, returns), lake.path("model")
        ).toArrow()
        for returns in (base_returns, shocked_returns)
    )
    assert_same_rows(
        shocked_forecast.drop_columns("actual"), base_forecast.drop_columns("actual")
    )
    assert (
        np.abs(
            np.log(base_forecast["predicted"]) - np.log(base_forecast["actual"])
        ).mean()
        < 0.3
    )


def test_volatility_forecast_falls_back_to_trailing_week_with_short_history(
    spark, lake
):
    quotes = quotes_with_returns(spark, {"a": np.tile([0.01, -0.01], 24)[:-1]})
    forecast = volatility.backtest(quotes, lake.path("model"))
    assert values(forecast, "predicted") == pytest.approx([0.01])
    assert values(spark.read.parquet(lake.path("model")), "examples") == [0]


def test_clustering_recovers_four_profiles_ordered_by_volatility(spark):
    rng = np.random.default_rng(4)
    profiles = [(0.0001, 0.5), (0.002, 0.001), (0.02, 0.5), (0.2, 0.001)]
    rows = [
        make_quote(
            f"{label}-{n}",
            time_at(hour),
            price,
            market_cap=100.0,
            total_volume=100 * turnover,
        )
        for label, (sigma, turnover) in enumerate(profiles)
        for n in range(8)
        for hour, price in enumerate(np.exp(rng.normal(0, sigma, 30)))
    ]
    assignments = values(
        clusters.behaviour_clusters(make_silver_df(spark, *rows)), "id", "cluster_id"
    )
    assert assignments == [
        (f"{label}-{n}", label) for label in range(4) for n in range(8)
    ]


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_cluster_features_match_sql_and_clusters_are_compact(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = models.coin_behaviour_clusters(spark, data_dir).toArrow()
    expected = sql_result("baselines/behaviour_features", data_dir)
    assert_same_rows(result.drop_columns("cluster_id"), expected)

    result_pdf = result.to_pandas()
    points = result_pdf[clusters.FEATURES].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = points.groupby(result_pdf["cluster_id"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == result_pdf["cluster_id"]).mean() >= 0.95
    assert squared_distances.min(axis=1).sum() <= 0.5 * (points**2).to_numpy().sum()


def test_factor_model_recovers_market_and_sector_factors(spark):
    rng = np.random.default_rng(6)
    market, sector = rng.normal(0, 0.01, (2, 200))
    returns = {
        f"follower{n:02}": market + (-1) ** n * 0.6 * sector + rng.normal(0, 0.003, 200)
        for n in range(30)
    }
    returns["follower00"][50:90] = np.nan
    returns["follower01"][100:102] += [5, -5]
    returns["loner"] = rng.normal(0, 0.01, 200)

    scores = factors.standardised_returns(quotes_with_returns(spark, returns))
    fitted_factors = factors.factor_returns(scores, count=2)
    factor_1, factor_2 = np.array(
        [vector for _, vector in values(fitted_factors, "hour_start", "factors")]
    ).T
    assert np.corrcoef(factor_1, market)[0, 1] > 0.97
    assert abs(np.corrcoef(factor_2, sector)[0, 1]) > 0.97

    exposures = (
        factors.factor_exposures(scores, fitted_factors, count=2).toArrow().to_pandas()
    )
    exposures = exposures.set_index("id").drop("follower01")
    assert exposures["explained_share"]["loner"] < 0.1
    assert exposures["explained_share"].drop("loner").min() > 0.85
    np.testing.assert_allclose(
        exposures["exposure_1"].drop("loner"), market.std(), rtol=0.2
    )


def test_flags_only_injected_anomalies_with_correct_main_feature(spark):
    rng = np.random.default_rng(8)
    rows = [
        make_quote(
            f"coin{n}",
            time_at(0, 5 * poll),
            price := 10.0 ** (n - 4) * np.exp(rng.normal(0, 0.01)),
            market_cap=price * 1e6 * np.exp(rng.normal(0, 0.001)),
            total_volume=price * 1e4 * np.exp(rng.normal(0, 0.05)),
            price_change_percentage_1h_in_currency=rng.normal(0, 0.5),
        )
        for n in range(8)
        for poll in range(100)
    ]
    model = anomalies.fit_quote_model(make_silver_df(spark, *rows[::2]))

    held_out = rows[1::2]
    for column in ("current_price", "market_cap", "total_volume"):
        held_out[10][column] *= 3
    held_out[60]["market_cap"] *= 1.5
    held_out[110]["total_volume"] *= 100
    held_out[160]["price_change_percentage_1h_in_currency"] = 40.0
    held_out[210]["current_price"] = -1.0
    scored = anomalies.score_quotes(make_silver_df(spark, *held_out), model)
    assert values(scored.where("needs_review"), "id", "main_feature") == [
        ("coin0", "price"),
        ("coin1", "supply"),
        ("coin2", "turnover"),
        ("coin3", "change_1h"),
        ("coin4", "price"),
    ]
    assert scored.where("needs_review != (anomaly_score > 10)").isEmpty()


def test_coin_with_one_quote_per_day_is_scored_against_its_other_days(spark):
    rng = np.random.default_rng(9)

    def make_noisy_quote(coin, time, supply):
        return make_quote(
            coin, time, 1.0, market_cap=supply * np.exp(rng.normal(0, 0.001))
        )

    rows = [
        make_noisy_quote(f"busy{n}", time_at(hour), 10.0**n)
        for n in range(9)
        for hour in range(48)
    ]
    rows += [
        make_noisy_quote("thin", time_at(24 * day), 1500 if day == 5 else 1000)
        for day in range(12)
    ]
    quotes = make_silver_df(spark, *rows)
    scored = anomalies.score_quotes(quotes, anomalies.fit_quote_model(quotes))
    flagged = values(scored.where("needs_review"), "id", "ingest_date", "main_feature")
    assert flagged == [("thin", "2024-03-06", "supply")]


def test_every_edge_case_row_has_finite_anomaly_score(spark, odd_dir):
    scores = values(models.quote_anomaly_scores(spark, odd_dir), "anomaly_score")
    assert len(scores) == read_table(spark, odd_dir, "silver_quotes").count()
    assert np.isfinite(scores).all()
