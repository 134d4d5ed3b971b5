"""Anomaly scoring: how far each quote deviates from its coin's baseline for that day.

Each quote is described by a few features. A profile holds each feature's median and spread, both
robust to outliers. The baseline combines the daily profile, the coin's profile across all days and
the market baseline, each weighted by its count and precision, so all scores are on the same scale.
Profiles use mergeable quantile sketches, so coins with many quotes are partially aggregated before
the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import if_positive_finite, is_finite
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.series import SERIES_KEYS
from marketlake.schemas import HOUR_PARTITION, REPORTED_CHANGE_COLUMNS

_PEER_GROUP_KEYS = [*SERIES_KEYS, "ingest_date"]
# The score, in standard deviations, assigned to a null, non-positive or non-finite price.
_INVALID_PRICE_SCORE = 1000.0
# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class MarketBaseline:
    """Summary statistics for one feature across all coins."""

    centre: float
    spread_between_coins: float
    spread_within_coin: float


@dataclass(frozen=True)
class QuoteModel:
    """Feature profiles per series and day, and market-wide baselines."""

    profiles: DataFrame
    norms: dict[str, MarketBaseline]


def features() -> dict[str, Column]:
    """Return the feature expressions by name. Each is null where its inputs are invalid."""
    price, cap, volume, high, low = (
        F.ln(if_positive_finite(name))
        for name in (
            "current_price",
            "market_cap",
            "total_volume",
            "high_24h",
            "low_24h",
        )
    )
    changes = {
        f"change_{hours}h": F.when(is_finite(name), F.asinh(F.col(name) / 100))
        for hours, name in REPORTED_CHANGE_COLUMNS.items()
    }
    return {
        "price": price,
        "supply": cap - price,
        "turnover": volume - cap,
        "place_in_range": price - (high + low) / 2,
        "range_width": high - low,
        **changes,
    }


def fit_quote_model(silver: DataFrame) -> QuoteModel:
    """Fit the feature profiles and market baselines used to score quotes."""
    feature_cols = features()
    daily_profiles = (
        silver.dropna(subset=_PEER_GROUP_KEYS)
        .select(
            *_PEER_GROUP_KEYS,
            *(value.alias(name) for name, value in feature_cols.items()),
        )
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(*(_profile(F.col(name)).alias(name) for name in feature_cols))
    )

    def build_profiles(name: str) -> Column:
        coin_profile = _profile(F.col(name)["centre"], Window.partitionBy(*SERIES_KEYS))
        return F.struct(F.col(name).alias("day"), coin_profile.alias("coin")).alias(
            f"usual_{name}"
        )

    profiles = prepare_join_side(
        daily_profiles.select(*_PEER_GROUP_KEYS, *map(build_profiles, feature_cols))
    )

    def aggregate_baseline(name: str) -> Column:
        day_profile = F.col(f"usual_{name}.day")
        between = _profile(day_profile["centre"])
        within = _profile(F.when(day_profile["spread"] > 0, day_profile["spread"]))
        return F.array(between["centre"], between["spread"], within["centre"])

    market_stats = profiles.agg(*map(aggregate_baseline, feature_cols)).first()
    baselines = {
        name: MarketBaseline(centre or 0.0, between or 0.0, within or between or 1.0)
        for name, (centre, between, within) in zip(feature_cols, market_stats)
    }
    return QuoteModel(profiles, baselines)


def score_quotes(
    silver: DataFrame, model: QuoteModel, review_threshold: float = 10.0
) -> DataFrame:
    """Score each row by the largest absolute robust z-score among its features.

    `main_feature` names that feature. An invalid price scores 1,000. `needs_review` is true when
    the score exceeds `review_threshold`.
    """
    feature_cols = features()
    z_scores = {name: _robust_z_score(name, model.norms[name]) for name in feature_cols}
    z_scores["price"] = F.nvl(z_scores["price"], F.lit(_INVALID_PRICE_SCORE))
    max_score_index = (
        F.array_position("deviations", F.col("anomaly_score")).cast("int") - 1
    )
    main_feature = F.get(F.lit(list(feature_cols)), max_score_index)
    return (
        silver.join(model.profiles, _PEER_GROUP_KEYS, "left")
        .withColumns(feature_cols)
        .withColumn("deviations", F.array(*z_scores.values()))
        .withColumn("anomaly_score", F.array_max("deviations"))
        .select(
            *SERIES_KEYS,
            "ingest_ts_utc",
            *HOUR_PARTITION,
            "current_price",
            "anomaly_score",
            main_feature.alias("main_feature"),
            sum(F.isnull(name).cast("int") for name in feature_cols).alias(
                "missing_features"
            ),
            (F.col("anomaly_score") > review_threshold).alias("needs_review"),
        )
    )


def _profile(value: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate a feature into its `count`, `centre` and `spread`, per group or over `window`."""
    count = F.count(value)
    quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], 200)
    if window:
        count = count.over(window)
        quartiles = quartiles.over(window)
    return F.struct(
        count.alias("count"),
        quartiles[1].alias("centre"),
        ((quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR).alias("spread"),
    )


def _robust_z_score(name: str, baseline: MarketBaseline) -> Column:
    """Return a feature's absolute z-score against the weighted day, coin and market centres.

    The daily centre's precision grows with each additional quote. The coin centre's precision
    grows with each additional day, but is bounded by the variance between days. The typical
    within-coin spread is a floor; without it, any change in a constant value would score infinity.
    """
    market_weight = (baseline.spread_between_coins + baseline.spread_within_coin) ** -2

    def get_stats(level: str) -> tuple[Column, Column, Column]:
        count, centre, spread = (
            F.nvl(F.col(f"usual_{name}.{level}.{stat}"), F.lit(0))
            for stat in ("count", "centre", "spread")
        )
        return (
            F.greatest(count - 1, F.lit(0)),
            centre,
            spread**2 + baseline.spread_within_coin**2,
        )

    (day_dof, day_centre, day_variance), (coin_dof, coin_centre, coin_variance) = (
        get_stats("day"),
        get_stats("coin"),
    )
    day_weight = day_dof / day_variance
    coin_weight = coin_dof / (coin_dof + 4) / coin_variance
    precision = day_weight + coin_weight + market_weight
    centre = (
        day_weight * day_centre
        + coin_weight * coin_centre
        + market_weight * baseline.centre
    ) / precision
    return F.abs(F.col(name) - centre) / F.sqrt(day_variance + 1 / precision)
