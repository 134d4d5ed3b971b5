"""Statistical factor model of hourly returns for each currency.

The factors are the leading principal components of the series-by-hour matrix of standardised
returns, computed by subspace iteration (Halko, Martinsson and Tropp, 2011). The matrix is stored
as a long-format DataFrame of observed entries and multiplied using joins and aggregations. NumPy
only handles each currency's thin hour-by-factor matrix and each series' small normal equations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import prepare_join_side
from marketlake.operators.series import MARKET_HOUR_KEYS, SERIES_KEYS, hourly_returns
from marketlake.sources.scratch import materialize

_OVERSAMPLING_DIMENSIONS = 5


def standardised_returns(
    silver_df: DataFrame, min_hours: int = 24, clip_multiplier: float = 3.0
) -> DataFrame:
    """Return each series' hourly returns as z-scores (`score`) with their std deviation (`scale`).

    Returns are first clipped to `clip_multiplier` times the series' 90th percentile of absolute
    returns, so that a single bad tick cannot dominate the series.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    clip_limit = clip_multiplier * F.percentile(F.abs("log_return"), 0.9).over(
        series_window
    )
    clipped_return = F.greatest(-F.col("limit"), F.least("log_return", "limit"))
    z_score = (F.col("clipped") - F.col("mean")) / F.col("scale")
    return materialize(
        hourly_returns(silver_df)
        .withColumns({"limit": clip_limit, "hours": F.count("*").over(series_window)})
        .withColumn("clipped", clipped_return)
        .withColumns(
            {
                "mean": F.avg("clipped").over(series_window),
                "scale": F.stddev_pop("clipped").over(series_window),
            }
        )
        .where((F.col("hours") >= min_hours) & (F.col("scale") > 0))
        .select(*SERIES_KEYS, "hour_start", "scale", z_score.alias("score"))
    )


def factor_returns(
    scores_df: DataFrame, count: int = 3, iterations: int = 4
) -> DataFrame:
    """Compute the `factors` array per currency and hour, ordered by decreasing explained variance.

    Factors are uncorrelated, have unit variance, and are signed so that the average coin has a
    positive exposure. Trailing factors are zero-padded for currencies with too few series.
    """
    subspace_dim = count + _OVERSAMPLING_DIMENSIONS

    def build_weighted_sums(vector_col: str) -> list[Column]:
        return [
            F.sum(F.col("score") * F.col(vector_col)[i]) for i in range(subspace_dim)
        ]

    def orthonormalise(hourly_pdf: pd.DataFrame) -> pd.DataFrame:
        basis, singular_values, _ = np.linalg.svd(
            np.stack(hourly_pdf["factors"]), full_matrices=False
        )
        basis = basis[:, singular_values > 1e-9 * singular_values[0]]
        signs = np.where(hourly_pdf["breadth"].to_numpy() @ basis < 0, -1, 1)
        factor_matrix = np.pad(
            basis * signs * np.sqrt(len(hourly_pdf)),
            ((0, 0), (0, subspace_dim - len(signs))),
        )
        return hourly_pdf.drop(columns="breadth").assign(factors=list(factor_matrix))

    def compute_factors(loadings_df: DataFrame) -> DataFrame:
        return (
            loadings_df.groupBy(*MARKET_HOUR_KEYS)
            .agg(
                F.array(*build_weighted_sums("loadings")).alias("factors"),
                F.sum("score").alias("breadth"),
            )
            .groupBy("vs_currency")
            .applyInPandas(
                orthonormalise,
                "vs_currency string, hour_start timestamp, factors array<double>",
            )
        )

    random_loadings = F.array(
        *(F.xxhash64("id", F.lit(i)) / 2.0**63 for i in range(subspace_dim))
    )
    factors_df = compute_factors(scores_df.withColumn("loadings", random_loadings))
    series_window = Window.partitionBy(*SERIES_KEYS)
    loadings = F.array(
        *(
            weighted_sum.over(series_window)
            for weighted_sum in build_weighted_sums("factors")
        )
    )
    for _ in range(iterations):
        factors_df = compute_factors(
            scores_df.join(prepare_join_side(factors_df), MARKET_HOUR_KEYS).withColumn(
                "loadings", loadings
            )
        )
    return factors_df.withColumn("factors", F.slice("factors", 1, count))


def factor_exposures(
    scores_df: DataFrame, factors_df: DataFrame, count: int = 3
) -> DataFrame:
    """Regress each series on the first `count` factors over its observed hours.

    `exposure_k` is the hourly return per standard deviation of factor k, and `explained_share`
    is the fraction of the series' variance explained by the factors (R-squared).
    """
    factor_cols = [F.col("factors")[i] for i in range(count)]
    normal_equations_df = (
        scores_df.join(prepare_join_side(factors_df), MARKET_HOUR_KEYS)
        .groupBy(*SERIES_KEYS, "scale")
        .agg(
            F.count("*").alias("hour_count"),
            F.array(*(F.avg(a * b) for a in factor_cols for b in factor_cols)).alias(
                "gram"
            ),
            F.array(*(F.avg(a * F.col("score")) for a in factor_cols)).alias("moments"),
        )
    )
    exposure_names = [f"exposure_{i + 1}" for i in range(count)]

    def solve_normal_equations(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gram = np.stack(batch["gram"]).reshape(-1, count, count)
            moments = np.stack(batch["moments"])
            betas = np.einsum(
                "sab,sb->sa", np.linalg.pinv(gram, hermitian=True), moments
            )
            exposures = dict(zip(exposure_names, betas.T * batch["scale"].to_numpy()))
            r_squared = (betas * moments).sum(axis=1).clip(0, 1)
            yield batch[[*SERIES_KEYS, "hour_count"]].assign(
                **exposures, explained_share=r_squared
            )

    measures_ddl = ", ".join(
        f"{name} double" for name in [*exposure_names, "explained_share"]
    )
    schema = f"id string, vs_currency string, hour_count long, {measures_ddl}"
    return normal_equations_df.mapInPandas(solve_normal_equations, schema)
