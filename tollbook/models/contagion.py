"""Estimate the strength, spatial range and duration of contagion between events.

The model is a self-exciting (Hawkes) process. Each event is either a background event or is triggered by an
earlier one at some distance and time lag. The triggering kernel is non-parametric: as in Marsan and
Lengliné (2008), it is fitted separately for each distance band and lag band.

Only event times are modelled, conditional on location, and the background rate varies with each area's
yearly event count. This keeps persistently active locations and the onset of a war from being mistaken for
contagion.
"""

import warnings
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import start_day, sums
from tollbook.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from tollbook.operators.joins import join_lookup
from tollbook.operators.proximity import count_in_bands
from tollbook.operators.versions import deduplicate_events
from tollbook.schema import DOUBLE, LONG, build_schema
from tollbook.sources import tables
from tollbook.workspace import stage

# Upper bounds of the distance and lag bands.
BAND_KM = (2, 10, 25, 50, 100)
BAND_DAYS = (3, 7, 14, 28, 60, 120, 365)

_AREA_DEGREES = 2.0
_RESULT_SCHEMA = build_schema(
    from_km=DOUBLE,
    to_km=DOUBLE,
    from_day=LONG,
    to_day=LONG,
    triggered_events=DOUBLE,
    standard_error=DOUBLE,
    share_of_triggered=DOUBLE,
    branching_ratio=DOUBLE,
    background_share=DOUBLE,
)


def _add_background_rate(daily_counts_df: DataFrame) -> DataFrame:
    """Add ``background``: the fraction of the grid cell's events that occur on an average day of that year."""
    gridded_df = daily_counts_df.select(
        "*",
        *grid_cell(_AREA_DEGREES),
        F.year(F.date_from_unix_date("day")).alias("year"),
    )
    yearly_df = gridded_df.groupBy(*CELL_COLUMNS, "year").agg(
        F.sum("count").alias("in_year")
    )
    totals_df = join_lookup(
        yearly_df,
        yearly_df.groupBy(*CELL_COLUMNS).agg(F.sum("in_year").alias("in_area")),
        CELL_COLUMNS,
    )
    joined_df = join_lookup(gridded_df, totals_df, [*CELL_COLUMNS, "year"])
    return joined_df.selectExpr(
        *daily_counts_df.columns, "in_year / in_area / 365.25D AS background"
    )


def _compute_rates(
    daily_counts_df: DataFrame, band_km: Sequence[float], band_days: Sequence[int]
) -> DataFrame:
    """For each location and day, return ``count`` and ``rates``, that day's likelihood under each model component.

    The first rate is the background. Each band's rate is the fraction of all other events in its distance
    range that fall in its lag window, divided by the window length in days.
    """
    locations_df = stage(
        daily_counts_df.groupBy(*COORDINATE_COLUMNS).agg(*sums("count"))
    )
    all_time_counts_df = count_in_bands(locations_df, band_km).withColumnRenamed(
        "counts", "ever"
    )
    lagged_counts_df = count_in_bands(daily_counts_df, band_km, band_days)
    bands = enumerate(product(range(len(band_km)), np.diff([0, *band_days])))
    rate_exprs = [
        f"counts[{band}] / greatest(ever[{distance_band}] - {int(distance_band == 0)}, 1) / {days}"
        for band, (distance_band, days) in bands
    ]
    joined_df = join_lookup(
        _add_background_rate(daily_counts_df).join(
            lagged_counts_df, [*COORDINATE_COLUMNS, "day"]
        ),
        all_time_counts_df,
        COORDINATE_COLUMNS,
    )
    return joined_df.selectExpr(
        "count", f"array(background, {', '.join(rate_exprs)}) AS rates"
    )


def _compute_partial_hessian(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's contribution to the negative log-likelihood Hessian, from which the gradient is derived."""
    hessian = np.zeros((len(weights), len(weights)))
    for batch in batches:
        rates = batch["rates"].flatten().to_numpy().reshape(-1, len(weights))
        relative_rates = rates / (rates @ weights)[:, None]
        hessian += relative_rates.T @ (
            relative_rates * batch["count"].to_numpy()[:, None]
        )
    yield pa.record_batch({"entry": np.arange(hessian.size), "value": hessian.ravel()})


def _maximise_likelihood(
    rates_df: DataFrame,
    size: int,
    num_events: int,
    max_iterations: int,
    tolerance: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``size`` non-negative weights for ``rates`` by Newton's method and return them with their standard errors."""
    weights = np.array([0.5] + [0.1 / size] * (size - 1))
    for _ in range(max_iterations):
        partials_df = rates_df.mapInArrow(
            partial(_compute_partial_hessian, weights=weights),
            "entry long, value double",
        )
        entries = sorted(partials_df.groupBy("entry").sum("value").collect())
        hessian = np.array([value for _, value in entries]).reshape(size, size)
        gradient = hessian @ weights - num_events
        # Limit each weight's decrease to 90% per step so that all rates stay positive.
        step = np.zeros(size)
        for index in list(range(size)) * 100:
            delta = (gradient[index] - hessian[index] @ step) / max(
                hessian[index, index], 1e-12
            )
            step[index] = max(step[index] + delta, -0.9 * weights[index])
        weights = np.where(hessian.diagonal() > 0, weights + step, 0.0)
        if np.abs(step).max() < tolerance:
            break
    else:
        warnings.warn(
            f"the contagion model did not converge in {max_iterations} iterations",
            RuntimeWarning,
        )
    return np.where(weights < tolerance, 0.0, weights), np.sqrt(
        np.abs(np.linalg.pinv(hessian).diagonal())
    )


def fit_contagion(
    historical_df: DataFrame,
    band_km: Sequence[float] = BAND_KM,
    band_days: Sequence[int] = BAND_DAYS,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit the model and return the expected ``triggered_events`` per event, with one row per distance and lag band.

    ``branching_ratio`` is the sum over all bands, and ``background_share`` is the fraction of events attributed to
    the background. If the last bands are not near zero, the effect extends beyond them and more bands are needed.
    Coordinates are rounded to 0.01 degrees, about a kilometre.
    """
    spark = historical_df.sparkSession
    coordinates = [F.round(axis, 2).alias(axis) for axis in COORDINATE_COLUMNS]
    day = F.unix_date(start_day()).alias("day")
    events_df = deduplicate_events(
        historical_df.filter(has_valid_coordinates()), *coordinates, day
    ).dropna()
    daily_counts_df = stage(events_df.groupBy(*COORDINATE_COLUMNS, "day").count())
    num_events = daily_counts_df.agg(F.sum("count")).first()[0]
    if num_events is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    bands = list(
        product(pairwise(map(float, [0, *band_km])), pairwise([0, *band_days]))
    )
    rates_df = stage(_compute_rates(daily_counts_df, band_km, band_days))
    weights, std_errors = _maximise_likelihood(
        rates_df, len(bands) + 1, num_events, max_iterations
    )
    background_share, *band_weights = weights.tolist()
    branching_ratio = sum(band_weights)
    rows = [
        (
            *km_range,
            lag_start + 1,
            lag_end,
            weight,
            std_error,
            weight / branching_ratio if weight else 0.0,
            branching_ratio,
            background_share,
        )
        for (km_range, (lag_start, lag_end)), weight, std_error in zip(
            bands, band_weights, std_errors[1:].tolist()
        )
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=_RESULT_SCHEMA.names), _RESULT_SCHEMA
    )


def violence_contagion_model(
    spark: SparkSession,
    data_dir: str,
    band_km: Sequence[float] = BAND_KM,
    band_days: Sequence[int] = BAND_DAYS,
) -> DataFrame:
    """Estimate how many further events a historical event triggers, by distance and time lag."""
    return fit_contagion(tables.historical(spark, data_dir), band_km, band_days)
