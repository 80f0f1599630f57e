"""Forecast the location and frequency of violence using only data from before each forecast period."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.dates import month_number
from tollbook.functions.events import or_zero, start_day
from tollbook.functions.geo import (
    CELL_COLUMNS,
    grid_cell,
    has_valid_coordinates,
    wrap_grid_column,
)
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables
from tollbook.workspace import stage

_MONTH_SPANS = (1, 2, 3, 6, 12, 36)
_YEAR_SPANS = (1, 2, 5)
_NEIGHBOUR_RADIUS_CELLS = 2


def _assemble_features(feature_cols: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*feature_cols))


def _get_period_count(timeline_col: str, period: Column) -> Column:
    return or_zero(F.try_element_at(timeline_col, period))


def forecast_country_months(
    historical_df: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Forecast each country's ``events`` one month ahead, for ``months`` months starting at ``first_month``.

    A pooled autoregression, trained on the months before ``first_month``, predicts the change in
    log count from trailing means. Countries with no events in the training period get no forecast.
    """
    start_index = first_month.year * 12 + first_month.month - 1
    month_index = F.col("number")
    country_window = Window.partitionBy("country").orderBy("number")
    log_means = [
        F.log1p(
            or_zero(F.avg("events").over(country_window.rowsBetween(-lookback, -1)))
        )
        for lookback in _MONTH_SPANS
    ]
    counts_df = (
        deduplicate_events(
            historical_df, "country", month_number(start_day()).alias("number")
        )
        .filter(F.col("country").isNotNull() & (month_index < start_index + months))
        .groupBy("country", "number")
        .count()
    )
    gap_end = (
        F.coalesce(
            F.lead(month_index).over(country_window), F.lit(start_index + months)
        )
        - 1
    )
    panel_df = stage(
        counts_df.withColumns(
            {
                "since": F.min(month_index).over(country_window),
                "stretch": F.sequence(month_index, gap_end),
            }
        )
        .filter(F.col("since") < start_index)
        .select(
            "country",
            "since",
            "count",
            F.posexplode("stretch").alias("quiet", "number"),
        )
        .withColumn("events", F.when(F.col("quiet") == 0, F.col("count")).otherwise(0))
        .select(
            "country", "since", "number", "events", F.array(*log_means).alias("levels")
        )
    ).withColumn("features", array_to_vector(F.col("levels")))

    prev_log_count = F.get("levels", 0)
    history_df = panel_df.filter(
        (month_index > F.col("since")) & (month_index < start_index)
    )
    forecast_df = panel_df.filter(month_index >= start_index)
    if history_df.isEmpty():
        forecast_df = forecast_df.withColumn("prediction", F.lit(0.0))
    else:
        train_df = history_df.withColumn("label", F.log1p("events") - prev_log_count)
        forecast_df = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(forecast_df)
        )
    return forecast_df.select(
        "country",
        F.add_months(
            F.lit(first_month.replace(day=1)), month_index - start_index
        ).alias("month"),
        "events",
        F.greatest(F.expm1(prev_log_count + F.col("prediction")), F.lit(0.0)).alias(
            "forecast"
        ),
    )


def _build_cell_timelines(
    historical_df: DataFrame, year: int, lookback_years: int
) -> DataFrame:
    """Build maps from year to event count for each cell (``own``) and its neighbourhood (``around``).

    Events older than ``lookback_years`` are bucketed into a single year to bound the map size.
    """
    valid_df = historical_df.filter(has_valid_coordinates() & (F.col("year") <= year))
    clamped_year = F.greatest("year", F.lit(year - lookback_years - 1)).alias("year")
    neighbour_offsets = F.lit(
        list(range(-_NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS + 1))
    )
    is_centre_cell = (F.col("north") == 0) & (F.col("east") == 0)

    def collect_timeline(count_col: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.struct("year", or_zero(count_col)))
        ).alias(count_col)

    return (
        deduplicate_events(valid_df, *grid_cell(), clamped_year)
        .groupBy(*CELL_COLUMNS, "year")
        .count()
        .withColumn("north", F.explode(neighbour_offsets))
        .withColumn("east", F.explode(neighbour_offsets))
        .groupBy(
            (F.col("cell_row") + F.col("north")).alias("cell_row"),
            wrap_grid_column(F.col("cell_col") + F.col("east")).alias("cell_col"),
            "year",
        )
        .agg(
            F.sum(F.when(is_centre_cell, F.col("count"))).alias("own"),
            F.sum("count").alias("around"),
        )
        .groupBy(*CELL_COLUMNS)
        .agg(
            collect_timeline("own"),
            collect_timeline("around"),
            F.min(F.when(F.col("own") > 0, F.col("year"))).alias("since"),
        )
    )


def forecast_cell_risk(
    historical_df: DataFrame, year: int, training_years: int = 8
) -> DataFrame:
    """Return the predicted event ``risk`` and observed ``hit`` in ``year`` for each half-degree cell with prior events.

    A logistic regression is trained to predict each of the preceding ``training_years`` from the earlier history
    of a cell and its neighbourhood. This limits the training set to ``training_years`` rows per cell,
    while the features still cover the full history.
    """
    target_year = F.col("target")

    def compute_log_count(timeline_col: str, lookback: int | None) -> Column:
        if lookback is None:
            prior_counts = F.map_values(
                F.map_filter(
                    timeline_col, lambda event_year, _: event_year < target_year
                )
            )
            return F.log1p(
                F.aggregate(prior_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
            )
        return F.log1p(
            sum(
                _get_period_count(timeline_col, target_year - lag)
                for lag in range(1, lookback + 1)
            )
        )

    log_counts = [
        compute_log_count(timeline_col, lookback)
        for timeline_col in ("own", "around")
        for lookback in (*_YEAR_SPANS, None)
    ]
    activity_flags = [
        F.signum(compute_log_count(timeline_col, 1))
        for timeline_col in ("own", "around")
    ]
    target_years = F.sequence(
        F.lit(year - training_years).cast("long"), F.lit(year).cast("long")
    )
    panel_df = stage(
        _build_cell_timelines(historical_df, year, training_years + max(_YEAR_SPANS))
        .withColumn("target", F.explode(target_years))
        .filter(target_year > F.col("since"))
        .select(
            *CELL_COLUMNS,
            target_year,
            (_get_period_count("own", target_year) > 0).alias("hit"),
            _assemble_features(log_counts + activity_flags).alias("features"),
        )
    )
    train_df = panel_df.filter(target_year < year)
    forecast_df = panel_df.filter(target_year == year)
    num_examples, num_positives = train_df.agg(F.count("*"), F.count_if("hit")).first()
    if num_positives in (0, num_examples):
        return forecast_df.select(
            *CELL_COLUMNS,
            "hit",
            F.lit((num_positives + 1) / (num_examples + 2)).alias("risk"),
        )
    estimator = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4)
    model = estimator.fit(train_df.withColumn("label", F.col("hit").cast("double")))
    return model.transform(forecast_df).select(
        *CELL_COLUMNS, "hit", vector_to_array(F.col("probability"))[1].alias("risk")
    )


def country_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's monthly event counts and one-month-ahead forecasts for 2020 and 2021."""
    return forecast_country_months(
        tables.historical(spark, data_dir), date(2020, 1, 1), months=24
    )


def cell_risk_forecast(
    spark: SparkSession, data_dir: str, year: int = 2021, training_years: int = 8
) -> DataFrame:
    """Forecast violence risk in ``year`` for cells with prior events, training on the preceding ``training_years``."""
    return forecast_cell_risk(tables.historical(spark, data_dir), year, training_years)
