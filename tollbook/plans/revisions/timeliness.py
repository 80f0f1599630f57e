"""Reporting delays, point-in-time totals and nowcasts for candidate events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.dates import month_number, month_start
from tollbook.functions.events import deaths, or_zero, start_day, sums
from tollbook.operators.joins import join_lookup
from tollbook.operators.versions import get_earliest_records, get_latest_records
from tollbook.schema import RELEASE_ORDER
from tollbook.sources import tables
from tollbook.workspace import checkpoint


def _get_first_reports(candidates: DataFrame) -> DataFrame:
    """Return ``region``, ``day`` and ``landed_on`` from each event's earliest record, if its date is valid."""
    records = candidates.select("id", *RELEASE_ORDER, "region", start_day())
    first_reports = get_earliest_records(records, ["id"], RELEASE_ORDER).filter(
        F.col("day").isNotNull()
    )
    return first_reports.select(
        "region", "day", F.to_date("landed_at").alias("landed_on")
    )


def measure_delays(candidates: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from an event to its first release, per region and month.

    Quantiles are derived from a histogram with one row per day of delay, regardless of event volume.
    """
    group_window = Window.partitionBy("region", "month")
    histogram = (
        _get_first_reports(candidates)
        .groupBy(
            "region",
            month_start("day").alias("month"),
            F.datediff("landed_on", "day").alias("delay"),
        )
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(group_window),
                "so_far": F.sum("count").over(group_window.orderBy("delay")),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("n"), F.col("delay"))
        )

    return histogram.groupBy("region", "month").agg(
        F.sum("count").alias("events"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )


def compute_point_in_time_totals(candidates: DataFrame) -> DataFrame:
    """Compute country-year totals as of the end of each month in which data landed.

    Each event version is added in the month it lands and subtracted in the month it is superseded.
    Only these deltas are shuffled, and totals are forward-filled after aggregation.
    """
    records = candidates.select(
        "id",
        *RELEASE_ORDER,
        "country",
        "year",
        deaths(),
        month_start(F.to_date("landed_at")).alias("since")
    )
    valid_until = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    versions = get_latest_records(records, ["id", "since"], RELEASE_ORDER).withColumn(
        "until", valid_until
    )
    deltas = F.stack(
        F.lit(2), "since", F.lit(1), "deaths", "until", F.lit(-1), -F.col("deaths")
    )
    running_window = Window.partitionBy("country", "year").orderBy("since")
    totals = (
        versions.select("country", "year", deltas.alias("since", "events", "deaths"))
        .filter(F.col("since").isNotNull())
        .groupBy("country", "year", "since")
        .agg(*sums("events", "deaths"))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("events", "deaths")}
        )
        .withColumn("until", F.lead("since").over(running_window))
        .filter(F.col("events") > 0)
    )
    # The collected list stays small: at most one value per calendar month.
    vintages = records.select("since").distinct().agg(F.collect_list("since")).scalar()
    effective_vintages = F.filter(
        "vintages",
        lambda month: (month >= F.col("since"))
        & ~(month >= F.col("until")).eqNullSafe(True),
    )
    return totals.withColumn("vintages", vintages).select(
        F.explode(effective_vintages).alias("vintage"),
        "country",
        "year",
        "events",
        "deaths",
    )


def nowcast_counts(candidates: DataFrame, max_lag: int = 12) -> DataFrame:
    """Return the ``reported`` event count to date and the ``expected`` final count per region and month.

    Uses the chain-ladder method: development factors between consecutive monthly lags are estimated
    from older months and applied to recent months that have not yet reached those lags.
    """
    latest_month = candidates.agg(month_number(F.to_date(F.max("landed_at")))).scalar()
    lag = F.col("lag")
    age = F.col("age")
    count = F.col("count")
    triangle = checkpoint(
        _get_first_reports(candidates)
        .withColumn("lag", month_number("landed_on") - month_number("day"))
        .filter(lag.between(0, max_lag))
        .groupBy("region", month_start("day").alias("month"), "lag")
        .count()
        .withColumn("age", latest_month - month_number("month"))
    )

    def estimate_development_factor(step: int) -> Column:
        before, after = (
            F.sum(F.when((age > step) & (lag <= cutoff), count))
            for cutoff in (step, step + 1)
        )
        return F.when(or_zero(before) > 0, after / before).otherwise(1.0)

    factors = triangle.groupBy("region").agg(
        F.array(*map(estimate_development_factor, range(max_lag))).alias("factors")
    )
    monthly_counts = triangle.groupBy("region", "month", "age").agg(
        F.sum(count).alias("reported")
    )
    expected = F.aggregate(
        F.slice("factors", age + 1, max_lag),
        F.col("reported").cast("double"),
        lambda acc, factor: acc * factor,
    )
    return join_lookup(monthly_counts, factors, ["region"]).select(
        "region", "month", "reported", expected.alias("expected")
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long events take to first appear in a release."""
    return measure_delays(tables.candidates(spark, data_dir))


def release_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate totals as of the end of each release month."""
    return compute_point_in_time_totals(tables.candidates(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final event counts for recent months, accounting for late-arriving reports."""
    return nowcast_counts(tables.candidates(spark, data_dir))
