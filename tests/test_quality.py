"""Test data quality checks against hand-computed rows and verify persisted output. All inputs are synthetic."""

import pytest

from tests.support import HISTORICAL_SCHEMA, at, make_df, collect_sorted_rows
from tollbook.plans.estimates.sketches import approx_places_affected, estimate_places
from tollbook.plans.quality.places import (
    find_region_mismatches,
    propose_coordinate_repairs,
)
from tollbook.plans.reports.dashboard import dashboard_totals
from tollbook.sinks.publish import Table


def test_missing_or_implausible_coordinates_get_repair_or_unrepairable_flag(spark):
    cases = [
        ("Ford", -12.5, -34.25, "both_signs", 12.5, 34.25),
        ("Ford", 125.0, 34.25, "latitude_point", 12.5, 34.25),
        ("Ford", 1.25, 34.25, "latitude_point", 12.5, 34.25),
        ("Ford", 12.5, 3425.0, "longitude_point", 12.5, 34.25),
        ("Ford", 0.125, 0.3425, "both_points", 12.5, 34.25),
        ("Ford", None, None, "usual_position", 12.4, 34.2),
        ("Nowhere", 0.0, 0.0, "unrepairable", None, None),
        (None, None, 5.0, "unrepairable", None, None),
    ]
    valid_rows = [("Ford", 12.4, 34.2)] * 2 + [(None, 1.0, 1.0)]
    events = [
        {
            "id": i,
            "country": "Northia",
            "where_coordinates": place,
            "latitude": lat,
            "longitude": lon,
        }
        for i, (place, lat, lon, *_) in enumerate(cases + valid_rows)
    ]
    actual = sorted(
        propose_coordinate_repairs(make_df(spark, events, HISTORICAL_SCHEMA)).collect()
    )
    assert [row[1:] for row in actual] == [pytest.approx(case[3:]) for case in cases]


def test_missing_region_is_reported_even_without_suggestion(spark):
    pairs = [
        ("A", "North"),
        ("A", "North"),
        ("A", "South"),
        ("A", None),
        ("B", None),
        (None, None),
        (None, "East"),
    ]
    events = [
        {"id": i, "country": country, "region": region}
        for i, (country, region) in enumerate(pairs)
    ]
    assert collect_sorted_rows(
        find_region_mismatches(make_df(spark, events, HISTORICAL_SCHEMA))
    ) == [
        (2, "A", "South", "North"),
        (3, "A", None, "North"),
        (4, "B", None, None),
        (5, None, None, None),
    ]


def test_persisted_sketches_reproduce_estimates(spark, awkward_folder, tmp_path):
    estimates = collect_sorted_rows(
        approx_places_affected(spark, awkward_folder, str(tmp_path))
    )
    assert (
        estimates
        and collect_sorted_rows(estimate_places(spark.read.parquet(str(tmp_path))))
        == estimates
    )


def test_dashboard_totals_are_written_to_catalog_table(spark, awkward_folder):
    table = Table.fresh(spark, "totals")
    totals = collect_sorted_rows(dashboard_totals(spark, awkward_folder, table))
    assert totals and collect_sorted_rows(spark.table(table.name)) == totals
