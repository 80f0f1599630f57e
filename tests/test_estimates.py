"""Sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from tests.support import get_data_dir, collect_sorted_rows, select_rows
from tollbook.plans.estimates.sampling import draw_stratified_sample, review_sample
from tollbook.plans.estimates.sketches import (
    QUANTILES,
    approx_death_quantiles,
    approx_places_affected,
)
from tollbook.sources import tables


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.1") if request.param == "shared" else awkward_folder


def test_distinct_counts_are_within_five_percent(spark, folder):
    query = """
        SELECT ['year', 'region', 'all'][1 + grouping(region) + grouping(year)], region, year,
               count(DISTINCT (country, where_coordinates)) FILTER (country || where_coordinates IS NOT NULL),
               count(DISTINCT id)
        FROM all_rows GROUP BY ROLLUP (region, year)"""
    exact_counts = {row[:3]: row[3:] for row in select_rows(query, folder)}
    approx_counts = {
        row[:3]: row[3:] for row in approx_places_affected(spark, folder).collect()
    }
    assert approx_counts == {
        key: pytest.approx(counts, rel=0.05, abs=2)
        for key, counts in exact_counts.items()
    }


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    query = "SELECT region, type_of_violence, list(deaths) FROM all_rows GROUP BY ALL"
    groups = {row[:2]: row[2] for row in select_rows(query, folder)}
    for row in approx_death_quantiles(spark, folder).collect():
        death_counts = groups.pop(row[:2])
        assert row.events == len(death_counts)
        for name, probability in QUANTILES.items():
            value = row[name]
            assert value in death_counts
            assert (
                sum(deaths < value for deaths in death_counts)
                <= (probability + 0.002) * len(death_counts) + 1
            )
            assert (
                sum(deaths <= value for deaths in death_counts)
                >= (probability - 0.002) * len(death_counts) - 1
            )
    assert not groups


def test_stratified_sample_is_uniform_with_expected_sizes_and_weights(spark, folder):
    query = "SELECT region, type_of_violence, list(id ORDER BY id) FROM history GROUP BY ALL"
    strata = {row[:2]: row[2] for row in select_rows(query, folder)}
    sample = review_sample(spark, folder).collect()
    assert len({row.id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(len(ids), 50) for key, ids in strata.items()
    }

    relative_ranks = []
    for row in sample:
        ids = strata[row[1:3]]
        assert row.weight == len(ids) / min(len(ids), 50)
        relative_ranks.append((ids.index(row.id) + 0.5) / len(ids))
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, awkward_folder):
    events_df = tables.historical(spark, awkward_folder)
    sample = collect_sorted_rows(draw_stratified_sample(events_df, size=3))
    assert (
        collect_sorted_rows(
            draw_stratified_sample(events_df.union(events_df).repartition(5), size=3)
        )
        == sample
    )
    assert (
        collect_sorted_rows(draw_stratified_sample(events_df, size=3, seed=1)) != sample
    )
