"""Test that models outperform naive baselines on held-out data and have no target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    HISTORICAL_SCHEMA,
    get_data_dir,
    make_df,
    sort_rows,
    collect_sorted_rows,
    select_rows,
)
from tollbook.functions.geo import has_valid_coordinates, unit_vector
from tollbook.models import logistic
from tollbook.models.confirmation import (
    candidate_confirmation_model,
    predict_confirmation,
)
from tollbook.models.contagion import fit_contagion, violence_contagion_model
from tollbook.models.forecasts import (
    cell_risk_forecast,
    country_month_forecast,
    forecast_cell_risk,
    forecast_country_months,
)
from tollbook.models.logistic import predict_probabilities, fit_tag_model
from tollbook.models.violence_type import classify_violence, violence_type_model
from tollbook.models.zones import assign_zones, event_location_zones, fit_centres
from tollbook.sources import tables


def mean_squared_error(predicted, actual) -> float:
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def test_violence_classifier_beats_majority_class_baseline(spark):
    folder = get_data_dir("sf0.01")
    labels = {
        row[:2]: row[2]
        for row in select_rows(
            "SELECT id, batch, type_of_violence FROM releases", folder
        )
    }
    scored = violence_type_model(spark, folder).collect()
    assert sort_rows(row[:2] for row in scored) == sort_rows(labels)
    labelled = [
        (row.predicted_type, labels[row[:2]], row.confidence)
        for row in scored
        if labels[row[:2]] in (1, 2, 3)
    ]
    predicted, actual, confidence = map(np.array, zip(*labelled))
    assert np.mean(predicted != actual) <= 0.5 * (
        1 - np.bincount(actual).max() / len(actual)
    )
    assert confidence.mean() == pytest.approx(np.mean(predicted == actual), abs=0.05)


def test_saved_classifier_ignores_label_and_actor_columns(
    spark, awkward_folder, tmp_path
):
    predictions = collect_sorted_rows(
        violence_type_model(spark, awkward_folder, str(tmp_path / "model"))
    )
    assert all(
        label in (1, 2, 3) and 1 / 3 <= confidence <= 1
        for _, _, label, confidence in predictions
    )
    relabelled_df = tables.candidates(spark, awkward_folder).withColumns(
        {
            "type_of_violence": F.lit(3),
            "side_b": F.lit("Civilians"),
            "conflict_name": F.lit("Other"),
        }
    )
    assert (
        collect_sorted_rows(classify_violence(relabelled_df, str(tmp_path / "model")))
        == predictions
    )
    assert violence_type_model(
        spark, awkward_folder, str(tmp_path / "model")
    ).count() == len(predictions)
    with pytest.raises(ValueError, match="other than a model"):
        violence_type_model(spark, awkward_folder, str(tmp_path))


def test_confirmation_model_beats_base_rate_baseline(spark):
    folder = get_data_dir("sf0.1")
    query = """
        SELECT id, landed_at >= '2022-11-01', id IN (SELECT id FROM latest_revisions WHERE NOT withdrawn)
        FROM first_releases"""
    outcomes = select_rows(query, folder)
    labels = {
        event_id: confirmed
        for event_id, is_holdout, confirmed in outcomes
        if is_holdout
    }
    base_rate = np.mean(
        [confirmed for _, is_holdout, confirmed in outcomes if not is_holdout]
    )
    scores = dict(candidate_confirmation_model(spark, folder).collect())
    assert scores.keys() == labels.keys()
    actual = list(labels.values())
    assert mean_squared_error(
        [scores[event_id] for event_id in labels], actual
    ) <= 0.9 * mean_squared_error(base_rate, actual)


def test_confirmation_model_ignores_revisions_of_scored_events(spark, awkward_folder):
    scores = dict(candidate_confirmation_model(spark, awkward_folder).collect())
    other_revisions_df = tables.revisions(spark, awkward_folder).where(
        ~F.col("id").isin(list(scores))
    )
    rescored_df = predict_confirmation(
        tables.candidates(spark, awkward_folder), other_revisions_df, date(2022, 11, 1)
    )
    assert dict(rescored_df.collect()) == pytest.approx(scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_monthly_forecast_beats_naive_and_seasonal_baselines(spark, scale):
    query = """
        SELECT country, year(day) * 12 + month(day), count(*) FROM history
        WHERE country IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in select_rows(query, get_data_dir(scale))}
    forecasts = country_month_forecast(spark, get_data_dir(scale)).collect()
    assert len(forecasts) == 24 * len(
        {country for country, month in counts if month <= 2020 * 12}
    )

    def get_lagged_log_counts(lag: int) -> np.ndarray:
        return np.log1p(
            [
                counts.get(
                    (row.country, row.month.year * 12 + row.month.month - lag), 0
                )
                for row in forecasts
            ]
        )

    actual = get_lagged_log_counts(0)
    assert np.array_equal(np.log1p([row.events for row in forecasts]), actual)
    mse = mean_squared_error(np.log1p([row.forecast for row in forecasts]), actual)
    assert mse <= min(
        0.8 * mean_squared_error(get_lagged_log_counts(12), actual),
        mean_squared_error(get_lagged_log_counts(1), actual),
    )


def test_monthly_forecast_ignores_target_and_later_months(spark, awkward_folder):
    events_df = tables.historical(spark, awkward_folder)
    forecasts = [
        {
            row[:2]: row.forecast
            for row in forecast_country_months(input_df, date(2020, 1, 1), 12).collect()
        }
        for input_df in (events_df, events_df.where("date_start < '2020-12'"))
    ]
    assert (
        forecasts[0] == pytest.approx(forecasts[1]) and min(forecasts[0].values()) >= 0
    )


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.95), ("sf0.1", 0.75)])
def test_cell_risk_forecast_beats_best_constant_baseline(spark, scale, bound):
    query = """
        SELECT cell_row, cell_col, bool_or(year = 2021) FROM history
        WHERE located GROUP BY ALL HAVING min(year) < 2021"""
    forecasts = cell_risk_forecast(spark, get_data_dir(scale)).collect()
    assert sort_rows(row[:3] for row in forecasts) == sort_rows(
        select_rows(query, get_data_dir(scale))
    )
    labels = [row.hit for row in forecasts]
    assert mean_squared_error(
        [row.risk for row in forecasts], labels
    ) <= bound * np.var(labels)


def test_cell_risk_forecast_ignores_target_year(spark, awkward_folder):
    events_df = tables.historical(spark, awkward_folder)
    risks = [
        {row[:2]: row.risk for row in forecast_cell_risk(input_df, 2021).collect()}
        for input_df in (events_df, events_df.where("year < 2021"))
    ]
    assert risks[0] == pytest.approx(risks[1])


def to_unit_vectors(latitude, longitude) -> np.ndarray:
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_zones_use_nearest_centre_and_converge_to_low_inertia(spark, scale):
    events = select_rows(
        "SELECT id, latitude, longitude FROM history WHERE located", get_data_dir(scale)
    )
    ids, *coords = zip(*sorted(events))
    actual_ids, zones, *centre_coords = map(
        np.array,
        zip(*sorted(event_location_zones(spark, get_data_dir(scale)).collect())),
    )
    assert tuple(actual_ids) == ids and set(zones) == set(range(20))

    points = to_unit_vectors(*coords)
    assigned_centres = to_unit_vectors(*centre_coords)
    centres = np.unique(assigned_centres, axis=0)
    distances = np.linalg.norm(points - assigned_centres, axis=1)
    assert len(centres) == 20
    assert (
        distances
        <= np.linalg.norm(points[:, None] - centres, axis=2).min(axis=1) + 1e-9
    ).all()

    def compute_min_inertia(members: np.ndarray) -> float:
        return 2 * (len(members) - np.linalg.norm(members.sum(axis=0)))

    inertia = (distances**2).sum()
    assert (
        sum(compute_min_inertia(points[zones == zone]) for zone in range(20))
        >= 0.99 * inertia
    )
    assert inertia <= 0.05 * compute_min_inertia(points)


@pytest.mark.parametrize(("points", "expected"), [(0, 0), (3, 3), (21, 20)])
def test_skewed_points_produce_no_empty_zones(spark, points, expected):
    latitudes = [1 + i * 1e-4 for i in range(points)]
    events = [
        {"id": n, "latitude": lat, "longitude": 5.0}
        for n, lat in enumerate(latitudes + latitudes[:1] * 500)
    ]
    zones = {
        row.zone_id
        for row in assign_zones(make_df(spark, events, HISTORICAL_SCHEMA)).collect()
    }
    assert zones == set(range(expected))


def test_each_location_is_a_centre_when_few_are_distinct(spark, awkward_folder):
    events = select_rows(
        "SELECT id, latitude, longitude FROM history WHERE located", awkward_folder
    )
    ids, *coords = zip(*sorted(events))
    actual_ids, zones, *centre_coords = zip(
        *sorted(event_location_zones(spark, awkward_folder).collect())
    )
    assert actual_ids == ids and to_unit_vectors(*centre_coords) == pytest.approx(
        to_unit_vectors(*coords)
    )
    assert set(zones) == set(
        range(len(np.unique(to_unit_vectors(*coords).round(9) + 0.0, axis=0)))
    )


def simulate_event_history(spark, offspring_means: dict[tuple[int, int], float]):
    """Simulate events spanning the antimeridian, given the mean offspring count per (distance in km, lag in days)."""
    rng = np.random.default_rng(0)
    locations, days = rng.uniform(0, 400, (12_000, 2)) @ [1, 1j], rng.integers(
        0, 3652, 12_000
    )
    generations = []
    while len(days):
        generations.append((locations, days))
        children = []
        for (distance_km, lag_days), mean in offspring_means.items():
            parents = np.arange(len(days)).repeat(rng.poisson(mean, len(days)))
            offsets = distance_km * np.exp(2j * np.pi * rng.random(len(parents)))
            children.append((locations[parents] + offsets, days[parents] + lag_days))
        locations, days = map(np.concatenate, zip(*children))
    locations, days = map(np.concatenate, zip(*generations))
    columns = {
        "id": np.arange(len(days)),
        "latitude": locations.imag / 111.2,
        "longitude": (358.1 + locations.real / 111.2) % 360 - 180,
        "date_start": [str(date(2000, 1, 1) + timedelta(day)) for day in days.tolist()],
    }
    return spark.createDataFrame(pd.DataFrame(columns)[days < 3652])


@pytest.mark.parametrize(("near", "far", "late"), [(0.2, 0.15, 0.1), (0.0, 0.0, 0.0)])
def test_contagion_model_recovers_only_simulated_effects(spark, near, far, late):
    rows = fit_contagion(
        simulate_event_history(spark, {(5, 2): near, (20, 10): far, (0, 45): late})
    ).collect()
    actual = {(row.to_km, row.to_day): row.triggered_events for row in rows}
    assert actual == pytest.approx(
        dict.fromkeys(actual, 0) | {(10, 3): near, (25, 14): far, (2, 60): late},
        abs=0.04,
    )
    assert rows[0].branching_ratio + rows[0].background_share == pytest.approx(
        1, abs=0.01
    )


def test_contagion_estimates_are_finite_on_edge_cases(spark, awkward_folder):
    values = np.array(violence_contagion_model(spark, awkward_folder).collect())
    assert values.shape[0] == 35 and np.isfinite(values).all() and (values >= 0).all()


def test_warns_when_max_iterations_reached(spark):
    events_df = tables.historical(spark, get_data_dir("sf0.001"))
    with pytest.warns(RuntimeWarning, match="contagion model did not converge"):
        assert fit_contagion(events_df, [5], [30], max_iterations=1).count() == 1
    with pytest.warns(RuntimeWarning, match="zones did not converge"):
        fit_centres(
            events_df.where(has_valid_coordinates()).groupBy(unit_vector()).count(),
            1,
            max_iterations=1,
        )


def test_rare_tag_affects_predictions(spark):
    train_df = spark.range(3000).selectExpr(
        "array(if(id < 3, 'rare', 'usual')) AS tags", "int(id < 3) AS label"
    )
    test_df = spark.createDataFrame(
        [(0, ["rare"]), (1, ["unseen"])], "id long, tags array<string>"
    )
    rare, unseen = sorted(
        predict_probabilities(fit_tag_model(train_df, 2), test_df).collect()
    )
    assert rare.probabilities[1] > 1.5 * unseen.probabilities[1]


@pytest.mark.filterwarnings("error:the classifier did not converge")
@pytest.mark.parametrize("classes", [2, 3])
def test_tag_model_converges_in_few_iterations_on_large_input_with_rare_tags(
    spark, monkeypatch, classes
):
    monkeypatch.setattr(logistic, "FEW_EXAMPLES", 100, raising=False)
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 25)
    train_df = spark.range(20_000).selectExpr(
        "if(id % 50 = 1, array(), array(concat('kind', id % 4), concat('place', 20000 div (id + 1)))) AS tags",
        f"if(id % 5 = 0, id div 100, id % 4) % {classes} AS label",
    )
    model = fit_tag_model(train_df, classes, penalty=0.05, slots=512)
    priors_df = spark.range(classes).selectExpr(
        "cast(array() AS array<string>) AS tags", "id AS label"
    )
    counts_df = (
        train_df.union(priors_df)
        .groupBy("tags", "label")
        .count()
        .orderBy("tags", "label")
    )
    scored = model.transform(counts_df).collect()
    residuals = np.array(
        [
            (row.probability.toArray() - np.eye(classes)[row.label]) * row["count"]
            for row in scored
        ]
    )
    gradient = (
        residuals.T
        @ [np.append(row.features.toArray(), 1) for row in scored]
        / (20_000 + classes)
    )
    weights = model.stages[-1].coefficientMatrix.toArray()
    penalised_weights = weights - weights[::-1] if classes == 2 else weights
    assert (
        np.abs(gradient + 0.05 * np.pad(penalised_weights, [(0, 0), (0, 1)])).max()
        < 1e-4
    )
    actual = [
        row.probabilities for row in predict_probabilities(model, counts_df).collect()
    ]
    assert np.allclose(
        actual, [row.probability.toArray() for row in scored], rtol=0, atol=1e-12
    )
