"""Predict which provisional events a later dataset version will confirm."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import deaths
from tollbook.functions.geo import has_valid_coordinates
from tollbook.functions.text import fold_name
from tollbook.models.logistic import (
    predict_probabilities,
    fit_tag_model,
    log2_bucket,
    make_tag,
)
from tollbook.operators.versions import get_earliest_records
from tollbook.plans.revisions.corrections import get_final_outcomes
from tollbook.schema import RELEASE_ORDER
from tollbook.sources import tables


def _build_feature_tags() -> Column:
    return F.array(
        make_tag("status", fold_name("code_status")),
        make_tag("sources", log2_bucket(F.col("number_of_sources"))),
        make_tag("deaths", log2_bucket(deaths())),
        make_tag("violence", F.col("type_of_violence")),
        make_tag("located", has_valid_coordinates()),
    ).alias("tags")


def predict_confirmation(
    candidates_df: DataFrame, revisions_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Predict the confirmation ``probability`` of each event that first landed on or after ``cutoff_date``.

    The model is trained only on events that landed before the cutoff, using each event's first release.
    """
    first_releases_df = get_earliest_records(candidates_df, ["id"], RELEASE_ORDER)
    in_scoring_set = F.to_date("landed_at") >= cutoff_date
    outcomes_df = first_releases_df.filter(~in_scoring_set).join(
        get_final_outcomes(revisions_df), "id", "left"
    )
    train_df = outcomes_df.select(
        _build_feature_tags(), F.col("confirmed").eqNullSafe(True).alias("label")
    )
    scored_df = predict_probabilities(
        fit_tag_model(train_df, classes=2),
        first_releases_df.filter(in_scoring_set).select("id", _build_feature_tags()),
    )
    return scored_df.select("id", F.get("probabilities", 1).alias("probability"))


def candidate_confirmation_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2022, 11, 1)
) -> DataFrame:
    """Predict the confirmation probability of each recent provisional event."""
    return predict_confirmation(
        tables.candidates(spark, data_dir),
        tables.revisions(spark, data_dir),
        cutoff_date,
    )
