"""Predict an event's type of violence, to impute missing codes and flag unlikely ones."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.files import exists, is_directory, glob_paths, reject_wildcards
from tollbook.functions.events import VIOLENCE_LABELS
from tollbook.models.logistic import (
    predict_probabilities,
    fit_tag_model,
    log2_bucket,
    make_tag,
)
from tollbook.operators.versions import deduplicate_events
from tollbook.schema import DEATH_COLUMNS
from tollbook.sources import tables
from tollbook.workspace import new_scratch_path

# Exclude the sides and conflict name to avoid label leakage: they derive from the code, even when it is wrong.
FEATURE_COLUMNS = (*DEATH_COLUMNS, "number_of_sources", "country", "source_headline")


def _build_feature_tags() -> Column:
    count_tags = [
        make_tag(name, log2_bucket(F.col(name)))
        for name in (*DEATH_COLUMNS, "number_of_sources")
    ]
    death_types = F.concat_ws(
        "+", *[F.when(F.col(name) > 0, name) for name in DEATH_COLUMNS]
    )
    attribute_tags = F.array(
        *count_tags,
        make_tag("who_died", death_types),
        make_tag("country", F.col("country")),
    )
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("source_headline", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.concat(attribute_tags, tokens).alias("tags")


def train_violence_classifier(historical: DataFrame) -> PipelineModel:
    """Train a three-class model on the death counts, source count, country and full headline of labelled events."""
    code = F.col("type_of_violence")
    labelled = deduplicate_events(
        historical.filter(code.isin(*VIOLENCE_LABELS)), code, *FEATURE_COLUMNS
    )
    return fit_tag_model(
        labelled.select(_build_feature_tags(), (code - 1).alias("label")),
        classes=len(VIOLENCE_LABELS),
    )


def classify_violence(candidates: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Return the ``predicted_type`` and ``confidence`` per event and release, given a model or its saved path."""
    if isinstance(model, str):
        model = PipelineModel.load(model)
    features = deduplicate_events(candidates, "batch", *FEATURE_COLUMNS).select(
        "id", "batch", _build_feature_tags()
    )
    confidence = F.array_max("probabilities")
    return predict_probabilities(model, features).select(
        "id",
        "batch",
        F.array_position("probabilities", confidence).alias("predicted_type"),
        confidence.alias("confidence"),
    )


def violence_type_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on historical events, save the model in ``folder`` for later releases, and score the candidates."""
    folder = folder or new_scratch_path(spark, "model")
    reject_wildcards(folder)
    entries = {path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/*")}
    if entries not in (set(), {"metadata", "stages"}) or (
        exists(spark, folder) and not is_directory(spark, folder)
    ):
        raise ValueError(
            f"refusing to replace {folder}, which holds something other than a model"
        )
    model = train_violence_classifier(tables.historical(spark, data_dir))
    model.write().overwrite().save(folder)
    return classify_violence(tables.candidates(spark, data_dir), model)
