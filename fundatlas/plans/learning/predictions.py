"""District name and geographic level prediction. 20% of the labelled data is held out to measure accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from fundatlas.catalog import job
from fundatlas.models.district_matcher import DistrictMatcher
from fundatlas.models.levels import fit_level_model, with_predicted_level
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.locations import unmatched_places
from fundatlas.operators.recodes import PLACE_KEYS
from fundatlas.operators.skew import lookup, with_group_aggregates
from fundatlas.sources import tables
from fundatlas.sources.sinks import run_concurrently, write_table
from fundatlas.vocabulary import LEVELS
from fundatlas.workspace import new_scratch_path, materialize

HOLDOUT_MODULUS = 5


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0


def _accuracy_aggregates(is_correct: Column) -> list[Column]:
    return [
        count("*").alias("n_held_out"),
        avg(is_correct.cast("int")).alias("accuracy"),
    ]


def _evaluate_matcher(
    predictions: DataFrame, recodes: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute accuracy on held-out places with an accepted boundary name. Any such name counts as correct."""
    accepted = (
        recodes.filter("held_out AND accepted")
        .select(*PLACE_KEYS, "new_district")
        .distinct()
    )
    labels = lookup(
        accepted, crosswalk, {"new_district": "kabkot"}, "semi", nulls_match=False
    )
    by_place = join_on_keys(predictions, labels, PLACE_KEYS, "inner").groupBy(
        *PLACE_KEYS
    )
    return by_place.agg(expr("bool_or(predicted_kabkot = new_district) AS hit")).agg(
        *_accuracy_aggregates(col("hit"))
    )


@job
def learned_district_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on reviewed recodes and predict the most likely boundary name for each unmatched district spelling.

    Writes the ``model`` (see ``DistrictMatcher.load``) and the tables ``predictions`` and ``accuracy``.
    """
    output_dir = output_dir or new_scratch_path(spark, "learned_district_matcher")
    crosswalk = tables.read_legacy_crosswalk(spark, data_dir)
    recodes = tables.read_table(spark, data_dir, "district_recodes")
    recodes = with_group_aggregates(recodes, PLACE_KEYS, first_id=F.min("recode_id"))
    recodes = recodes.select(
        *PLACE_KEYS,
        "new_district",
        "accepted",
        _is_held_out("first_id").alias("held_out"),
    )
    recodes = materialize(recodes, "verdicts")
    places = materialize(
        unmatched_places(tables.read_legacy_portfolio(spark, data_dir), crosswalk),
        "unmatched-places",
    )

    matcher = DistrictMatcher.fit(
        recodes.filter("NOT held_out"), crosswalk, places
    ).save(f"{output_dir}/model")
    splits = join_on_keys(
        places.select(*PLACE_KEYS),
        recodes.select(*PLACE_KEYS, "held_out").distinct(),
        PLACE_KEYS,
    )
    predictions = write_table(
        matcher.predict(splits.fillna(False, ["held_out"])), f"{output_dir}/predictions"
    )
    write_table(
        _evaluate_matcher(predictions, recodes, crosswalk), f"{output_dir}/accuracy"
    )
    return predictions


@job
def learned_level_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each row's geographic level, so that funding with a missing or invalid level can be assigned one.

    Writes the ``model`` (see ``PipelineModel.load``) and the tables ``predictions`` and ``accuracy`` (per level).
    """
    output_dir = output_dir or new_scratch_path(spark, "learned_level_imputation")
    is_labelled = col("granularity").isin(*LEVELS)
    split = (
        when(is_labelled & _is_held_out("row_id"), "held_out")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    portfolio = tables.portfolio(spark, data_dir).withColumn("split", split)

    model = fit_level_model(portfolio.filter("split = 'train'"))
    scored = with_predicted_level(portfolio, model).select(
        "row_id", "split", "predicted_level", "confidence", "granularity"
    )
    write_tasks = {
        "predictions": lambda: write_table(scored, f"{output_dir}/predictions"),
        "model": lambda: model.write().overwrite().save(f"{output_dir}/model"),
    }
    predictions = run_concurrently(spark, write_tasks)["predictions"]
    held_out = predictions.filter("split = 'held_out'").groupBy("granularity")
    write_table(
        held_out.agg(
            *_accuracy_aggregates(col("predicted_level") == col("granularity"))
        ),
        f"{output_dir}/accuracy",
    )
    return predictions.drop("granularity")
