"""Predict a row's geographic level from its populated location fields and the magnitude of its amounts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log10,
    rint,
    trim,
)

from fundatlas.functions.amounts import year_columns
from fundatlas.functions.names import quoted
from fundatlas.functions.text import normalize_name
from fundatlas.operators.skew import lookup
from fundatlas.vocabulary import LEVELS, NATIONWIDE_PROVINCE
from fundatlas.workspace import materialize

_FLAGS = ["_whole_country", "_names_province", "_names_district", "_has_code"]
_FEATURES = [*_FLAGS, "_magnitude"]
_MAX_MAGNITUDE = 12
_TREE_DEPTH = 5

# Each level gets one synthetic example with this weight, so the model can be fit even without training rows.
_PRIOR_WEIGHT = 1 / 1024


def _is_valid_name(col_name: str) -> Column:
    """Check that the trimmed value is longer than a placeholder such as ``NA``, a dash or a backtick."""
    return length(trim(col_name)) > 2


def _with_features(df: DataFrame) -> DataFrame:
    abs_amounts = [
        expr(f"abs(nanvl(try_cast({quoted(year)} AS DOUBLE), NULL))")
        for year in year_columns(df)
    ]
    features = [
        normalize_name("province") == NATIONWIDE_PROVINCE,
        _is_valid_name("province"),
        _is_valid_name("district"),
        col("kabkot_id").isNotNull(),
        least(rint(log10(greatest(*abs_amounts, lit(1)))), lit(_MAX_MAGNITUDE)),
    ]
    feature_cols = {
        name: coalesce(feature.cast("int"), lit(0))
        for name, feature in zip(_FEATURES, features)
    }
    return df.withColumns(feature_cols)


def _level_names() -> Column:
    return array(*map(lit, LEVELS))


def fit_level_model(df: DataFrame) -> PipelineModel:
    """Fit a decision tree on the rows whose ``granularity`` is a valid level.

    There are only a few hundred feature combinations, so the tree is trained on those, weighted by count.
    This produces the same tree as training on all rows, with a single pass over the data.
    """
    label = (array_position(_level_names(), col("granularity")) - 1).alias("label")
    counts = (
        _with_features(df.filter(col("granularity").isin(*LEVELS)))
        .groupBy(*_FEATURES, label)
        .count()
    )
    labels = df.sparkSession.range(0, len(LEVELS), 1, 1)
    prior = labels.select(*(lit(0) for _ in _FEATURES), "id", lit(_PRIOR_WEIGHT))
    tree = DecisionTreeClassifier(
        featuresCol="_features",
        predictionCol="_level",
        probabilityCol="_shares",
        rawPredictionCol="",
        weightCol="count",
        maxDepth=_TREE_DEPTH,
        seed=0,
    )
    examples = materialize(counts.union(prior), "level-examples")
    return Pipeline(
        stages=[VectorAssembler(inputCols=_FEATURES, outputCol="_features"), tree]
    ).fit(examples)


def with_predicted_level(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Append ``predicted_level`` and its ``confidence``. The row's existing level and number are not features.

    Predictions are computed once per possible feature combination and joined back to the input rows.
    """
    combinations = df.sparkSession.range(
        0, (_MAX_MAGNITUDE + 1) << len(_FLAGS), 1, 1
    ).selectExpr(
        *(f"int(bit_get(id, {bit})) AS {flag}" for bit, flag in enumerate(_FLAGS)),
        f"int(shiftright(id, {len(_FLAGS)})) AS _magnitude",
    )
    predictions = model.transform(combinations).select(
        *_FEATURES,
        get(_level_names(), col("_level").cast("int")).alias("predicted_level"),
        array_max(vector_to_array(col("_shares"))).alias("confidence"),
    )
    return lookup(_with_features(df), predictions, _FEATURES, nulls_match=False).drop(
        *_FEATURES
    )
