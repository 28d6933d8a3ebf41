"""Fuzzy-match misspelled district names to boundary names.

A logistic regression trained on accepted and rejected recodes combines several similarity features between
an input spelling and a candidate name. Renamed districts do not resemble any current boundary name, so the
matcher also stores former names supported by accepted recodes as aliases.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from fundatlas.functions.text import edit_similarity, normalize_name, sort_characters
from fundatlas.operators.cleaning import drop_missing
from fundatlas.operators.joins import join_on_keys
from fundatlas.operators.recodes import PLACE_KEYS
from fundatlas.operators.similarity import find_top_candidates
from fundatlas.operators.skew import lookup, with_group_aggregates
from fundatlas.sources.sinks import write_outputs
from fundatlas.workspace import materialize

# Mean and precision of the Gaussian prior on the regression weights.
PRIOR_WEIGHTS = {
    "intercept": -9.0,
    "spelling": 8.0,
    "letters": 4.0,
    "contained": 0.5,
    "same_province": 1.5,
}
PRIOR_PRECISION = 1.0

_FEATURES = [name for name in PRIOR_WEIGHTS if name != "intercept"]
_MAX_STEPS = 1000

# An accepted spelling below this similarity to its boundary name is an alias candidate rather than a typo.
_ALIAS_SIMILARITY_THRESHOLD = 0.6


def _normalized_forms(col_name: str) -> Column:
    normalized = coalesce(normalize_name(col_name), lit(""))
    return struct(
        normalized.alias("plain"), sort_characters(normalized).alias("letters")
    )


def _prepare_queries(places: DataFrame) -> DataFrame:
    return places.withColumns(
        {
            "_typed": _normalized_forms("district"),
            "_province": sort_characters(normalize_name("province")),
        }
    )


def _similarity_features(forms: Column, provinces: Column) -> dict[str, Column]:
    """Return the similarity features between a query and a candidate name, each in [0, 1]."""
    query_forms = col("_typed")
    return {
        "spelling": edit_similarity(query_forms["plain"], forms["plain"]),
        "letters": edit_similarity(query_forms["letters"], forms["letters"]),
        "contained": query_forms["plain"].contains(forms["plain"]).cast("double"),
        "same_province": array_contains(provinces, col("_province"))
        .eqNullSafe(True)
        .cast("double"),
    }


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit maximum a posteriori (MAP) weights from the prior and any available labeled examples.

    Identical examples are aggregated in Spark. Rounding features to two decimals leaves under 100,000 groups.
    """
    rounded_features = [F.round(name, 2).alias(name) for name in _FEATURES]
    counts = examples.groupBy(
        col("accepted").cast("double").alias("label"), *rounded_features
    ).count()
    # Nearly all proposals are in the same province, which would make that feature look uninformative. Add
    # implied negatives: a name rejected within the province would also be rejected from any other province.
    implied_negatives = counts.filter("label = 0 AND same_province = 1").withColumn(
        "same_province", lit(0.0)
    )
    rows = (
        counts.union(implied_negatives)
        .select("label", "count", lit(1.0), *_FEATURES)
        .collect()
    )
    labels, sample_counts, *columns = (
        np.array(sorted(rows)).reshape(-1, 2 + len(PRIOR_WEIGHTS)).T
    )
    features = np.array(columns)
    prior = np.array(list(PRIOR_WEIGHTS.values()))

    # The second derivative of the log loss is at most 1/4, so steps using this Hessian bound cannot overshoot.
    hessian_bound = (
        features * sample_counts
    ) @ features.T / 4 + PRIOR_PRECISION * np.eye(len(prior))
    weights = prior
    for _ in range(_MAX_STEPS):
        errors = labels - (1 + np.tanh(weights @ features / 2)) / 2
        step = np.linalg.solve(
            hessian_bound,
            features @ (sample_counts * errors) - PRIOR_PRECISION * (weights - prior),
        )
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return dict(zip(PRIOR_WEIGHTS, weights.round(4).tolist()))


def _learn_aliases(examples: DataFrame, place_counts: DataFrame) -> DataFrame:
    """Infer the former names of each boundary and return them as gazetteer entries.

    Candidates are accepted spellings with low similarity to the boundary name. A single label may be wrong,
    so each spelling votes for the most frequent spelling within one typo of it, and an alias needs two votes.
    """
    candidates = examples.filter(
        col("accepted")
        & (greatest("spelling", "letters") < _ALIAS_SIMILARITY_THRESHOLD)
    )
    candidates = join_on_keys(
        candidates.select(
            *PLACE_KEYS, "new_district", "provinces", "_typed"
        ).distinct(),
        place_counts,
        PLACE_KEYS,
    )
    # Spellings one typo apart have the same sorted letters after deleting at most one from each.
    deletion_expr = "overlay(_typed.letters PLACING '' FROM place FOR 1)"
    blocking_key = explode(
        expr(
            f"transform(sequence(1, length(_typed.letters) + 1), place -> {deletion_expr})"
        )
    )
    most_frequent = F.max(struct("n_rows", "_typed"))
    return (
        with_group_aggregates(
            candidates.withColumn("entry", blocking_key),
            ["new_district", "entry"],
            usual=most_frequent,
        )
        .groupBy(*PLACE_KEYS, "new_district", "provinces")
        .agg(F.max("usual")["_typed"].alias("alias"))
        .groupBy("new_district", "provinces", "alias")
        .count()
        .filter("count > 1")
        .drop("count")
    )


@dataclass(frozen=True)
class DistrictMatcher:
    """Feature ``weights`` and the ``gazetteer`` of boundary names and their aliases."""

    weights: dict[str, float]
    gazetteer: DataFrame

    @classmethod
    def fit(
        cls, recodes: DataFrame, crosswalk: DataFrame, place_counts: DataFrame
    ) -> Self:
        """Fit on labeled recodes. ``place_counts`` has ``n_rows`` per place, used to pick the most frequent alias."""
        boundary_names = (
            drop_missing(crosswalk, "kabkot")
            .groupBy("kabkot")
            .agg(
                sort_array(
                    collect_set(sort_characters(normalize_name("provinsi")))
                ).alias("provinces")
            )
            .withColumn("forms", _normalized_forms("kabkot"))
        )
        labeled_df = _prepare_queries(drop_missing(recodes, "accepted", "district"))
        examples = lookup(
            labeled_df, boundary_names, {"new_district": "kabkot"}, "inner"
        )
        examples = materialize(
            examples.withColumns(_similarity_features(col("forms"), col("provinces"))),
            "verdicts",
        )
        return cls(
            _fit_weights(examples),
            boundary_names.union(_learn_aliases(examples, place_counts)),
        )

    def save(self, path: str) -> Self:
        """Write the matcher to ``path`` and return a copy backed by the saved gazetteer."""
        weights_df = self.gazetteer.sparkSession.range(0, 1, 1, 1).select(
            *(lit(weight).alias(name) for name, weight in self.weights.items())
        )
        saved_tables = write_outputs(
            path, tables={"weights": weights_df, "gazetteer": self.gazetteer}
        )
        return type(self)(self.weights, saved_tables["gazetteer"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a matcher written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/weights").first().asDict(),
            spark.read.parquet(f"{path}/gazetteer"),
        )

    def predict(self, places: DataFrame) -> DataFrame:
        """Append ``predicted_kabkot`` and ``confidence`` to distinct rows with a province and a district.

        The confidence is the top candidate's softmax probability against the runner-up and a no-match option.
        """

        def compute_cost(features: dict[str, Column]) -> Column:
            return -sum(
                (features[name] * self.weights[name] for name in _FEATURES),
                self.weights["intercept"],
            )

        def compute_cost_lower_bound(candidate_length: Column) -> Column:
            query_length = length("_typed.plain")
            max_similarity = 1 - F.abs(query_length - candidate_length) / greatest(
                query_length, candidate_length, lit(1)
            )
            upper_bounds = {
                "spelling": max_similarity,
                "letters": max_similarity,
                "contained": lit(1.0),
                "same_province": lit(1.0),
            }
            return compute_cost(
                {
                    name: upper_bounds[name] if self.weights[name] > 0 else lit(0.0)
                    for name in _FEATURES
                }
            )

        candidates = self.gazetteer.withColumn("length", length("forms.plain"))
        cost = compute_cost(_similarity_features(col("forms"), col("provinces")))
        ranked_df = find_top_candidates(
            _prepare_queries(places),
            candidates,
            cost,
            compute_cost_lower_bound,
            count=2,
            tie_breakers=["kabkot"],
        )
        top_matches = sort_array(collect_list(struct("place", "cost", "kabkot")))
        first = get(top_matches, 0)
        second = get(top_matches, 1)
        runner_up_odds = when(
            second["kabkot"] != first["kabkot"], exp(first["cost"] - second["cost"])
        ).otherwise(0)
        predictions = ranked_df.groupBy(*places.columns).agg(
            first["kabkot"].alias("predicted_kabkot"),
            (1 / (1 + exp(first["cost"]) + runner_up_odds)).alias("confidence"),
        )
        return join_on_keys(places, predictions, places.columns).fillna(
            0.0, ["confidence"]
        )
