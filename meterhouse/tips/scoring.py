"""Trip scoring with a saved linear model.

The model is a table with `term` and `weight` columns. The terms are `intercept`, the numeric
features, and categories such as `payment_type=1`. Null features and missing terms contribute zero.
"""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.text import identifier
from meterhouse.layouts import SCORING_TYPES, SERVICES
from meterhouse.operators.joins import look_up
from meterhouse.sinks.files import write_csv
from meterhouse.sources.csv import read_csv
from meterhouse.storage import Storage

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ("passenger_count", "fare_amount", "tolls_amount", "trip_distance")
CATEGORICAL_FEATURES = ("pulocationid", "dolocationid", "payment_type")
FEATURES = (NUMERIC_FEATURES[0], *CATEGORICAL_FEATURES, *NUMERIC_FEATURES[1:])
PREDICTION_COL = "predicted_tip_amount"

# A callable that adds the prediction column to trips, preserving existing rows and columns.
Scorer = Callable[[DataFrame], DataFrame]

_INPUT_TYPES = {
    s.own_name(name): dtype for s in SERVICES for name, dtype in SCORING_TYPES.items()
}


def build_linear_scorer(weights: DataFrame) -> Scorer:
    """Build a linear scorer for batch and streaming DataFrames.

    Only the five numeric weights are inlined as literals. Categorical weights are joined, so
    their cardinality is not limited.
    """
    numeric_terms = weights.where(weights["term"].isin("intercept", *NUMERIC_FEATURES))
    numeric_weights = dict(numeric_terms.select("term", "weight").collect())
    weighted_terms = [
        f"{numeric_weights.get('intercept', 0.0)!r}D",
        *(
            f"coalesce({name} * {numeric_weights.get(name, 0.0)!r}D, 0D)"
            for name in NUMERIC_FEATURES
        ),
        *(f"coalesce(_{name}_weight, 0D)" for name in CATEGORICAL_FEATURES),
    ]

    def score(trips: DataFrame) -> DataFrame:
        for name in CATEGORICAL_FEATURES:
            join_key = f"concat('{name}=', CAST({name} AS string))"
            trips = look_up(
                trips, join_key, weights, "term", {f"_{name}_weight": "weight"}
            )
        scored = trips.selectExpr(
            "*", f"{' + '.join(weighted_terms)} AS {PREDICTION_COL}"
        )
        return scored.drop(*(f"_{name}_weight" for name in CATEGORICAL_FEATURES))

    return score


def load_scorer(spark: SparkSession, path: str) -> Scorer:
    """Load a scorer from a Parquet table of weights or a pipeline saved by `train_and_save`."""
    storage = Storage(spark, path)
    if not storage.exists(path):
        raise FileNotFoundError(f"no model at {path}")
    if storage.exists(f"{path}/stages"):
        return build_pipeline_scorer(PipelineModel.read().session(spark).load(path))
    return build_linear_scorer(spark.read.parquet(path))


def build_pipeline_scorer(model: PipelineModel) -> Scorer:
    """Build a scorer that applies a fitted pipeline and drops its intermediate columns."""

    def score(trips: DataFrame) -> DataFrame:
        return model.transform(trips).selectExpr(
            *map(identifier, trips.columns), PREDICTION_COL
        )

    return score


def score_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model: str | Scorer,
    multi_line: bool = False,
) -> None:
    """Score trip CSV files and write their rows with the prediction as the last column.

    The input is a file, directory or glob of files with the same header. `model` is the path of a
    saved model, or any scorer. Predictions are added directly to rows, so no step relies on order.
    """
    trips = read_csv(spark, input_path, _INPUT_TYPES, multi_line=multi_line)
    scorer = load_scorer(spark, model) if isinstance(model, str) else model
    write_csv(scorer(trips), output_path)
    log.info("wrote predictions to %s", output_path)
