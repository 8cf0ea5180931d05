"""Scoring with remote tip models that take a list of instances and return a list of predictions."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr, pandas_udf

from meterhouse.functions.json import (
    as_number,
    as_string,
    as_array,
    first_or_self,
    get_field,
)
from meterhouse.operators.columns import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from meterhouse.operators.ranking import add_global_row_number
from meterhouse.sources.json import parse_json
from meterhouse.sources.web import post_json
from meterhouse.tips.scoring import (
    CATEGORICAL_FEATURES,
    FEATURES,
    PREDICTION_COL,
    Scorer,
)

Instance = dict[str, float | str | None]
PredictFn = Callable[[list[Instance]], Sequence[float | Sequence[float] | None]]

# Maps each feature column to its JSON key in a request instance.
INSTANCE_KEYS = {name: name for name in FEATURES} | {
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}
_INSTANCE_FIELDS = [
    f"CAST({name} AS {'string' if name in CATEGORICAL_FEATURES else 'double'}) AS {key}"
    for name, key in INSTANCE_KEYS.items()
]

MAX_ROWS_PER_REQUEST = 1_000


def build_http_connector(url: str) -> Callable[[], PredictFn]:
    """Return a `make_predict_fn` for `build_remote_scorer` that POSTs `instances` as JSON."""
    return lambda: lambda instances: post_json(url, {"instances": instances})[
        "predictions"
    ]


def build_remote_scorer(
    make_predict_fn: Callable[[], PredictFn], request_rows: int = MAX_ROWS_PER_REQUEST
) -> Scorer:
    """Build a scorer that calls a remote model from the executors.

    `make_predict_fn` runs once per task and returns a function that scores one request of up to
    `request_rows` instances. Each prediction is a number, or a list whose first element is used.
    """

    def request_predictions(
        predict: PredictFn, instances: list[Instance]
    ) -> list[float | None]:
        predictions = predict(instances)
        if len(predictions) != len(instances):
            raise ValueError(
                f"got {len(predictions)} predictions for {len(instances)} instances"
            )
        return [
            next(iter(p), None) if pd.api.types.is_list_like(p) else p
            for p in predictions
        ]

    @pandas_udf("double")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predict = make_predict_fn()
        for batch in batches:
            instances = (
                batch.astype(object).where(batch.notna(), None).to_dict("records")
            )
            predictions = []
            for start in range(0, len(instances), request_rows):
                predictions += request_predictions(
                    predict, instances[start : start + request_rows]
                )
            yield pd.Series(predictions, dtype="float64")

    instance_expr = f"struct({', '.join(_INSTANCE_FIELDS)})"
    return lambda trips: trips.withColumn(
        PREDICTION_COL, predict_udf(expr(instance_expr))
    )


def build_request_bodies(
    trips: DataFrame, request_rows: int = MAX_ROWS_PER_REQUEST
) -> DataFrame:
    """Build requests for file-based batch inference, as `call_id` and JSON `request_body` rows.

    Instances are deduplicated, since identical features yield identical predictions.
    """
    instances = trips.selectExpr(*_INSTANCE_FIELDS).distinct()
    json_df = instances.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    )
    return aggregate_by(
        add_global_row_number(json_df.toDF("instance"), [asc("instance")], "place"),
        [f"(place - 1) DIV {request_rows} + 1 AS call_id"],
        instance_count="count(*)",
        request_body="""concat(
            '{"instances":[', array_join(sort_array(collect_list(instance)), ','), ']}'
        )""",
    )


def pair_instances_with_predictions(calls: DataFrame) -> DataFrame:
    """Explode logged calls into one row per instance, with the prediction at the same position.

    The two arrays can only be matched by position, so a call counts as `answered` only if they
    have the same length.
    """
    parsed = parse_json(parse_json(calls, "request_body", "request"), "body", "answer")
    arrays_df = with_columns_no_pushdown(
        parsed,
        instances=as_array(get_field("request", "instances")),
        predictions=as_array(get_field("answer", "predictions")),
    )
    is_complete = (
        "http_status < 400 AND array_size(predictions) = array_size(instances)"
    )
    arrays_df = with_columns(arrays_df, answered=f"coalesce({is_complete}, false)")
    pairs = with_columns(
        arrays_df, predictions="if(answered, predictions, array())"
    ).selectExpr(
        "call_id",
        "answered",
        "posexplode(arrays_zip(instances, predictions)) AS (position, pair)",
    )

    def extract_feature(name: str, key: str) -> str:
        cast_fn = as_string if name in CATEGORICAL_FEATURES else as_number
        return f"{cast_fn(get_field('pair.instances', key))} AS {name}"

    return pairs.selectExpr(
        "call_id",
        "position + 1 AS position",
        *(extract_feature(name, key) for name, key in INSTANCE_KEYS.items()),
        "answered",
        f"{as_number(first_or_self('pair.predictions'))} AS {PREDICTION_COL}",
    )
