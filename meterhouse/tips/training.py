"""Training and backtesting of a tip model on the seven scoring features.

Tips are recorded only for some payment types, where they correlate with the fare. The model is
therefore a ridge regression with separate slopes per payment type and an offset per zone.
"""

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.functions.filenames import file_month
from meterhouse.operators.columns import with_columns, create_empty_df, aggregate_by
from meterhouse.plans.staging import PAYMENT_LABELS
from meterhouse.session import run_concurrently
from meterhouse.storage import materialize
from meterhouse.tips.scoring import (
    FEATURES,
    PREDICTION_COL,
    load_scorer,
    build_pipeline_scorer,
)

# These features get a signed log transform so that a single outlier cannot distort the fit.
_LONG_TAILED_FEATURES = ("tolls_amount", "trip_distance", "passenger_count")

_BACKTEST_SCHEMA = """
    file_month string, train_rows bigint, test_rows bigint, baseline_rmse double, model_rmse double
"""


def select_training_rows(records: DataFrame) -> DataFrame:
    """Filter out implausible records and select the filename, features, tip and `file_month`."""
    valid_df = records.where("""fare_amount > 0 AND fare_amount <= 500
        AND tip_amount BETWEEN 0 AND 200 AND trip_distance BETWEEN 0 AND 200""")
    month_expr = f"{file_month('filename')} AS file_month"
    return valid_df.selectExpr("filename", *FEATURES, "tip_amount", month_expr)


def build_tip_pipeline() -> Pipeline:
    """Build the feature and regression pipeline. Each zone has a weight; unseen zones add zero."""
    numeric_exprs = {"fare_amount": "coalesce(fare_amount, 0)"}
    numeric_exprs |= {
        name: f"coalesce(sign({name}) * log1p(abs({name})), 0)"
        for name in _LONG_TAILED_FEATURES
    }
    payment_expr = "try_cast(payment_type AS bigint)"
    payment_conditions = {code: f"{payment_expr} = {code}" for code in PAYMENT_LABELS}
    payment_conditions["other"] = (
        f"({payment_expr} IN {tuple(PAYMENT_LABELS)}) IS NOT TRUE"
    )
    interactions = {
        f"{name}_paid_by_{payment_type}": f"if({condition}, {expr}, 0D)"
        for payment_type, condition in payment_conditions.items()
        for name, expr in {"is": "1D", **numeric_exprs}.items()
    }
    interaction_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in interactions.items()
    )
    zone_cols = {"from_zone": "pulocationid", "to_zone": "dolocationid"}
    zone_sql = ", ".join(
        f"concat_ws('', 'z', {column}) AS {name}" for name, column in zone_cols.items()
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in zone_cols] for suffix in ("number", "flags")
    )
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {interaction_sql}, {zone_sql} FROM __THIS__"
            ),
            StringIndexer(
                inputCols=list(zone_cols), outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*interactions, *one_hot_cols], outputCol="features"
            ),
            # Without standardization, the penalty shrinks rare zones but barely affects the fare.
            LinearRegression(
                labelCol="tip_amount",
                predictionCol=PREDICTION_COL,
                regParam=0.05,
                standardization=False,
            ),
        ]
    )


def train_and_save(train_df: DataFrame, path: str) -> PipelineModel:
    """Fit the pipeline on eligible rows and save it, including the feature engineering stages."""
    if train_df.isEmpty():
        raise ValueError("there are no eligible rows to train on")
    model = build_tip_pipeline().fit(train_df)
    model.write().overwrite().save(path)
    return model


def predict_latest_month(records: DataFrame, model_path: str) -> DataFrame:
    """Train on all file months except the latest, then score that month with the saved model."""
    latest_month = records.selectExpr(f"max({file_month('filename')})").first()[0]
    eligible_df = select_training_rows(records)
    train_and_save(eligible_df.where(f"file_month < '{latest_month}'"), model_path)
    scorer = load_scorer(records.sparkSession, model_path)
    return scorer(
        eligible_df.where(f"file_month = '{latest_month}'").drop("file_month")
    )


def backtest(records: DataFrame) -> DataFrame:
    """Compare model and mean-baseline RMSE per file month, fitting both on all earlier months."""
    spark = records.sparkSession
    eligible_df = materialize(
        select_training_rows(records).drop("filename"), "eligible"
    )
    monthly_totals = aggregate_by(
        eligible_df, ["file_month"], n="count(*)", tips="sum(tip_amount)"
    )
    train_window = (
        "OVER (ORDER BY file_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    folds = with_columns(
        monthly_totals,
        train_rows=f"sum(n) {train_window}",
        train_tips=f"sum(tips) {train_window}",
    )

    def evaluate_fold(fold) -> DataFrame:
        model = build_tip_pipeline().fit(
            eligible_df.where(f"file_month < '{fold.file_month}'")
        )
        scored = build_pipeline_scorer(model)(
            eligible_df.where(f"file_month = '{fold.file_month}'")
        )
        mean_tip = fold.train_tips / fold.train_rows
        return scored.selectExpr(
            f"'{fold.file_month}' AS file_month",
            f"{fold.train_rows}L AS train_rows",
            "count(*) AS test_rows",
            f"sqrt(avg(pow(tip_amount - {mean_tip!r}D, 2))) AS baseline_rmse",
            f"sqrt(avg(pow(tip_amount - {PREDICTION_COL}, 2))) AS model_rmse",
        )

    results = run_concurrently(
        spark, evaluate_fold, folds.where("train_rows > 0").collect()
    )
    return reduce(
        DataFrame.union,
        results,
        create_empty_df(spark, StructType.fromDDL(_BACKTEST_SCHEMA)),
    )
