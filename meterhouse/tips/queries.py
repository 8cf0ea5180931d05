"""Entry points that run the tip prediction jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.tables import read_table, read_trip_records
from meterhouse.storage import scratch_path
from meterhouse.tips import monitoring, scoring, served, training


def build_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON requests needed to score all trips with a remote model."""
    return served.build_request_bodies(read_trip_records(spark, data_dir))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each instance in the logged scoring calls with its prediction."""
    return served.pair_instances_with_predictions(
        read_table(spark, data_dir, "scoring_calls")
    )


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all earlier file months and return predictions for the latest one."""
    records = read_trip_records(spark, data_dir)
    return training.predict_latest_month(records, scratch_path(spark, "tip_model"))


def backtest_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model for each month and report its error on the following month."""
    return training.backtest(read_trip_records(spark, data_dir))


def evaluate_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error metrics per monthly file and payment type."""
    scorer = scoring.build_linear_scorer(
        read_table(spark, data_dir, "tip_model_weights")
    )
    return monitoring.compute_model_errors(read_trip_records(spark, data_dir), scorer)


def tip_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each scoring feature between consecutive monthly files."""
    return monitoring.compute_feature_drift(read_trip_records(spark, data_dir))
