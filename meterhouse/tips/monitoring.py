"""Prediction error and feature drift metrics for deciding when to retrain."""

from pyspark.sql import DataFrame

from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.ranking import over
from meterhouse.storage import materialize
from meterhouse.tips.scoring import FEATURES, PREDICTION_COL, Scorer


def compute_model_errors(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute error metrics (predicted minus actual tip) per file and payment type."""
    scored = scorer(records.where("tip_amount IS NOT NULL"))
    return aggregate_by(
        with_columns(scored, error=f"{PREDICTION_COL} - tip_amount"),
        ["filename", "payment_type"],
        row_count="count(*)",
        mean_error="avg(error)",
        mean_absolute_error="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
    )


def compute_feature_drift(records: DataFrame) -> DataFrame:
    """Compute each feature's total variation distance between a service's consecutive files.

    Values are floored into integer bins. The distance is one minus the overlap of the two
    histograms, so only bins present in both files need to be compared. Proportions are kept as
    integer numerators, so identical histograms have a drift of exactly 0.
    """
    file_stats = with_columns(
        aggregate_by(
            records,
            ["service_type", "filename"],
            size="CAST(count(*) AS decimal(18,0))",
        ),
        previous_filename=f"lag(filename) {over(['service_type'], ['filename'])}",
        previous_size=f"lag(size) {over(['service_type'], ['filename'])}",
    )
    bin_exprs = ", ".join(f"'{name}', floor({name})" for name in FEATURES)
    binned = records.selectExpr(
        "filename", f"stack({len(FEATURES)}, {bin_exprs}) AS (feature, bin)"
    )
    counts = aggregate_by(
        binned, ["filename", "feature", "bin"], n="CAST(count(*) AS decimal(18,0))"
    )
    bin_window = over(["service_type", "feature", "bin"], ["filename"])
    overlap_expr = f"""if(
        lag(filename) {bin_window} = previous_filename,
        least(n * previous_size, lag(n) {bin_window} * size),
        0
    )"""
    file_stats = broadcast_if_small(materialize(file_stats, "files"))
    overlaps = with_columns(counts.join(file_stats, "filename"), overlap=overlap_expr)
    denominator = "max(size * previous_size)"
    return aggregate_by(
        overlaps.where("previous_filename IS NOT NULL"),
        ["filename", "feature", "previous_filename"],
        drift=f"CAST({denominator} - sum(overlap) AS double) / CAST({denominator} AS double)",
        null_share="CAST(sum(if(bin IS NULL, n, 0)) AS double) / CAST(max(size) AS double)",
    )
