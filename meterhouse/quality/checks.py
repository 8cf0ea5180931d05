"""Data quality checks for trips."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.functions.numbers import to_cents
from meterhouse.layouts import CHARGE_COLUMNS, GREEN
from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import aggregate_by
from meterhouse.operators.quantiles import compute_order_statistics
from meterhouse.plans.marts import ROUTE
from meterhouse.storage import materialize

log = logging.getLogger(__name__)

_SUM_OF_CHARGES = " + ".join(
    f"coalesce({to_cents(name)}, 0)" for name in CHARGE_COLUMNS
)

# Documented accepted values and consistency rules. A rule evaluates to null if its tested value is null.
RECORD_RULES = {
    "vendor": "vendorid IN (1, 2, 4)",
    "rate_code": "ratecodeid BETWEEN 1 AND 6",
    "payment_type": "payment_type BETWEEN 1 AND 6",
    "flag": "store_and_fwd_flag IN ('Y', 'N')",
    "trip_type": "trip_type IN (1, 2)",
    "time_order": "dropoff_datetime >= pickup_datetime",
    "positive_fare": "fare_amount > 0",
    "total": f"{to_cents('total_amount')} = {_SUM_OF_CHARGES}",
}


@dataclass(frozen=True)
class DataTestResult:
    """The result of a data test, which passes if and only if there are no failing rows."""

    name: str
    failing_rows: DataFrame
    failures: int

    @property
    def status(self) -> str:
        return "fail" if self.failures else "pass"


def check_positive_fares(trips_df: DataFrame) -> DataTestResult:
    """Find and report the trips whose fare is zero or negative; a null fare passes."""
    failing_df = materialize(
        trips_df.where("fare_amount <= 0").select("trip_id", "fare_amount"), "fares"
    )
    result = DataTestResult("check_positive_fare", failing_df, failing_df.count())
    level = logging.WARNING if result.failures else logging.INFO
    log.log(
        level, "%s: %s, %d failing row(s)", result.name, result.status, result.failures
    )
    return result


def count_rule_outcomes(records_df: DataFrame) -> DataFrame:
    """Count the raw records that pass, fail or have a null tested value, per file and rule."""
    outcomes_df = records_df.selectExpr(
        "filename",
        "service_type",
        *(f"{rule} AS {name}" for name, rule in RECORD_RULES.items()),
    )
    count_exprs = {f"{name}_passed": f"count_if({name})" for name in RECORD_RULES}
    count_exprs |= {f"{name}_tested": f"count({name})" for name in RECORD_RULES}
    file_counts_df = aggregate_by(
        outcomes_df, ["filename", "service_type"], row_count="count(*)", **count_exprs
    )
    stack_args = ", ".join(
        f"'{name}', {name}_passed, {name}_tested - {name}_passed, row_count - {name}_tested"
        for name in RECORD_RULES
    )
    unpivoted_df = file_counts_df.selectExpr(
        "filename",
        "service_type",
        f"stack({len(RECORD_RULES)}, {stack_args}) AS (rule_name, passed_rows, failed_rows, null_rows)",
    )
    rule_applies = f"rule_name != 'trip_type' OR service_type = '{GREEN.label}'"
    return unpivoted_df.where(rule_applies).drop("service_type")


def find_unmatched_keys(
    trips_df: DataFrame,
    zones_df: DataFrame,
    payment_types_df: DataFrame,
    vendors_df: DataFrame,
) -> DataFrame:
    """Return the foreign keys missing from their dimension or lookup table, with trip counts."""
    relations = {
        "pickup_zone": ("pickup_locationid", zones_df, "location_id"),
        "dropoff_zone": ("dropoff_locationid", zones_df, "location_id"),
        "payment_type": ("payment_type", payment_types_df, "payment_type"),
        "vendor": ("vendorid", vendors_df, "vendorid"),
    }
    stack_args = ", ".join(
        f"'{name}', {column}" for name, (column, _, _) in relations.items()
    )
    foreign_keys_df = trips_df.selectExpr(
        f"stack({len(relations)}, {stack_args}) AS (relation, key_value)"
    )
    counts_df = aggregate_by(
        foreign_keys_df.where("key_value IS NOT NULL"),
        ["relation", "key_value"],
        trip_count="count(*)",
    )
    lookup_key_dfs = (
        lookup_df.selectExpr(f"'{name}' AS relation", f"{key} AS key_value")
        for name, (_, lookup_df, key) in relations.items()
    )
    return counts_df.join(
        reduce(DataFrame.union, lookup_key_dfs), ["relation", "key_value"], "left_anti"
    )


def find_fare_outliers(
    trips_df: DataFrame, iqr_multiplier: int = 3, min_trips: int = 5
) -> DataFrame:
    """Return paid trips with a fare more than `iqr_multiplier` IQRs outside their route's quartiles."""
    paid_df = trips_df.where("fare_amount > 0").dropna(subset=ROUTE)
    paid_df = materialize(paid_df.select("trip_id", *ROUTE, "fare_amount"), "fares")
    quartile_ranks = {
        "lower_quartile": "(n + 3) DIV 4",
        "upper_quartile": "(3 * n + 3) DIV 4",
    }
    quartiles_df = compute_order_statistics(
        paid_df, ROUTE, "fare_amount", quartile_ranks
    ).where(f"n >= {min_trips}")
    margin = f"{iqr_multiplier} * (upper_quartile - lower_quartile)"
    return (
        paid_df.join(
            broadcast_if_small(materialize(quartiles_df, "quartiles")), list(ROUTE)
        )
        .where(
            f"fare_amount NOT BETWEEN lower_quartile - {margin} AND upper_quartile + {margin}"
        )
        .select("trip_id", *ROUTE, "fare_amount", *quartile_ranks)
    )
