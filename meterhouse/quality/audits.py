"""Audits that explain how loading and deduplication affect the raw records.

`records_df` holds raw records in the shared schema, plus `service_type` and `filename`. Every audit
pre-aggregates duplicates, so a record repeated a billion times shuffles only one row per task.
"""

from pyspark.sql import DataFrame

from meterhouse.functions.filenames import file_month
from meterhouse.functions.hashes import fingerprint
from meterhouse.functions.numbers import to_decimal
from meterhouse.functions.text import decode
from meterhouse.functions.times import month_start
from meterhouse.layouts import SERVICES, TRIP_COLUMNS
from meterhouse.loading.dialects import DIALECTS, PARTITIONED, ROWSTORE
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.joins import null_safe_semi_join, find_cross_source_duplicates
from meterhouse.operators.sieves import Sieve
from meterhouse.plans.trips import trip_id
from meterhouse.storage import materialize


def reconcile_loaders(records_df: DataFrame) -> DataFrame:
    """Count, per file, the rows each loader inserts and those only the row store inserts."""
    hashed_df = records_df.selectExpr(
        "service_type",
        "filename",
        f"{ROWSTORE.row_id} AS seven",
        f"{PARTITIONED.row_id} AS five",
        f"{to_decimal('total_amount')} AS amount",
    )
    counts_df = aggregate_by(
        hashed_df,
        ["seven", "five", "service_type", "filename"],
        n="count(*)",
        amount="sum(amount)",
    )
    hash_window = "OVER (PARTITION BY seven, service_type ORDER BY filename)"
    flagged_df = with_columns(
        counts_df,
        in_rowstore=f"filename = min(filename) {hash_window}",
        first_in_file=f"NOT filename <=> lag(filename) {hash_window}",
    )
    # Avoid a window over the five-field hash: any number of distinct records can share it, causing skew.
    skipped_df = with_columns(
        find_cross_source_duplicates(hashed_df, ["five", "service_type"], "filename"),
        skipped="true",
    )
    rowstore_only_filter = "FILTER (WHERE in_rowstore AND skipped)"
    return aggregate_by(
        flagged_df.join(skipped_df, ["five", "service_type", "filename"], "left"),
        ["filename"],
        rows_read="sum(n)",
        rowstore_inserted="sum(if(in_rowstore, n, 0))",
        partitioned_inserted="sum(if(skipped, 0, n))",
        repeats_in_file="sum(n) - count_if(first_in_file)",
        rowstore_only_rows=f"coalesce(sum(n) {rowstore_only_filter}, 0)",
        rowstore_only_amount=f"CAST(coalesce(sum(amount) {rowstore_only_filter}, 0) AS decimal(28,6))",
    )


def find_hash_collisions(records_df: DataFrame) -> DataFrame:
    """Return the row hashes shared by distinct records, per dialect."""
    variants_df = aggregate_by(
        records_df, ["service_type", *TRIP_COLUMNS], copies="count(*)"
    )
    stack_args = ", ".join(
        f"'{name}', {dialect.row_id}, {fingerprint(dialect.hashed_columns)}"
        for name, dialect in DIALECTS.items()
    )
    hashed_df = variants_df.selectExpr(
        "service_type",
        "copies",
        f"stack({len(DIALECTS)}, {stack_args}) AS (dialect, unique_row_id, hashed_fields)",
    )
    return aggregate_by(
        hashed_df,
        ["dialect", "service_type", "unique_row_id"],
        row_count="sum(copies)",
        variant_count="count(*)",
        hashed_fields_differ="min(hashed_fields) != max(hashed_fields)",
    ).where("variant_count > 1")


def find_duplicate_groups(records_df: DataFrame) -> DataFrame:
    """Find trips with multiple records and classify them as exact or conflicting duplicates.

    Most trips have one record, so duplicate keys are found first from the key columns alone,
    and only records that may have a duplicate key are shuffled.
    """
    key_columns = ["pickup_datetime", "pulocationid", "vendorid", "service_type"]
    value_columns = [name for name in TRIP_COLUMNS if name not in key_columns]
    records_df = records_df.where("vendorid IS NOT NULL")
    records_df = Sieve.of_repeated(records_df.select(key_columns)).passing(records_df)
    duplicate_keys_df = (
        aggregate_by(records_df, key_columns, n="count(*)").where("n > 1").drop("n")
    )
    counts_df = aggregate_by(
        records_df, [*key_columns, "filename", *value_columns], n="count(*)"
    )
    groups_df = aggregate_by(
        null_safe_semi_join(counts_df, materialize(duplicate_keys_df, "repeated")),
        key_columns,
        row_count="sum(n)",
        file_count="count(DISTINCT filename)",
        variant_count=f"count(DISTINCT struct({', '.join(value_columns)}))",
        dropoffs_equal="""min(dropoff_datetime) <=> max(dropoff_datetime)
            AND count(dropoff_datetime) IN (0, count(*))""",
    )
    kind_expr = """CASE
        WHEN variant_count = 1 THEN 'copies'
        WHEN dropoffs_equal THEN 'values_differ'
        ELSE 'dropoff_differs'
    END"""
    return groups_df.selectExpr(
        f"{trip_id('pulocationid')} AS trip_id",
        "service_type",
        "row_count",
        "file_count",
        "variant_count",
        f"{kind_expr} AS kind",
    )


def match_refunds(records_df: DataFrame) -> DataFrame:
    """Match refunds (negative fares) to charges of the same absolute amount for the same trip."""
    key_columns = ["service_type", *PARTITIONED.hashed_columns, "fare_size"]
    fares_df = with_columns(
        records_df.where("fare_amount != 0"),
        fare_size=to_decimal("abs(fare_amount)"),
        is_refund="fare_amount < 0",
        # Use a date because min() over the filename string would require a sort-based aggregate.
        month=f"to_date({file_month('filename')})",
    )
    groups_df = aggregate_by(
        fares_df,
        key_columns,
        charge_count="count_if(NOT is_refund)",
        refund_count="count_if(is_refund)",
        charge_month="min(month) FILTER (WHERE NOT is_refund)",
        refund_month="min(month) FILTER (WHERE is_refund)",
    )
    table_name_expr = decode(
        "service_type", {service.label: service.table for service in SERVICES}
    )
    return groups_df.where("refund_count > 0").selectExpr(
        *key_columns,
        "charge_count",
        "refund_count",
        "greatest(refund_count - charge_count, 0) AS unmatched_refunds",
        *(
            f"concat({table_name_expr}, '_', left(string({kind}_month), 7), '.csv') AS {kind}_file"
            for kind in ("charge", "refund")
        ),
    )


def reconcile_with_raw(records_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Reconcile raw row counts and revenue with the fact table, per service and pickup month.

    For both measures, `raw - no_vendor - superseded = fact`.
    """
    group_exprs = ["service_type", f"{month_start('pickup_datetime')} AS pickup_month"]
    step_expr = "if(vendorid IS NULL, 'no_vendor', 'staged') AS step"
    steps_df = records_df.selectExpr(
        *group_exprs, step_expr, f"{to_decimal('total_amount')} AS amount"
    ).union(trips_df.selectExpr(*group_exprs, "'fact'", "total_amount"))
    sign_exprs = {
        "raw": "if(step = 'fact', 0, 1)",
        "no_vendor": "if(step = 'no_vendor', 1, 0)",
        "superseded": "CASE step WHEN 'staged' THEN 1 WHEN 'fact' THEN -1 ELSE 0 END",
        "fact": "if(step = 'fact', 1, 0)",
    }
    key_columns = ["service_type", "pickup_month"]
    totals_df = aggregate_by(
        steps_df,
        [*key_columns, "step"],
        n="count(*)",
        amount="coalesce(sum(amount), 0)",
    )
    count_exprs = {
        f"{name}_rows": f"sum({sign} * n)" for name, sign in sign_exprs.items()
    }
    amount_exprs = {
        f"{name}_amount": f"CAST(sum({sign} * amount) AS decimal(28,6))"
        for name, sign in sign_exprs.items()
    }
    return aggregate_by(totals_df, key_columns, **count_exprs, **amount_exprs)
