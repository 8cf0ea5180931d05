"""Load files that each contain one JSON array of objects, inferring the schema.

Types are inferred from all values: integers, numbers, booleans, objects and arrays keep their
type, and any other or mixed-type field becomes a string. Inference uses variants because the JSON
reader's own inference treats empty strings as null and drops empty objects.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from meterhouse.functions.json import as_array, is_object
from meterhouse.sinks.files import store_result
from meterhouse.sources.json import parse_json
from meterhouse.storage import materialize

_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"

# Maps variant type names to column type names where the two differ.
_COLUMN_TYPES = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VARIANT": "STRING",
    "VOID": "STRING",
}
_KEY_OR_TYPE = re.compile(r"(?:`(?:[^`]|``)*`|\w+): |([A-Z]+)(?:\(\d+,\d+\))?")


@dataclass(frozen=True)
class InferredTable:
    """Stored `rows` and their inferred `schema`. Structs with no fields are stored as strings."""

    rows: DataFrame
    schema: StructType


def _read_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    files_df = spark.read.text(input_dir, wholetext=True).selectExpr(
        "value", "_metadata.file_name"
    )
    error_expr = "raise_error(concat(file_name, ' is not one JSON array of objects'))"
    elements_df = parse_json(files_df, "value", "document").selectExpr(
        "file_name",
        f"explode(coalesce({as_array('document')}, {error_expr})) AS element",
    )
    return elements_df.selectExpr(
        f"if({is_object('element')}, element, {error_expr}) AS element"
    )


def _infer_schema(elements: DataFrame) -> StructType:
    def to_column_type(match: re.Match) -> str:
        return _COLUMN_TYPES.get(match[1], match[0])

    variant_ddl = elements.selectExpr("schema_of_variant_agg(element)").first()[0]
    schema = DataType.fromDDL(_KEY_OR_TYPE.sub(to_column_type, variant_ddl))
    return schema if isinstance(schema, StructType) else StructType()


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, _to_storable_type(field.dataType))
            for field in data_type
        ]
        return StructType(fields) if fields else StringType()
    return data_type


def load_json_arrays(
    spark: SparkSession, input_dir: str, table_path: str
) -> InferredTable:
    """Write one typed row per array element in `input_dir`; fail unless files are object arrays.

    JSON keys are case-sensitive, so the table uses a new session with case-sensitive column names.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    elements_df = _read_elements(session, input_dir)
    schema = _infer_schema(elements_df)
    typed_df = elements_df.select(
        col("element").cast(_to_storable_type(schema)).alias("element")
    )
    return InferredTable(
        store_result(typed_df.select("element.*" if schema else "*"), table_path),
        schema,
    )


def _collect_path_occurrences(
    path: str, value: Column, data_type: DataType
) -> Iterator[Column]:
    """Yield array columns that together hold one entry for `value` and each nested value."""
    if isinstance(data_type, StringType):
        numeric_value = when(value.rlike(_JSON_NUMBER), value)
    else:
        numeric_value = value if isinstance(data_type, NumericType) else lit(None)
    entry = struct(
        lit(path).alias("field_path"),
        lit(data_type.simpleString().partition("<")[0]).alias("inferred_type"),
        value.isNotNull().alias("has_value"),
        numeric_value.cast("double").alias("number"),
    )
    yield array(entry)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _collect_path_occurrences(
                f"{path}.{field.name}", value[field.name], field.dataType
            )
    elif isinstance(data_type, ArrayType):
        nested_entries = transform(
            value,
            lambda item: concat(
                *_collect_path_occurrences(f"{path}[]", item, data_type.elementType)
            ),
        )
        yield coalesce(flatten(nested_entries), array())


def field_totals(table: InferredTable) -> DataFrame:
    """Return the inferred type, table row count and control totals for each field path."""
    rows_df = table.rows.select(struct("*").alias("row"))
    entries_df = rows_df.select(
        inline(concat(*_collect_path_occurrences("", col("row"), table.schema)))
    )
    path_col = substr("field_path", lit(2)).alias("field_path")
    totals_df = (
        entries_df.where("field_path != ''")
        .groupBy(path_col, "inferred_type")
        .agg(
            lit(rows_df.count()).cast("long").alias("row_count"),
            count_if("has_value").alias("value_count"),
            count("number").alias("number_count"),
            F.sum("number").alias("number_sum"),
        )
    )
    return materialize(totals_df, "field-totals")
