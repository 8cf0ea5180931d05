"""Datasets: catalog databases whose tables share a root location."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.functions.text import identifier, literal
from meterhouse.sinks.files import TABLE_COMPRESSION
from meterhouse.sinks.tables import Partitioning, StoredTable
from meterhouse.storage import Storage, scratch_path


class Dataset:
    """A catalog database, created at `location` if it does not exist.

    Its tables are external, so a session with a new catalog can recover their data, and
    replacing a table's definition never deletes data.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self._storage = Storage(spark, location)
        self.location = self._storage.qualify(location)
        database = identifier(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(self.location)}"
        )
        registered_location = unquote(spark.catalog.getDatabase(database).locationUri)
        if registered_location.rstrip("/") != self.location:
            raise ValueError(f"dataset {name} already exists at {registered_location}")

    def qualified(self, table: str) -> str:
        return f"{identifier(self.name)}.{identifier(table)}"

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def open_table(
        self,
        table: str,
        schema: StructType,
        partitioning: Partitioning,
        description: str,
    ) -> StoredTable:
        """Create a partitioned table if it does not exist, and open it for writing."""
        name = self.qualified(table)
        path = self.path(table)
        is_new = not self.spark.catalog.tableExists(name)
        if is_new:
            self._storage.make_folder(path)
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet
                PARTITIONED BY ({partitioning.column} {partitioning.data_type.simpleString()})
                LOCATION {literal(path)} COMMENT {literal(description)}"""
            )
        stored_table = StoredTable(
            self.spark, path, partitioning, schema, catalog_name=name
        )
        if is_new:
            stored_table.register(stored_table.partitions())
        return stored_table

    def define_table(
        self, table: str, schema_ddl: str, file_format: str, location: str
    ) -> None:
        """Create or replace an external table over the files at `location`."""
        name = self.qualified(table)
        storage = Storage(self.spark, location)
        storage.make_folder(location)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"""CREATE TABLE {name} ({schema_ddl}) USING {file_format}
            LOCATION {literal(storage.qualify(location))}""")

    def reload_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with `df`, creating the table if it does not exist."""
        name = self.qualified(table)
        df.write.options(**TABLE_COMPRESSION).parquet(
            self.path(table), mode="overwrite"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({df.schema.toNullable().toDDL()})
            USING parquet LOCATION {literal(self.path(table))}"""
        )
        self.spark.catalog.refreshTable(name)
        return self.read(table)


def create_scratch_dataset(spark: SparkSession, label: str) -> Dataset:
    """Create an empty, uniquely named dataset in scratch space."""
    return Dataset(
        spark, f"{label}_{uuid.uuid4().hex[:12]}", scratch_path(spark, label)
    )
