"""Copy delivered files to the landing zone, decompressed but otherwise byte-for-byte identical.

Each copy is stored in `file_month=<month>/delivery=<folder>`. Landing a delivery again replaces
that entire partition and archives the previous copy under `_replaced`.
"""

import shutil
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterhouse.layouts import Service
from meterhouse.sources.deliveries import TripFile, locate_lines
from meterhouse.storage import Storage, get_task_file_system


def _partition_path(file: TripFile) -> str:
    delivery = file.file_path.partition("/")[0]
    escaped = "".join(
        quote(char, safe=" +") if char.isascii() else char for char in delivery
    )
    return f"file_month={file.month}/delivery={escaped}"


def _copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            source_fs, source_path = get_task_file_system(part["source"])
            target_fs, target_path = get_task_file_system(part["target"])
            target_fs.create_dir(target_path.rpartition("/")[0])
            with source_fs.open_input_stream(source_path) as input_stream:
                with target_fs.open_output_stream(target_path) as output_stream:
                    shutil.copyfileobj(input_stream, output_stream)
        yield batch


def copy_to_landing(
    spark: SparkSession, files: Sequence[TripFile], folder: str
) -> None:
    """Stream the files' parts to a staging directory on the executors, then move them into place."""
    storage = Storage(spark, folder)
    staging_dir = storage.new_draft(storage.qualify(f"{folder}/_drafts"))
    parts = [
        (source, f"{staging_dir}/{_partition_path(file)}/part-{part_number:06d}.csv")
        for file in files
        for part_number, source in enumerate(
            storage.glob(f"{file.path}/[^_.]*") or [file.path]
        )
    ]
    manifest = spark.createDataFrame(pa.table(list(zip(*parts)), ["source", "target"]))
    tasks = manifest.repartition(min(len(parts), spark.sparkContext.defaultParallelism))
    tasks.mapInArrow(_copy_parts, manifest.schema).write.format("noop").mode(
        "append"
    ).save()

    archive_dir = storage.new_draft(f"{folder}/_replaced", "landing")
    for partition in map(_partition_path, files):
        if storage.exists(f"{folder}/{partition}"):
            storage.move(f"{folder}/{partition}", f"{archive_dir}/{partition}")
        storage.move(f"{staging_dir}/{partition}", f"{folder}/{partition}")
    storage.discard(staging_dir)


def scan_landed_lines(
    spark: SparkSession, service: Service, folder: str, files: Sequence[TripFile]
) -> DataFrame:
    """Read the landed copies of `files` in place, returning each line with its source location."""
    reader = spark.read.schema("value string, file_month string, delivery string")
    lines = reader.option("basePath", folder).text(
        [f"{folder}/{_partition_path(file)}" for file in files]
    )
    file_path_expr = (
        f"format_string('%s/{service.filename('%s')}', delivery, file_month)"
    )
    return locate_lines(lines, file_path_expr, "_metadata.file_name")
