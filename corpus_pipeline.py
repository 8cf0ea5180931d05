"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and reweight.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [--work-dir FOLDER]

The data directory contains `documents`, `labels` and `benchmark`. Each stage consumes the previous
stage's output and preserves its columns, regardless of their names; the last stage adds `epoch`.
Null text is treated as empty but stays null, null ids sort last when breaking ties, text is never
truncated, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.documents import read_corpus_table
from meterhouse.llm.exact_dedup import drop_exact_duplicates
from meterhouse.llm.groups import freeing_shuffles
from meterhouse.llm.mixing import assign_cyclic_weights, mix_sources
from meterhouse.llm.queries import toxicity_model
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.llm.toxicity import drop_toxic
from meterhouse.session import build_session
from meterhouse.storage import Storage, scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on `labels`; duplicates get the same outcome."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text; all blank texts count as duplicates."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item; texts with no words never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the weights 1, 2, 3, 1, ... in name order; null counts as a source."""
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result to shared storage.

    Checkpoints in `work_dir` persist, so a rerun with the same directory and data resumes after
    the last completed stage. Without `work_dir`, they go to scratch space. A stage's other
    intermediate data is released once its result is written.
    """
    work_dir = work_dir or scratch_path(spark, "pipeline")
    storage = Storage(spark, work_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_glob = f"{work_dir}/{name}-*/_complete"
        if not storage.glob(marker_glob):
            attempt_dir = storage.new_draft(work_dir, name)
            with scratch_scope(), freeing_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(attempt_dir)
            storage.touch(f"{attempt_dir}/_complete")
        docs = spark.read.parquet(storage.glob(marker_glob)[0].rpartition("/")[0])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the mix, written as Parquet")
    parser.add_argument(
        "--work-dir", help="folder that keeps each stage's result, for restarts"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.work_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
