"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from meterhouse.llm.decontamination import find_contamination
from meterhouse.llm.documents import read_corpus_table
from meterhouse.llm.exact_dedup import find_exact_duplicates
from meterhouse.llm.language_model import fit_language_model, score_documents
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.mixing import assign_cyclic_weights, plan_mix
from meterhouse.llm.passage_dedup import remove_repeated_passages
from meterhouse.llm.pii import find_pii, extract_pattern_examples, train_span_model
from meterhouse.llm.pii_patterns import PATTERN_KINDS
from meterhouse.llm.simhash import find_near_duplicates
from meterhouse.llm.token_counts import count_tokens, load_piece_scores
from meterhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the stringified id's CRC-32 mod `num_folds` is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(_read_documents(spark, data_dir), load_piece_scores())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a data mix the same size as the corpus."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the row to keep."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a fifth for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return train_toxicity_model(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from training."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component of near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a hash of those matches, and all PII spans."""
    docs = _read_documents(spark, data_dir)
    pii_df = find_pii(docs, train_span_model(extract_pattern_examples(docs)))
    spans_sql_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_exprs = (
        f"CAST(size(filter(pattern_spans, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in PATTERN_KINDS
    )
    digest_expr = (
        f"sha2({spans_sql_template.format('pattern_spans')}, 256) AS base_sha256"
    )
    return pii_df.selectExpr(
        "doc_id",
        *count_exprs,
        digest_expr,
        f"{spans_sql_template.format('spans')} AS spans",
    )


REPORTS = (
    token_counts,
    source_mix,
    benchmark_contamination,
    license_scan,
    exact_dedup,
    toxicity_scores,
    language_model_scores,
    passage_dedup,
    simhash_dedup,
    personal_data,
)
