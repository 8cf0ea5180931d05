import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterhouse.llm import queries
from meterhouse.llm.__main__ import main
from meterhouse.llm.groups import store
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    row_multiset,
    generate_text,
)

EXPECTED_SCHEMAS = {
    queries.token_counts: "doc_id:bigint,n_tokens:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint",
    queries.license_scan: "doc_id:bigint,license:string,licenses:array<string>",
    queries.exact_dedup: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint",
    queries.passage_dedup: "doc_id:bigint,repeated:boolean,n_removed:bigint",
    queries.simhash_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint",
    corpus_pipeline.run: "doc_id:bigint,text:string,source:string",
}


def write_tables(output_dir, docs=(), labels=(), items=()) -> str:
    extra_columns = {
        name: pa.string() for name in CONFLICTING_COLUMNS if name != "TEXT"
    }
    tables = {
        "documents": (
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
            | extra_columns,
            docs,
        ),
        "labels": ({"doc_id": pa.int64(), "toxic": pa.int32()}, labels),
        "benchmark": ({"item_id": pa.int64(), "text": pa.string()}, items),
    }
    for name, (column_types, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path))
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # Synthetic data: "grumbo" is a placeholder for a toxic word.
    texts = {n: generate_text(n, 40) + " grumbo" * (n % 8 == 0) for n in range(400)}
    benchmark_text = generate_text(1000, 30)
    texts |= {
        401: texts[1].replace(" ", ""),
        402: texts[2].replace("a", "A"),
        403: f"see {benchmark_text}",
    }
    rows = [*((n, text, f"s{n % 3}") for n, text in texts.items()), *EDGE_CASE_ROWS]
    input_dir = write_tables(
        tmp_path,
        rows,
        [(n, int(n % 8 == 0)) for n in range(300)],
        [(1, benchmark_text)],
    )

    docs_df, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs_df, input_dir), name)
        assert filtered_df.schema == docs_df.schema
        removed_rows = row_multiset(docs_df.collect()) - row_multiset(
            filtered_df.collect()
        )
        docs_df, removed_ids[name] = filtered_df, {row[0] for row in removed_rows}
    assert removed_ids == {
        "toxicity": set(range(0, 400, 8)),
        "exact_dedup": {401, 9001, 9002, 9005, None},
        "simhash_near_dedup": {402},
        "benchmark_decontamination": {403},
    }
    mixed_rows = corpus_pipeline.mix(spark, docs_df, input_dir).collect()
    assert {row.epoch for row in mixed_rows} == {1, 2, 3}
    assert {row.text for row in mixed_rows} <= {row.text for row in docs_df.collect()}


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path, [(n, "text") for n in range(4)])
    input_counts = []

    def drop_first(spark, docs_df, data_dir):
        input_counts.append(docs_df.count())
        condition = (
            "raise_error('stopped')"
            if input_counts == [4, 3]
            else f"doc_id > {4 - input_counts[-1]}"
        )
        return store(docs_df, "own").where(f"CAST({condition} AS boolean)")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("one", drop_first), ("two", drop_first)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, f"{input_dir}/work")
    result_df = corpus_pipeline.run(spark, input_dir, f"{input_dir}/work")
    assert input_counts == [4, 3, 3] and sorted(
        row.doc_id for row in result_df.collect()
    ) == [2, 3]


def test_held_out_documents_are_scored_but_excluded_from_training(spark, tmp_path):
    rows = [(n, f"shared only{n}") for n in range(30)]
    held_out_ids = {n for n in range(30) if zlib.crc32(str(n).encode()) % 7 == 2}
    scored = queries.language_model_scores(
        spark, write_tables(tmp_path, rows)
    ).collect()
    num_training_tokens = 3 * (30 - len(held_out_ids))
    assert row_multiset(row[:5] for row in scored) == row_multiset(
        (n, n in held_out_ids, 3, 3 - (n in held_out_ids), num_training_tokens)
        for n in range(30)
    )


def test_personal_data_reports_spans_by_type_with_digest(spark, tmp_path):
    # The IP and email addresses are synthetic.
    input_dir = write_tables(
        tmp_path, [(1, "at 10.0.0.7 is kim@example.com"), (2, None)]
    )
    expected_spans = "email:15:30,ip:3:11"
    assert row_multiset(
        queries.personal_data(spark, input_dir).collect()
    ) == row_multiset(
        [
            (
                1,
                1,
                1,
                0,
                0,
                hashlib.sha256(expected_spans.encode()).hexdigest(),
                expected_spans,
            ),
            (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ]
    )


def test_cli_writes_report(spark, tmp_path):
    input_dir = write_tables(tmp_path, [(1, "Released under the MIT License.")])
    main(["license_scan", "--data", input_dir, "--output", f"{input_dir}/report"])
    assert spark.read.parquet(f"{input_dir}/report").first().license == "MIT"
