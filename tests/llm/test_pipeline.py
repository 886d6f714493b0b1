"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cartmill.llm.__main__ import main
from cartmill.llm.tokens import default_tokenizer_file
from cartmill.storage.scratch import materialize
from tests.compare import records
from tests.llm.corpus import (
    make_documents_with_invalid_ids,
    make_document,
    create_documents_df,
    generate_text,
    read_documents,
    with_clashing_columns,
)


def collect_stage_outputs(spark, documents_df):
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            documents_df := materialize(stage(spark, documents_df, "unused"))
        )
    return outputs


def test_every_stage_output_propagates_to_packed_sequences(spark):
    documents = [
        *(
            make_document(n, f"Accept all cookies\n{generate_text(n, 50)}", "a")
            for n in range(30)
        ),
        make_document(40, "too short", "a"),
        make_document(41, generate_text(3, 50).upper(), "a"),
        make_document(42, f"{generate_text(42, 49)} password=made.up.for.a.test", "b"),
    ]

    filtered, deduplicated, redacted, mixed, packed = map(
        records, collect_stage_outputs(spark, create_documents_df(spark, documents))
    )

    assert {row["doc_id"] for row in filtered} == {*range(30), 41, 42}
    assert {row["doc_id"] for row in deduplicated} == {*range(30), 42}
    expected_texts = {n: generate_text(n, 50) for n in range(30)} | {
        42: f"{generate_text(42, 49)} [REDACTED]"
    }
    assert {row["doc_id"]: row["text"] for row in redacted} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in filtered + redacted)
    assert Counter(row["source"] for row in mixed) == {"a": 28, "b": 3}
    decode = Tokenizer.from_file(default_tokenizer_file()).decode
    unpacked = [
        decode(np.frombuffer(row["ids"], "<u4")[:-1].tolist()) for row in packed
    ]
    assert Counter(unpacked) == Counter(row["text"] for row in mixed)


def test_intermediate_stages_preserve_input_schema(spark):
    documents_df = with_clashing_columns(
        create_documents_df(spark, make_documents_with_invalid_ids())
    )
    *intermediate_dfs, packed_df = collect_stage_outputs(spark, documents_df)
    assert all(df.dtypes == documents_df.dtypes for df in intermediate_dfs)
    assert [df.count() for df in (*intermediate_dfs, packed_df)] == [8, 5, 5, 5, 5]


def test_pipeline_packs_each_document_at_most_three_times(spark, corpus):
    pieces = records(corpus_pipeline.run(spark, corpus).where("piece = 0"))
    counts_by_doc_id = Counter(piece["doc_id"] for piece in pieces)
    assert set(counts_by_doc_id.values()) <= {1, 2, 3}
    assert bool(counts_by_doc_id) == bool(read_documents(corpus))


def test_job_runs_from_cli(spark, data_dir, output):
    main(
        [
            "secret_scan",
            "--source-dir",
            str(data_dir / "sf0.001"),
            "--result",
            str(output),
        ]
    )
    assert spark.read.parquet(str(output)).count() == len(
        read_documents(data_dir / "sf0.001")
    )
