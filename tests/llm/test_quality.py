import random
from importlib import resources

import pytest

from cartmill.llm import jobs
from cartmill.llm.quality import QualityRules, apply_quality_rules
from tests.compare import assert_rows_equal, records, rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents_with_invalid_ids,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
    run_sql,
    with_clashing_columns,
    write_documents,
)

MEASURES_SQL = (
    resources.files("cartmill.llm") / "sql" / "quality_measures.sql"
).read_text()


def assert_measures_match_sql(spark, source_dir):
    expected = run_sql(MEASURES_SQL, source_dir)
    actual = jobs.quality_rules(spark, source_dir).toArrow()
    assert_rows_equal(actual.select(expected.column_names), rows(expected))
    return records(actual)


def test_metrics_match_reference_sql_and_nearly_all_valid_documents_are_kept(
    spark, corpus
):
    results = assert_measures_match_sql(spark, corpus)
    assert not any(row["kept"] for row in results if row["base_failed"])
    kept_flags = [row["kept"] for row in results if not row["base_failed"]]
    assert sum(kept_flags) >= 0.98 * len(kept_flags)


def test_overlapping_repeats_are_counted_once(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\n"], k=rng.randrange(60))) for _ in range(500)
    ]
    assert_measures_match_sql(spark, write_documents(tmp_path, make_documents(texts)))


def test_removes_per_host_boilerplate_and_rejects_documents_with_too_little_content(
    spark, any_size
):
    boilerplate = generate_text("terms", 90)
    documents = [
        *(
            make_document(
                n, f"Page {n}  of 99\n\n{generate_text(n, 40)}\n{boilerplate}", None
            )
            for n in range(11)
        ),
        make_document(20, f"{generate_text(20, 19)}\n PAGE 1 of 2\r", None),
        make_document(21, f"{generate_text(21, 25)}\n{boilerplate}", None),
        *(
            make_document(n, f"Page 1 of 2\n{generate_text(n, 40)}", "other")
            for n in range(30, 40)
        ),
    ]

    results = collect_by_id(apply_quality_rules(create_documents_df(spark, documents)))

    assert (results[3]["text"], results[3]["n_removed_lines"]) == (
        "\n" + generate_text(3, 40),
        2,
    )
    assert results[3]["n_removed_words"] == 94
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {20, 21}
    assert not any(row["base_failed"] for row in results.values())
    assert results[30]["text"] == f"Page 1 of 2\n{generate_text(30, 40)}"


def test_exact_duplicates_and_rare_lines_on_large_host_are_not_boilerplate(spark):
    texts = [generate_text(0, 30)] * 500 + [
        f"{generate_text(n, 30)}\n{'rare' * (n < 13)}" for n in range(1, 1500)
    ]
    results = records(
        apply_quality_rules(create_documents_df(spark, make_documents(texts)))
    )
    assert {(row["kept"], row["n_removed_lines"]) for row in results} == {(True, 0)}


def test_removes_frequent_line_below_share_threshold_and_keeps_one_near_duplicate_intact(
    spark, any_size
):
    footer = generate_text("footer", 30)
    body = f"{generate_text('upper', 30)}\n{generate_text('lower', 30)}"
    texts = [
        f"{generate_text(0, 5)}\n{footer}",
        *(f"{generate_text(n, 30)}\n{footer}" for n in range(1, 101)),
        *(f"{body}\n{generate_text(n, 2)}" for n in range(101, 202)),
        *(generate_text(n, 2) for n in range(202, 10_200)),
    ]

    results = collect_by_id(
        apply_quality_rules(create_documents_df(spark, make_documents(texts)))
    )

    assert not results[0]["kept"] and not results[0]["base_failed"]
    assert all(
        results[n]["kept"] and results[n]["text"] == generate_text(n, 30)
        for n in range(1, 101)
    )
    (retained_id,) = (n for n in range(101, 202) if results[n]["kept"])
    assert results[retained_id]["text"] == texts[retained_id]


def test_rejects_rules_allowing_unbounded_boilerplate_per_host():
    with pytest.raises(ValueError, match="max_line_share"):
        QualityRules(max_line_share=0)


def test_invalid_id_rows_are_returned_once_with_columns_preserved(spark, any_size):
    original_documents = make_documents_with_invalid_ids()
    documents_df = create_documents_df(
        spark, [{**row, "text": "Menu\n" + row["text"]} for row in original_documents]
    )
    rules = QualityRules(max_line_documents=2)
    result_df = apply_quality_rules(with_clashing_columns(documents_df), rules)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_removed_words", "kept", "line", "row_id"),
        [
            (row["doc_id"], row["text"], 1, True, "mine", "mine")
            for row in original_documents
        ],
    )
