"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from cartmill.llm import jobs
from cartmill.llm.pii import sanitise
from cartmill.storage.folders import Folder
from tests.compare import records
from tests.llm.corpus import (
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
    read_documents,
    with_clashing_columns,
    write_documents,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_identifiers_are_found(spark, source_dir):
    documents = read_documents(source_dir)
    results = collect_by_id(jobs.personal_data(spark, source_dir))
    assert len(results) == len(documents)
    for document in documents:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
            if re.search("[@0-9]", document["text"] or "")
            for match in re.finditer(pattern, document["text"])
            if is_valid(match[0])
        )
        expected_spans, row = [span[2] for span in spans], results[document["doc_id"]]
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(PII_RULES))
        ] == expected_spans
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected_spans)
            for kind in PII_RULES
        )
        assert expected_spans or not row["spans"]


def test_detects_identifiers_without_flagging_clean_documents(spark, corpus):
    assert_identifiers_are_found(spark, corpus)


def test_matches_reference_regexes_on_random_fragments(spark, tmp_path):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        "0",
        "25",
        "255",
        "256",
        "007",
    ]
    fragments += ["\n", "x@y.z", "1.2.3", "4111 1111 1111 1111", "555-0100"]
    fragments += ["\U0001f600", "\ufeff", "\u0663"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    assert_identifiers_are_found(
        spark, write_documents(tmp_path, make_documents(texts))
    )


def test_avoids_quadratic_time_on_long_runs_and_many_matches(spark, tmp_path):
    texts = [
        "7" * 10**6,
        "a" * 10**6 + " @b",
        "a@b" + ".c" * 10**5,
        "to 10.0.0.1, " * 30_000,
    ]
    results = collect_by_id(
        jobs.personal_data(spark, write_documents(tmp_path, make_documents(texts)))
    )
    counts = [
        (row["n_email"], row["n_ip"], row["n_card"])
        for _, row in sorted(results.items())
    ]
    assert counts == [(0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 30_000, 0)]


def make_person_mention_documents():
    return make_documents(
        [
            "Write to Zqxelda Marwick at zm@example.org today",
            "ZM@example.org is for Marwick, Zqxelda",
            "Only Zqxelda knows",
            *(
                f"Write to the market today, it is at {generate_text(n, 3)} for now"
                for n in range(300)
            ),
        ]
    )


def test_quasi_identifiers_are_generalised_if_sufficient_otherwise_removed(
    spark, any_size
):
    results = collect_by_id(
        sanitise(create_documents_df(spark, make_person_mention_documents()))
    )
    assert results[0]["text"] == "Write to [REMOVED] mar… at [EMAIL] today"
    assert results[1]["text"] == "[EMAIL] is for mar…, [REMOVED]"
    assert [span["kind"] for span in results[0]["spans"]] == [
        "removed",
        "generalised",
        "email",
    ]
    assert results[2]["text"] == "Only [REMOVED] knows"
    assert not any(row["spans"] for doc_id, row in results.items() if doc_id > 2)


def test_reports_quasi_identifiers_in_documents_without_direct_identifiers(
    spark, tmp_path
):
    results = collect_by_id(
        jobs.personal_data(
            spark, write_documents(tmp_path, make_person_mention_documents())
        )
    )
    assert results[2]["spans"] == "removed:5:12"
    assert not any(row["spans"] for doc_id, row in results.items() if doc_id > 2)


def test_ignores_cooccurrence_limited_to_one_document_and_its_duplicates(spark):
    duplicated_text = f"Quince at q@example.org {generate_text('between', 60)} q@example.org has quince"
    texts = [
        duplicated_text,
        duplicated_text,
        "A quince tree",
        *(generate_text(n, 5) for n in range(300)),
    ]
    results = collect_by_id(sanitise(create_documents_df(spark, make_documents(texts))))
    assert {span["kind"] for row in results.values() for span in row["spans"]} == {
        "email"
    }


def test_removes_name_far_from_email_but_keeps_words_shared_by_near_duplicates(spark):
    signature = f"{generate_text('signature', 20)} zm@example.org"
    messages = [f"Zqxelda writes:\n{generate_text(n, 60)}\n{signature}" for n in (0, 1)]
    near_duplicates = [
        f"{prefix} {generate_text('copy', 60)} c@example.org"
        for prefix in ("one", "two")
    ]
    background_texts = (
        f"Someone writes {generate_text(n, 5)} {generate_text('signature', 20)}"
        for n in range(2, 300)
    )
    results = collect_by_id(
        sanitise(
            create_documents_df(
                spark,
                make_documents(
                    [*messages, "Zqxelda knows", *near_duplicates, *background_texts]
                ),
            )
        )
    )
    assert all(results[n]["text"].startswith("[REMOVED] ") for n in range(3))
    assert [len(results[n]["spans"]) for n in range(5)] == [2, 2, 1, 1, 1]
    assert not any(row["spans"] for doc_id, row in results.items() if doc_id > 4)


def test_texts_without_identifiers_are_not_written_to_scratch(
    spark, tmp_path, monkeypatch
):
    texts = ["Write to zm@example.org", *(generate_text(n, 300) for n in range(200))]
    scratch = Folder(spark, str(tmp_path))
    monkeypatch.setattr("cartmill.storage.scratch._shared_folder", lambda _: scratch)
    assert len(
        records(sanitise(create_documents_df(spark, make_documents(texts))))
    ) == len(texts)
    bytes_written = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < bytes_written < sum(map(len, texts)) / 10


def test_duplicate_rows_do_not_duplicate_term_spans(spark):
    rows = make_person_mention_documents()
    results = records(
        sanitise(create_documents_df(spark, [*rows, rows[0]])).where("doc_id = 0")
    )
    assert [len(row["spans"]) for row in results] == [3, 3]


def test_counts_term_that_only_appears_concatenated_with_identifier(spark):
    card = "4111 1111 1111 1111"
    texts = [
        f"Zqxelda{card} pays",
        f"Ask {card}Zqxelda",
        *(generate_text(n, 5) for n in range(300)),
    ]
    results = collect_by_id(sanitise(create_documents_df(spark, make_documents(texts))))
    assert [results[n]["text"] for n in (0, 1)] == [
        "[REMOVED][CARD] pays",
        "Ask [CARD][REMOVED]",
    ]


def test_redacts_overlapping_spans_once_and_preserves_columns_of_invalid_id_rows(spark):
    text = "\ufeff\U0001f600 10.0.0.1@example.org\ufeff, +1 (202) 555-0100."
    rows = [
        make_document(1, text),
        make_document(1, text),
        make_document(None, text),
        make_document(None, None),
    ]
    results = records(sanitise(with_clashing_columns(create_documents_df(spark, rows))))
    redacted = "\ufeff\U0001f600 [EMAIL]\ufeff, [PHONE]."
    assert sorted(row["text"] for row in results) == ["", redacted, redacted, redacted]
    assert {(row["row"], row["found"], row["with.dot"]) for row in results} == {
        ("mine",) * 3
    }
