import random
import re

import pytest

from cartmill.llm import jobs
from cartmill.llm.license_notices import NOTICES
from cartmill.llm.licenses import scan_licenses
from tests.compare import records
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
    read_documents,
    with_clashing_columns,
    write_documents,
)


def assert_phrases_are_found(spark, source_dir):
    documents = read_documents(source_dir)
    results = collect_by_id(jobs.license_scan(spark, source_dir))
    assert len(results) == len(documents)
    for document in documents:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(document["text"])
        )
        matches = [
            (start, label)
            for phrase, label in jobs.LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        row = results[document["doc_id"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
        assert (row["score"] > 0) <= ("license" in words)
    return results


def test_labels_only_documents_with_license_phrases(spark, corpus):
    assert_phrases_are_found(spark, corpus)


def test_phrase_matching_ignores_case_and_punctuation(spark, tmp_path):
    texts = [
        "CC-BY cc cc_by. All\nRights... RESERVED",
        "écc by, cc\xa0by, general public",
        "This is under the GNU General Public License, version 3. Released under the MIT License.",
    ]
    results = assert_phrases_are_found(
        spark, write_documents(tmp_path, make_documents(texts))
    )
    assert [results[n]["labels"] for n in range(3)] == [
        "cc-by,reserved",
        "",
        "gpl,gpl-3.0,mit",
    ]


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 7)} {template} {generate_text(2, 7)}"
        for _, template in NOTICES
    ]
    results = collect_by_id(
        scan_licenses(create_documents_df(spark, make_documents(texts)), {})
    )
    for doc_id, (label, _) in enumerate(NOTICES):
        end = results[doc_id]["n_words"] - 7
        assert results[doc_id]["matches"] == [
            {"start": 7, "end": end, "label": label, "score": 1}
        ]


def test_tolerates_edits_but_rejects_scattered_or_reordered_fragments(spark, any_size):
    template = generate_text("license", 60)
    first, second, third = (
        " ".join(template.split()[start : start + 20]) for start in (0, 20, 40)
    )
    texts = [
        f"{first} {generate_text(1, 5)} {second} {third[12:]}",
        f"{first} {generate_text(2, 50)} {second} {generate_text(3, 50)} {third}",
        f"{third} {second} {first}",
        f"{template} " * 500,
    ]
    results = collect_by_id(
        scan_licenses(
            create_documents_df(spark, make_documents(texts)), {}, [("own", template)]
        )
    )
    assert results[0]["matches"] == [
        {"start": 0, "end": 63, "label": "own", "score": pytest.approx(58 / 63)}
    ]
    assert results[1]["matches"] == results[2]["matches"] == []
    assert [match["start"] for match in results[3]["matches"]] == list(
        range(0, 30_000, 60)
    )


def test_matches_despite_repeated_fragments_and_scores_only_in_order_words(spark):
    template_words = generate_text("license", 40).split()
    swapped = [template_words[i ^ 4] for i in range(40)]
    texts = [
        template_words + template_words[-3:] * 20_000,
        swapped,
        swapped[:8] + template_words[8:],
    ]
    documents_df = create_documents_df(spark, make_documents(map(" ".join, texts)))
    results = collect_by_id(
        scan_licenses(documents_df, {}, [("own", " ".join(template_words))])
    )
    assert results[0]["matches"] == [
        {"start": 0, "end": 40, "label": "own", "score": 1}
    ]
    assert results[1]["matches"] == []
    assert [match["score"] for match in results[2]["matches"]] == [36 / 40]


def test_long_template_score_is_fraction_of_unedited_words(spark):
    template_words = [f"w{n}" for n in range(3000)]
    rng = random.Random(0)
    texts = [list(template_words) for _ in range(10)]
    for words in texts:
        for start in range(2950, 0, -50):
            words[start : start + rng.randrange(6)] = ["new"] * rng.randrange(6)
    documents_df = create_documents_df(spark, make_documents(map(" ".join, texts)))
    results = collect_by_id(
        scan_licenses(documents_df, {}, [("own", " ".join(template_words))])
    )
    for n, words in enumerate(texts):
        score = (len(words) - words.count("new")) / max(len(words), 3000)
        assert [tuple(m.values()) for m in results[n]["matches"]] == [
            (0, len(words), "own", score)
        ]


def test_matches_duplicate_and_null_id_rows_independently(spark, any_size):
    notice = "Released under the MIT License"
    rows = [(1, notice), (1, notice), (1, "no notice"), (None, notice), (None, None)]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [make_document(*row) for row in rows])
    )
    results = records(scan_licenses(documents_df, jobs.LICENSE_PHRASES))
    assert len(results) == 5
    assert all(len(row["matches"]) == (row["text"] == notice) for row in results)
    assert {(row["hash"], row["place"]) for row in results} == {("mine", "mine")}
