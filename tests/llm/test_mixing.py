from collections import Counter, defaultdict

import pytest

from cartmill.llm import jobs, mixing
from tests.compare import records
from tests.llm.corpus import (
    collect_by_id,
    make_documents_with_invalid_ids,
    make_document,
    create_documents_df,
    read_documents,
    with_clashing_columns,
    split_words,
)


def compute_water_filling_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def build_mix_plan(spark, documents_df, weights, **options):
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight int"
    )
    return mixing.plan_mix(mixing.document_sizes(documents_df), weights_df, **options)


def test_each_source_is_within_half_a_document_of_target_size(spark, corpus):
    documents = read_documents(corpus)
    results = collect_by_id(jobs.source_mixing(spark, corpus))
    assert len(results) == len(documents)
    rows_by_source = defaultdict(list)
    for document in documents:
        assert results[document["doc_id"]]["size"] == len(split_words(document["text"]))
        rows_by_source[document["source"]].append(results[document["doc_id"]])

    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_water_filling_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in rows)
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
        deviation = abs(sum(row["taken"] for row in rows) - target)
        assert deviation <= max(row["size"] for row in rows) / 2


def test_redistributed_excess_can_cap_another_source(spark):
    counts = {"a": 1, "b": 12, "c": 87}
    sources = [source for source, count in counts.items() for _ in range(count)]
    documents_df = create_documents_df(
        spark, [make_document(n, "word", source) for n, source in enumerate(sources)]
    )
    mix_df = mixing.sample_mix(
        documents_df, build_mix_plan(spark, documents_df, {"a": 1, "b": 1, "c": 1})
    )
    assert Counter(row["source"] for row in records(mix_df)) == {
        "a": 3,
        "b": 36,
        "c": 61,
    }


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_doc_ids(num_partitions, seed):
        documents_df = create_documents_df(
            spark, [make_document(n, "word") for n in range(60)], num_partitions
        )
        plan = build_mix_plan(
            spark, documents_df, {"web": 1}, total_share=0.5, seed=seed
        )
        return set(collect_by_id(mixing.sample_mix(documents_df, plan)))

    assert (
        sample_doc_ids(1, seed=1)
        == sample_doc_ids(7, seed=1)
        != sample_doc_ids(7, seed=2)
    )


def test_preserves_columns_of_invalid_id_rows_and_excludes_unweighted_sources(
    spark, any_size
):
    rows = [*make_documents_with_invalid_ids(), make_document(9, "unwanted", "spam")]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    mix_df = mixing.sample_mix(
        documents_df, build_mix_plan(spark, documents_df, {"web": 1}, total_share=10)
    )
    assert Counter(mix_df.collect()) == Counter(
        documents_df.where("source = 'web'").collect() * 3
    )
