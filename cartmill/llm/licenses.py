"""Fuzzy matching of license text in documents using k-gram diagonal voting."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartmill.llm.corpus import (
    ROW_KEY,
    restore_columns,
    row_key,
    stash_columns,
    valid_utf8_text,
    join_annotations,
)
from cartmill.llm.expressions import (
    ascii_lower,
    bind,
    count_covered_positions,
    extract_words,
)
from cartmill.llm.license_notices import NOTICES
from cartmill.operators.joins import join_lookup
from cartmill.storage.scratch import materialize

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[a-z0-9\x80-\x{10FFFF}]++"
_BAND_KEY = (*ROW_KEY, "template", "label", "length", "band")


@dataclass(frozen=True)
class MatchRules:
    # Words per hashed k-gram, which is also the minimum template length.
    gram_words: int = 3
    # Largest insertion or deletion, in words, across which diagonals are merged. Also capped at a
    # quarter of the template length.
    max_shift: int = 12
    # Minimum fraction of words that must align, in both the template and the matched span.
    min_score: float = 0.75
    # Shorter templates require an exact match, since changing one word can name another license.
    min_words_to_edit: int = 12


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str],
    templates: Sequence[tuple[str, str]] = NOTICES,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Add `n_words`, exact phrase `mentions`, and license template `matches` to each document.

    `phrases` maps lowercase phrases to labels; each mention has a `start` and a `label`.
    `templates` holds (label, text) pairs; each match has a `start`, `end`, `label` and a `score`
    from 0 to 1. Positions are zero-based word offsets. Case and punctuation are ignored.

    Each k-gram shared by a document and a template votes for a diagonal: its document position
    minus its template position. An exact copy puts all votes on one diagonal, and each insertion
    or deletion shifts later votes to a nearby one. Each band of neighbouring diagonals is then
    verified by aligning its words with the template, and produces at most one match.

    Null text is treated as empty. Rows with null or duplicate IDs are all returned. Input columns
    are preserved unless their names collide with an output column.
    """
    keyed_docs = stash_columns(documents, **row_key("text"), text=valid_utf8_text())
    exploded = posexplode(
        lit([list(pair) for pair in templates]).cast("array<array<string>>")
    )
    templates_df = documents.sparkSession.range(0, 1, 1, 1).select(
        exploded.alias("template", "pair")
    )
    templates_df = templates_df.withColumns(
        {"label": col("pair")[0], "text": col("pair")[1]}
    )
    bands = _assign_bands(
        _group_by_diagonal(_match_kgrams(keyed_docs, templates_df, rules.gram_words)),
        rules,
    )
    spans = _verified_spans(_shared_runs(bands, rules.gram_words), rules)
    matches = spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("match")).alias("matches")
    )

    def summarize_words(words: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            _find_mentions(words, phrases).alias("mentions"),
        )

    annotated = keyed_docs.withColumn(
        "facts", bind(_words(col("text")), summarize_words)
    )
    return restore_columns(
        join_annotations(annotated, materialize(matches)),
        documents,
        n_words=col("facts.n_words").cast("long"),
        mentions=col("facts.mentions"),
        matches=coalesce("matches", array()),
    )


def _match_kgrams(
    documents: DataFrame, templates: DataFrame, gram_words: int
) -> DataFrame:
    """Return every pair of document and template positions where the same k-gram starts."""

    def explode_kgrams(texts: DataFrame, *keep_cols: Column | str) -> DataFrame:
        n_grams = greatest(size("words") - gram_words + 1, lit(0))
        shifted = [
            F.slice("words", 1 + offset, n_grams) for offset in range(gram_words)
        ]
        exploded = posexplode(arrays_zip(*shifted)).alias("place", "gram")
        kgrams = texts.withColumn("words", _words(col("text"))).select(
            *keep_cols, exploded
        )
        return kgrams.withColumn("hash", xxhash64("gram"))

    index = explode_kgrams(
        templates, "template", "label", size("words").alias("length")
    )
    index = index.withColumnsRenamed(
        {"place": "template_place", "gram": "template_gram"}
    )
    is_same_gram = col("gram") == col("template_gram")
    return join_lookup(
        explode_kgrams(documents, *ROW_KEY),
        materialize(index),
        "hash",
        "inner",
        condition=is_same_gram,
    )


def _group_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal. Each set is bounded by the template's word count."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    return votes.groupBy(*ROW_KEY, "template", "label", "length", diagonal).agg(
        collect_set("template_place").alias("votes")
    )


def _assign_bands(diagonals: DataFrame, rules: MatchRules) -> DataFrame:
    """Group neighbouring diagonals into a `band`, dropping bands with too few words to match."""
    window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window)
    is_new_band = shift > least(lit(rules.max_shift), col("length") / 4)
    coverage = F.sum(count_covered_positions(col("votes"), rules.gram_words)).over(
        Window.partitionBy(*_BAND_KEY)
    )
    return (
        diagonals.withColumn("is_far", is_new_band)
        .withColumn("band", count_if("is_far").over(window))
        .withColumn("voted", coverage)
        .where(col("voted") / col("length") >= _required_score(rules))
    )


def _shared_runs(bands: DataFrame, gram_words: int) -> DataFrame:
    """Find runs of matching words, with template offset `word` and document `start` and `end`.

    Each template word is assigned only to its diagonal with the most votes. This bounds the runs
    per band by the template length, however often the document repeats parts of the template.
    """
    covered = flatten(
        transform("votes", lambda start: sequence(start, start + gram_words - 1))
    )
    weighted = bands.withColumn("strength", struct(size("votes"), -col("diagonal")))
    aligned_words = (
        weighted.withColumn("word", explode(array_distinct(covered)))
        .groupBy(*_BAND_KEY, "word")
        .agg(max_by("diagonal", "strength").alias("diagonal"))
    )
    diagonal_window = Window.partitionBy(*_BAND_KEY, "diagonal").orderBy("word")
    doc_pos = col("word") + col("diagonal")
    return (
        aligned_words.withColumn(
            "run", col("word") - row_number().over(diagonal_window)
        )
        .groupBy(*_BAND_KEY, "diagonal", "run")
        .agg(
            F.min("word").alias("word"),
            F.min(doc_pos).alias("start"),
            F.max(doc_pos + 1).alias("end"),
        )
    )


def _verified_spans(runs: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each band's best order-preserving chain of runs, if it meets the score threshold."""

    def extend_chains(chains: Column, run: Column) -> Column:
        def make_chain(n_matched: Column, start: Column) -> Column:
            return struct(
                n_matched.alias("common"), start.alias("start"), run["end"].alias("end")
            )

        def append_run(prev_chain: Column) -> Column:
            gain = run["end"] - greatest(run["start"], prev_chain["end"])
            return when(
                gain > 0, make_chain(prev_chain["common"] + gain, prev_chain["start"])
            )

        new_chain = make_chain(run["end"] - run["start"], run["start"])
        best = greatest(new_chain, array_max(transform(chains, append_run)))
        return array_append(chains, best)

    def score_chain(chain: Column) -> Column:
        score = chain["common"] / greatest("length", chain["end"] - chain["start"])
        return struct(score.alias("score"), chain.alias("chain"))

    sorted_runs = sort_array(collect_list(struct("word", "start", "end")))
    empty_chains = array().cast("array<struct<common: int, start: int, end: int>>")
    best = array_max(
        transform(aggregate(sorted_runs, empty_chains, extend_chains), score_chain)
    )
    match = struct("best.chain.start", "best.chain.end", "label", "best.score")
    return (
        runs.groupBy(*_BAND_KEY)
        .agg(best.alias("best"))
        .where(col("best.score") >= _required_score(rules))
        .select(*ROW_KEY, match.alias("match"))
    )


def _required_score(rules: MatchRules) -> Column:
    return when(col("length") < rules.min_words_to_edit, 1.0).otherwise(rules.min_score)


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Find all exact phrase matches, including overlapping ones, sorted by start position."""

    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            conditions = (
                get(words, start + offset) == word for offset, word in enumerate(phrase)
            )
            mention = struct(start.alias("start"), lit(label).alias("label"))
            return when(reduce(operator.and_, conditions), mention)

        candidates = when(array_contains(words, phrase[0]), words).otherwise(array())
        return array_compact(transform(candidates, match_at))

    empty_mentions = array().cast("array<struct<start: int, label: string>>")
    phrase_mentions = (
        find_phrase(phrase.split(), label) for phrase, label in phrases.items()
    )
    return sort_array(concat(empty_mentions, *phrase_mentions))


def _words(text: Column) -> Column:
    return extract_words(bind(text, ascii_lower), _WORD)
