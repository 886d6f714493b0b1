"""Quality rules: per-text metrics and removal of boilerplate lines repeated across a host."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartmill.llm.corpus import restore_columns, stash_columns, valid_utf8_text
from cartmill.llm.expressions import (
    WORD,
    array_sum,
    bind,
    count_covered_positions,
    is_in_sorted,
    sliding_windows,
    extract_words,
)
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys
from cartmill.storage.scratch import materialize, materialized

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = "[#*$%&|<>]"
_TEXT_KEY = ["host", "text_hash"]
_LINE_KEY = ["host", "line"]


@dataclass(frozen=True)
class QualityRules:
    # A text fails the base checks if it has fewer words than this, or if more than this percentage
    # of its words are in windows that repeat within the text.
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    # A line is boilerplate if it exceeds both this count and this share of a host's documents.
    max_line_documents: int = 10
    max_line_share: float = 0.01
    # A document is rejected if line removal leaves less than this share of its words, or fewer
    # than `min_words`.
    min_share_left: float = 0.25
    # A line in more documents than this is widespread: boilerplate regardless of its share.
    widespread_documents: int = 100

    def __post_init__(self) -> None:
        if self.max_line_share <= 0:
            raise ValueError(
                "max_line_share must be positive: it bounds each host's boilerplate"
            )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Strip each host's boilerplate lines from `text` and evaluate the quality rules.

    Line comparison ignores case, whitespace and numeric values. Documents with identical text
    count once, since duplicates are left to deduplication and must not all be rejected here.
    Likewise, a widespread line below the share threshold may be the main content of a group of
    near duplicates: if removing it would reject most of its documents, one of them keeps it.

    Adds the `METRICS` of the original text, `base_failed`, `n_removed_lines`, `n_removed_words`
    and `kept`, overwriting columns with those names and preserving all others. A null host is
    treated as a regular host. A null text becomes empty and fails. Rows with null or duplicate ids
    are all evaluated and returned.
    """
    rows = stash_columns(documents, host=xxhash64(host), text=valid_utf8_text())
    rows = rows.withColumn("text_hash", xxhash64("text"))
    boilerplate, widespread = _repeated_lines(rows, rules)
    hot_hosts = HotKeys(rows, "host")
    hot_texts = HotKeys(rows, _TEXT_KEY)

    def evaluate(lines: DataFrame, how: str) -> DataFrame:
        lines_by_text = materialize(
            lines.groupBy(_TEXT_KEY).agg(collect_set("line").alias("widespread"))
        )
        joined = join_lookup(rows, lines_by_text, hot_texts, how)
        return _evaluate_quality(join_lookup(joined, boilerplate, hot_hosts), rules)

    return restore_columns(
        evaluate(
            _exclude_exempt_texts(widespread, evaluate(widespread, "inner")), "left"
        ),
        documents,
        *METRICS,
        "n_removed_lines",
        "n_removed_words",
        "base_failed",
        "kept",
        text=_without_lines(col("text"), col("removed.number")),
    )


def _evaluate_quality(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute text metrics and evaluate each text minus `boilerplate` and `widespread` lines."""
    # A generator ensures the text is parsed once, even if the caller then filters on the results.
    measured = rows.select(
        "*", inline(array(_measure_text(col("text"), rules.repeat_window)))
    )
    hashes = concat(
        *(nvl(col(name), array()) for name in ("boilerplate", "widespread"))
    )
    removed = _filter_lines_by_hash(col("lines"), hashes)
    with_removed = measured.withColumn("removed", explode(array(removed))).withColumns(
        {
            "n_removed_lines": size("removed").cast("long"),
            "n_removed_words": array_sum(col("removed.words")),
        }
    )

    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = (n_remaining < rules.min_words) | (
        n_remaining < rules.min_share_left * n_words
    )
    return with_removed.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_too_short}
    )


def _exclude_exempt_texts(occurrences: DataFrame, dry_run: DataFrame) -> DataFrame:
    """Return the line `occurrences` to remove, given a `dry_run` that removed all of them.

    A line counts as main content if the dry run rejected most of its texts that pass the base
    checks. Of those passing, the text with the most words is exempt and keeps all such lines.
    """
    results = (
        dry_run.where(~col("base_failed"))
        .select(*_TEXT_KEY, "n_words", "kept")
        .distinct()
    )
    with materialized(results) as base_passed:
        content_lines = materialize(
            join_lookup(occurrences, base_passed, _TEXT_KEY, "inner")
            .groupBy(_LINE_KEY)
            .agg(
                avg(col("kept").cast("int")).alias("share_kept"),
                F.max(struct("n_words", "text_hash"))["text_hash"].alias("text_hash"),
            )
            .where(col("share_kept") < 0.5)
        )
    candidates = join_lookup(
        occurrences, content_lines.select(_TEXT_KEY), _TEXT_KEY, "left_semi"
    )
    exempt = materialize(
        join_lookup(candidates, content_lines.select(_LINE_KEY), _LINE_KEY, "left_semi")
    )
    return occurrences.join(exempt, occurrences.columns, "left_anti")


def _line_hashes(text: Column) -> Column:
    """Return the hash of each normalised line, or null for a line without words."""
    stripped = reduce(
        lambda acc, char: replace(acc, lit(char)), " \t\v\f\r", lower(text)
    )
    lines = split(regexp_replace(stripped, "[0-9]++", "0"), "\n")
    return transform(lines, lambda line: when(line != "", xxhash64(line)))


def _repeated_lines(
    rows: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame]:
    """Return per-host arrays of lines above both limits, and occurrences of other widespread lines.

    Each line in an array appears in over `max_line_share` of the host's documents, so at 1% the
    array size is at most 100 times the host's average lines per document. Widespread lines have no
    such bound, so they are joined instead.
    """
    hashes = array_distinct(array_compact(_line_hashes(col("text"))))
    with materialized(
        rows.select(*_TEXT_KEY, explode(hashes).alias("line"))
    ) as occurrences:
        doc_count = count_distinct("text_hash")
        host_counts = occurrences.groupBy("host").agg(doc_count.alias("host_documents"))
        line_counts = occurrences.groupBy(_LINE_KEY).agg(doc_count.alias("documents"))
        frequent = materialize(
            line_counts.where(col("documents") > rules.max_line_documents)
        )
        frequent = materialize(join_lookup(frequent, host_counts, "host", "inner"))
        exceeds_share = col("documents") > rules.max_line_share * col("host_documents")
        boilerplate = (
            frequent.where(exceeds_share).groupBy("host").agg(collect_list("line"))
        )
        is_widespread = ~exceeds_share & (col("documents") > rules.widespread_documents)
        widespread = materialize(frequent.where(is_widespread).select(_LINE_KEY))
        return (
            materialize(boilerplate.toDF("host", "boilerplate")),
            materialize(join_lookup(occurrences, widespread, _LINE_KEY, "left_semi")),
        )


def _filter_lines_by_hash(lines: Column, hashes: Column) -> Column:
    """Return the lines whose hash is in `hashes`."""

    def filter_lines(sorted_hashes: Column) -> Column:
        return F.filter(lines, lambda line: is_in_sorted(line["hash"], sorted_hashes))

    return bind(sort_array(array_intersect(hashes, lines["hash"])), filter_lines)


def _without_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return when(size(line_numbers) == 0, text).otherwise(
        bind(split(text, "\n"), join_remaining)
    )


def _measure_text(text: Column, repeat_window: int) -> Column:
    """Return a struct of the text's `METRICS` and `lines` (each with `number`, `hash`, `words`)."""
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words_by_line: Column, words: Column) -> Column:
        def build_line_struct(digest: Column, index: Column) -> Column:
            n_words = size(words_by_line[index])
            return struct(
                index.alias("number"), digest.alias("hash"), n_words.alias("words")
            )

        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL)),
            bind(nonblank_lines, _count_duplicates),
            _count_repeated_words(words, repeat_window),
        )
        return struct(
            *(value.cast("long").alias(name) for name, value in zip(METRICS, values)),
            transform(_line_hashes(text), build_line_struct).alias("lines"),
        )

    return bind(
        transform(split(text, "\n"), lambda line: extract_words(line)),
        lambda by_line: bind(
            flatten(by_line), lambda words: compute_metrics(by_line, words)
        ),
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by repeated windows. A hash pre-check skips texts with no repeats."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            previous, following = (
                get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == previous) | (entry["window"] == following)

        return F.filter(sorted_windows, has_duplicate)["start"]

    windows = transform(
        sliding_windows(words, window_size),
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    may_repeat = (
        bind(sliding_windows(words, window_size, xxhash64), _count_duplicates) > 0
    )
    n_covered = count_covered_positions(
        bind(sort_array(windows), find_repeated_starts), window_size
    )
    return when(may_repeat, n_covered).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))
