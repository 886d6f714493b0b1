"""Redact PII and the terms from which it can be inferred (Sánchez and Batet, 2016)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_union,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    mode,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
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
    select_texts,
    valid_utf8_text,
    join_annotations,
)
from cartmill.llm.expressions import array_sum, bind, sliding_windows, extract_words
from cartmill.llm.spans import (
    SubstringFn,
    blank_spans,
    find_spans,
    replace_spans,
    with_substring_fn,
)
from cartmill.operators.joins import join_lookup
from cartmill.operators.skew import HotKeys, is_broadcastable
from cartmill.storage.scratch import materialize, materialized

_TERM = r"[\p{L}\p{N}]++"
_PHRASE_TERMS = 3
_SPANS_TYPE = (
    "array<struct<start: int, order: int, end: int, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class DisclosureRules:
    # A term reveals an entity if their pointwise mutual information (PMI) is at least this fraction
    # of the entity's information content. At 1, the term never occurs without the entity.
    threshold: float = 0.8
    # Size of the context window on each side of a mention, in characters.
    context_chars: int = 100
    # Minimum number of distinct texts in which a term and an entity must co-occur, at any distance.
    # Near-duplicates count as distinct only if the term appears in different context windows.
    min_contexts: int = 2
    # A revealing term is truncated to a stem of this length, or removed if the stem also reveals.
    stem_chars: int = 3


@dataclass(frozen=True)
class _Identifier:
    # Possessive quantifiers and lookbehinds keep matching linear and avoid deep regex recursion.
    pattern: str
    # A cheap prefilter regex. Text that does not match it cannot match `pattern`.
    hint: str
    is_valid: Callable[[Column], Column]
    # Normalizes a match so that mentions of the same entity compare equal.
    canonical: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    passes_luhn = (
        array_sum(transform(reverse(extract_words(value, "[0-9]")), luhn_term)) % 10
        == 0
    )
    return length(_digits(value)).between(12, 19) & passes_luhn


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IDENTIFIERS = {
    "email": _Identifier(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@[A-Za-z0-9-]",
        is_valid=isnotnull,
        canonical=lower,
    ),
    "ip": _Identifier(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]",
        is_valid=lambda value: value.rlike(rf"^{_OCTET}(?>\.{_OCTET}(?![0-9])){{3}}"),
        canonical=lower,
    ),
    "card": _Identifier(
        "[0-9](?:[ -]?+[0-9])++", hint="[0-9]", is_valid=_is_card, canonical=_digits
    ),
    "phone": _Identifier(
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        is_valid=lambda value: length(_digits(value)).between(9, 15),
        canonical=_digits,
    ),
}


def sanitise(
    documents: DataFrame, rules: DisclosureRules = DisclosureRules()
) -> DataFrame:
    """Redact PII in `text`, along with the terms from which it could be inferred.

    The protected entities are emails, IP addresses, card numbers and phone numbers. A term's
    disclosure risk is estimated from the document frequencies of the term, the entity and both
    together. Revealing terms are redacted in every document, including those with no identifier.

    Adds the replaced `spans`, sorted by start offset. Their `kind` is the identifier type, or
    `generalised` or `removed` for a term. All other columns are preserved. Null text becomes an
    empty string. Ids may be duplicated or null; each row counts as a document and is returned.
    """
    text = col("text")
    keyed_docs = stash_columns(documents, text=valid_utf8_text(), **row_key("text"))
    # Materialize only documents with an identifier, so their row ids stay stable across task
    # retries. The others are re-read from the input each time.
    masked_docs = _mask_identifiers(keyed_docs, rules.stem_chars).where(
        size("found") > 0
    )
    with materialized(
        masked_docs.withColumn("row", monotonically_increasing_id())
    ) as pii_docs:
        with materialized(_extract_mentions(pii_docs, rules.context_chars)) as mentions:
            revealing_forms = materialize(
                _revealing_forms(select_texts(documents), pii_docs, mentions, rules)
            )
        term_spans = materialize(
            _term_spans(keyed_docs, pii_docs, revealing_forms, rules.stem_chars)
        )

    empty_spans = array().cast(_SPANS_TYPE)
    identifier_spans = transform("found", lambda span: span.dropFields("entity"))
    spans = sort_array(concat(identifier_spans, coalesce("terms", empty_spans)))
    with_identifiers = keyed_docs.withColumn("found", find_identifiers(text))
    annotated = join_annotations(with_identifiers, term_spans).withColumn(
        "spans", spans
    )
    redacted_text = replace_spans(text, col("spans"), lambda span: span["replacement"])
    return restore_columns(annotated, documents, "spans", text=redacted_text)


def find_identifiers(text: Column) -> Column:
    """Return the spans of all `IDENTIFIERS` with their `entity` hash, sorted by start, then kind.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped entirely.
    """

    def find_by_kind(text: Column, order: int, kind: str) -> Column:
        identifier = IDENTIFIERS[kind]
        prefiltered = when(text.rlike(identifier.hint), text).otherwise("")
        matches = bind(prefiltered, lambda bound: find_spans(bound, identifier.pattern))
        return transform(
            F.filter(matches, lambda match: identifier.is_valid(match["value"])),
            lambda match: _span(
                match, order, lit(kind), lit(f"[{kind.upper()}]")
            ).withField(
                "entity", xxhash64(lit(kind), identifier.canonical(match["value"]))
            ),
        )

    def find_all_kinds(text: Column) -> Column:
        return concat(
            *(
                find_by_kind(text, *indexed_kind)
                for indexed_kind in enumerate(IDENTIFIERS)
            )
        )

    return sort_array(bind(text, find_all_kinds))


def _mask_identifiers(keyed_docs: DataFrame, stem_chars: int) -> DataFrame:
    """Return each row's key, the identifiers `found` in it, and its `text` with them blanked out.

    Masking can split a word, so `offcuts` lists the forms that appear only in the masked text.
    """
    text, masked = col("text"), col("masked")
    with_identifiers = keyed_docs.withColumn("found", find_identifiers(text))
    fragments = array_except(
        *(_forms(extract_words(t, _TERM), stem_chars) for t in (masked, text))
    )
    return with_identifiers.withColumn(
        "masked", blank_spans(text, col("found"))
    ).select(*ROW_KEY, "found", masked.alias("text"), fragments.alias("offcuts"))


def _extract_mentions(pii_docs: DataFrame, context_chars: int) -> DataFrame:
    """Return each mention's `row`, `entity` and the complete terms in its `context` window."""
    padding = lit(" " * (context_chars + 1))

    def build_mention(substring: SubstringFn, span: Column) -> Column:
        # Read one extra character on each side to detect terms truncated at the window boundary.
        window = substring(span["start"], span["end"] + 2 * (context_chars + 1))
        whole_terms = extract_words(window, rf"(?<=[^\p{{L}}\p{{N}}]){_TERM}(?!\z)")
        return struct(span["entity"].alias("entity"), whole_terms.alias("context"))

    mentions = with_substring_fn(
        concat(padding, "text", padding),
        lambda substring: transform(
            "found", lambda span: build_mention(substring, span)
        ),
    )
    return pii_docs.select("row", inline(mentions))


def _revealing_forms(
    texts: DataFrame, pii_docs: DataFrame, mentions: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return each `form` (term or stem) that meets the disclosure threshold for any entity."""
    # Entities that occur in exactly the same documents are grouped into a cohort and counted once.
    entities = materialize(
        mentions.select("entity", "row")
        .distinct()
        .groupBy("entity")
        .agg(count("*").alias("with_entity"), bit_xor(xxhash64("row")).alias("cohort"))
        .where(col("with_entity") >= rules.min_contexts)
    )
    cohort_mentions = join_lookup(mentions, entities, "entity", "inner")
    cohort_key = ["cohort", "with_entity"]
    doc_terms = pii_docs.select("row", extract_words(col("text"), _TERM).alias("terms"))

    def explode_forms(terms_column: str) -> Column:
        return explode(_forms(col(terms_column), rules.stem_chars)).alias("form")

    with materialized(
        cohort_mentions.select(*cohort_key, "row").distinct().join(doc_terms, "row")
    ) as cohort_docs:
        context_hash = xxhash64("context").alias("passage")
        context_forms = cohort_mentions.select(
            *cohort_key, "row", explode_forms("context"), context_hash
        )
        doc_forms = _with_near_duplicate_group(cohort_docs).select(
            *cohort_key, "row", explode_forms("terms"), "family"
        )
        num_contexts = greatest(count_distinct("passage"), count_distinct("family"))
        cooccurrences = materialize(
            context_forms.unionByName(doc_forms, allowMissingColumns=True)
            .groupBy(*cohort_key, "form", "row")
            .agg(F.min("passage").alias("passage"), F.min("family").alias("family"))
            .groupBy(*cohort_key, "form")
            .agg(count("*").alias("with_both"), num_contexts.alias("contexts"))
            .where(col("contexts") >= rules.min_contexts)
        )
    candidate_forms = materialize(cooccurrences.select("form").distinct())
    frequencies = join_lookup(
        cooccurrences,
        _document_frequencies(texts, pii_docs, candidate_forms, rules.stem_chars),
        HotKeys(cooccurrences, "form"),
        "inner",
    )
    information_content = log(lit(texts.count()) / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_form"))
    is_revealing = (information_content > 0) & (
        pmi >= rules.threshold * information_content
    )
    return frequencies.where(is_revealing).select("form").distinct()


def _with_near_duplicate_group(cohort_docs: DataFrame) -> DataFrame:
    """Add a `family` group id shared by near-duplicate documents within a cohort.

    Each shingle maps to the smallest hash among the documents that contain it. A document's group
    id is the most frequent of these hashes across its shingles.
    """
    doc_hash = xxhash64("terms")
    shingle_hashes = array_distinct(
        sliding_windows(col("terms"), _PHRASE_TERMS, xxhash64)
    )
    shingles = cohort_docs.withColumn("own", doc_hash).select(
        "cohort", "row", "own", explode(shingle_hashes).alias("phrase")
    )
    min_doc_hashes = shingles.groupBy("cohort", "phrase").agg(
        F.min("own").alias("first")
    )
    groups = (
        join_lookup(
            shingles, materialize(min_doc_hashes), ["cohort", "phrase"], "inner"
        )
        .groupBy("cohort", "row")
        .agg(mode("first", deterministic=True).alias("family"))
    )
    joined = cohort_docs.join(groups, ["cohort", "row"], "left")
    return joined.withColumn("family", coalesce("family", doc_hash))


def _document_frequencies(
    texts: DataFrame, pii_docs: DataFrame, candidate_forms: DataFrame, stem_chars: int
) -> DataFrame:
    """Return corpus-wide document frequencies for at least the forms in `candidate_forms`."""
    terms = extract_words(col("text"), _TERM)
    forms = texts.select(explode(_forms(terms, stem_chars)).alias("form"))
    # Fragments left by masking count towards co-occurrence, so they must count as occurrences too.
    forms = forms.union(pii_docs.select(explode("offcuts")))
    if is_broadcastable(candidate_forms):
        forms = forms.join(broadcast(candidate_forms), "form", "left_semi")
    return forms.groupBy("form").agg(count("*").alias("with_form"))


def _term_spans(
    keyed_docs: DataFrame,
    pii_docs: DataFrame,
    revealing_forms: DataFrame,
    stem_chars: int,
) -> DataFrame:
    """Return the spans of the revealing `terms` for each `ROW_KEY` that has any."""
    text = col("text")
    form = col("form")
    stem = col("stem")
    revealing_stems = revealing_forms.select(
        form.alias("stem"), lit(True).alias("stem_reveals")
    )
    stemmed = revealing_forms.withColumn("stem", _stem(form, stem_chars))
    can_generalise = isnull("stem_reveals") & (length(form) > stem_chars)
    replacements = join_lookup(stemmed, revealing_stems, "stem").select(
        form,
        when(can_generalise, "generalised").otherwise("removed").alias("kind"),
        when(can_generalise, stem).otherwise("[REMOVED]").alias("replacement"),
    )
    replacements = materialize(replacements)
    # Finding offsets costs far more than extracting terms, so filter to rows with a match first.
    doc_terms = keyed_docs.withColumn(
        "term", explode(array_distinct(extract_words(text, _TERM)))
    )
    forms = doc_terms.select("row_id", lower("term").alias("form"))
    forms = forms.union(pii_docs.select("row_id", explode("offcuts")))
    matched_ids = (
        join_lookup(forms, replacements, "form", "left_semi")
        .select("row_id")
        .distinct()
    )
    matched_docs = _mask_identifiers(
        join_lookup(keyed_docs, materialize(matched_ids), "row_id", "left_semi"),
        stem_chars,
    )
    terms = matched_docs.select(
        *ROW_KEY, explode(find_spans(text, _TERM)).alias("match")
    )
    matched_terms = join_lookup(
        terms.withColumn("form", lower("match.value")), replacements, "form", "inner"
    )
    span = _span(col("match"), len(IDENTIFIERS), col("kind"), col("replacement"))
    return matched_terms.groupBy(*ROW_KEY).agg(collect_set(span).alias("terms"))


def _forms(terms: Column, stem_chars: int) -> Column:
    """Return the distinct lowercase terms and their stems."""
    return bind(
        transform(array_distinct(terms), lower),
        lambda lowered: array_union(
            lowered, transform(lowered, lambda term: _stem(term, stem_chars))
        ),
    )


def _stem(term: Column, stem_chars: int) -> Column:
    return concat(F.substring(term, 1, stem_chars), lit("…"))


def _span(match: Column, order: int, kind: Column, replacement: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(order).alias("order"),
        match["end"].alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )
