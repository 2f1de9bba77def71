"""Detect and redact personal data (PII) and the terms that disclose it, using only Spark SQL expressions.

The protected *entities* are the e-mail addresses, IP addresses, card numbers and phone numbers in
the corpus. Masking them is not enough if a surname or street name occurs almost exclusively with one
of them. Following Sánchez and Batet ("C-sanitized", 2016), a term t discloses the fraction

    PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

of the information content of an entity e. Probabilities are relative document frequencies: p(e | t) is the
fraction of documents containing t that also contain e, at any distance. A term that reaches the disclosure
threshold for any entity is generalised or removed everywhere, including in documents without the entity.

Null and empty texts have no spans and are left unchanged. Duplicate rows count as copies. Every
pattern runs in time linear in the text length. For other edge cases see :mod:`legwork.llm.documents`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.functions.text import digits_only, is_ascii
from legwork.llm.documents import (
    DOCUMENT_KEY,
    apply_results,
    document_key,
    replace_text,
    text_or_empty,
    join_texts,
)
from legwork.operators.joins import lookup_join
from legwork.operators.rows import with_columns_evaluated_once
from legwork.workspace import stage, staged_result

TERM = "term"
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class EntityKind:
    """An entity type, detected as the leftmost matches of ``pattern`` that pass ``is_valid``.

    Only texts that match the ``hint`` prefilter are searched. Matches with the same ``identity`` are one entity.
    """

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _lower(text: Column) -> Column:
    """Convert text to lower case independently of the JVM locale."""
    return F.when(is_ascii(text), F.lower(text)).otherwise(
        F.lower(text.cast("string collate UNICODE")).cast("string")
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _passes_luhn(match: Column) -> Column:
    digits = digits_only(match)

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(digits).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(digits_only(match)).between(9, 15)


# The lookbehinds and possessive quantifiers prevent backtracking on long runs without changing the matches.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
BASE_KINDS = (
    EntityKind("email", _EMAIL, "@", F.isnotnull, _lower),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]++\.[0-9]",
        _is_ip_address,
        _lower,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){11}",
        _passes_luhn,
        digits_only,
    ),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number, digits_only
    ),
)


@dataclass(frozen=True)
class PrivacyPolicy:
    """The entity kinds to protect and the disclosure thresholds for terms.

    A term must co-occur with an entity in at least ``min_contexts`` contexts, so that a single occurrence
    and its duplicates do not count as evidence. A text contributes one context per distinct window around
    the entity, capped at the number of times the term occurs in it. Texts have the same contexts if they
    match in the ``context_chars`` code points on either side of the entity and the ``context_words`` words
    on either side of the term. These windows only deduplicate co-occurrences; the term may appear anywhere.
    Tables of disclosing terms, and of the keys of documents to re-read, are broadcast if they have at most
    ``max_broadcast_rows`` rows; larger ones use a shuffle join.
    """

    kinds: tuple[EntityKind, ...] = BASE_KINDS
    generalise_from: float = 0.95
    remove_from: float = 0.99
    context_chars: int = 60
    min_contexts: int = 2
    max_broadcast_rows: int = 500_000
    context_words: int = 10


def with_private_spans(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Add ``spans`` with ``kind``, ``start``, ``end`` and ``replacement``, sorted by start and then policy kind order.

    Offsets are zero-based code point positions, and ends are exclusive. Disclosing terms have the kind
    ``term``. Spans of different kinds may overlap.
    """

    def add_spans(df: DataFrame, result: Column) -> DataFrame:
        spans = F.transform(
            result.spans, lambda span: span.dropFields("rank", "covered")
        )
        return df.withColumn("spans", F.coalesce(spans, F.array()))

    return apply_results(docs, private_spans(docs, policy), add_spans)


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Replace entities with placeholders such as ``[EMAIL]``, and generalise or remove disclosing terms."""

    def redact(df: DataFrame, result: Column) -> DataFrame:
        text = text_or_empty()
        parts = F.transform(
            result.spans,
            lambda span: F.concat(
                F.substring(text, span.covered + 1, span.start - span.covered),
                span.replacement,
            ),
        )
        return replace_text(
            df,
            F.concat(
                F.array_join(parts, ""),
                F.substr(text, F.array_max(result.spans.end) + 1),
            ),
        )

    return apply_results(docs, private_spans(docs, policy), redact)


@staged_result
def private_spans(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the key and ``spans`` of each document with at least one span.

    A span's ``covered`` field is the maximum end offset of the preceding spans.
    """
    entities = stage(find_entities(docs, policy))
    terms = stage(
        compute_term_disclosure(docs, entities, policy, least=policy.generalise_from)
    )
    columns = *DOCUMENT_KEY, "start", "rank", "kind", "end", "replacement"
    spans = entities.select(*columns).union(
        _find_terms(docs, terms, policy).select(*columns)
    )

    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    spans = spans.where((F.col("kind") != TERM) | (F.col("end") > F.col("covered")))
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct(*spans.drop(*DOCUMENT_KEY).columns))
        ).alias("spans")
    )


def find_entities(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return one row per valid match, with its offsets, ``entity`` and ``context``."""
    candidate_patterns = [
        F.when(
            text_or_empty().rlike(kind.hint),
            F.struct(F.lit(rank).alias("rank"), F.lit(kind.pattern).alias("pattern")),
        )
        for rank, kind in enumerate(policy.kinds)
    ]
    texts = docs.select(
        *document_key(),
        text_or_empty().alias("text"),
        F.inline(F.array_compact(F.array(*candidate_patterns))),
    )

    def dispatch_by_kind(build_expr: Callable[[EntityKind], Column | str]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("rank") == rank, build_expr(kind))
                for rank, kind in enumerate(policy.kinds)
            )
        )

    match = F.col("match")
    valid_matches = _locate_matches(texts, policy.context_chars).where(
        dispatch_by_kind(lambda kind: kind.is_valid(match))
    )
    return valid_matches.withColumns(
        {
            "kind": dispatch_by_kind(lambda kind: kind.name),
            "entity": dispatch_by_kind(
                lambda kind: F.concat(F.lit(f"{kind.name}:"), kind.identity(match))
            ),
            "replacement": dispatch_by_kind(lambda kind: f"[{kind.name.upper()}]"),
        }
    )


def compute_term_disclosure(
    docs: DataFrame,
    entities: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    least: float = -math.inf,
) -> DataFrame:
    """Return each ``term`` with enough contexts whose maximum ``disclosure`` of ``entities`` is from ``least`` to 1.

    Co-occurrence is counted per document and cannot exceed the entity's document frequency, so terms
    that are too common to reach ``least`` even at that upper bound are pruned before pairs are generated.
    """
    # Add one to the document count so the information content stays positive for an entity in every document.
    information_content = F.log((docs.count() + 1) / F.col("holders"))
    # Allow one extra document so rounding cannot exclude a term exactly at the threshold.
    max_doc_frequency = F.col("holders") * F.exp((1 - least) * information_content) + 1
    is_rare = F.col("users") <= F.col("most_users")
    entity_docs = stage(
        _collect_entity_documents(entities, policy).withColumn(
            "most_users", max_doc_frequency
        )
    )

    doc_keys = stage(
        entity_docs.groupBy("text_hash").agg(
            F.min("id").alias("id"), F.max("most_users").alias("most_users")
        )
    )
    term_counts = _count_term_occurrences(
        _join_texts_by_key(doc_keys, docs, policy), policy.context_words
    )
    doc_frequencies = (
        docs.select(F.explode(_extract_terms(text_or_empty())).alias(TERM))
        .groupBy(TERM)
        .agg(F.count("*").alias("users"))
    )
    rare_terms = (
        lookup_join(stage(term_counts), stage(doc_frequencies), [TERM])
        .where(is_rare)
        .drop("most_users")
    )

    cooccurrences = rare_terms.join(entity_docs.hint("merge"), "text_hash").where(
        is_rare
    )
    pair_key = "entity", TERM, "holders", "users"
    by_context = cooccurrences.groupBy(*pair_key, "surroundings", "neighbours").agg(
        F.sum("copies").alias("copies"),
        F.max(F.least("contexts", "uses")).alias("contexts"),
    )
    pairs = by_context.groupBy(*pair_key).agg(
        F.sum("copies").alias("together"), F.sum("contexts").alias("contexts")
    )
    disclosure = 1 + F.log(F.col("together") / F.col("users")) / information_content
    disclosing_pairs = pairs.where(
        (F.col("contexts") >= policy.min_contexts) & (disclosure >= least)
    )
    return disclosing_pairs.groupBy(TERM).agg(F.max(disclosure).alias("disclosure"))


def _count_term_occurrences(texts: DataFrame, context_words: int) -> DataFrame:
    """Count the ``uses`` of each ``term`` per text, and hash their ``neighbours`` within ``context_words`` words."""

    def build_occurrence(term: Column, index: Column) -> Column:
        num_preceding = F.least(index, F.lit(context_words))
        context_hash = F.hash(
            F.slice(
                "runs", index - num_preceding + 1, num_preceding + context_words + 1
            )
        )
        return F.struct(term.alias(TERM), context_hash.alias("neighbours"))

    columns = texts.drop("text").columns
    occurrences = with_columns_evaluated_once(
        texts, runs=_split_on_non_word_chars(_lower(F.col("text")))
    )
    occurrences = occurrences.select(
        *columns, F.inline(F.transform("runs", build_occurrence))
    ).where(F.col(TERM) != "")
    return occurrences.groupBy(*columns, TERM).agg(
        F.count("*").alias("uses"), F.sum("neighbours").alias("neighbours")
    )


def _collect_entity_documents(entities: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per distinct text for each ``entity`` with enough contexts.

    Rows include ``copies``, ``contexts``, a hash of those contexts (``surroundings``) and the entity's
    document frequency (``holders``). Entities with the same occurrence pattern in the same texts, as in
    a mailing list, have the same disclosure, so only one representative is kept.
    """
    by_document = entities.groupBy("entity", *DOCUMENT_KEY, "context").agg(
        F.max("copies").alias("copies")
    )
    by_document = by_document.groupBy("entity", *DOCUMENT_KEY).agg(
        F.max("copies").alias("copies"),
        F.count("*").alias("contexts"),
        F.sum(F.hash("context")).alias("surroundings"),
    )
    by_text = by_document.groupBy("entity", "text_hash", "contexts", "surroundings")
    by_text = stage(
        by_text.agg(F.min("id").alias("id"), F.sum("copies").alias("copies"))
    )
    by_context = by_text.groupBy("entity", "surroundings").agg(
        F.sum("copies").alias("copies"),
        F.sum("contexts").alias("contexts"),
        F.bit_xor("text_hash").alias("texts"),
    )
    totals = by_context.groupBy("entity").agg(
        F.sum("copies").alias("holders"),
        F.sum("contexts").alias("contexts"),
        F.bit_xor(F.xxhash64("texts", "contexts")).alias("texts"),
    )
    eligible_entities = totals.where(F.col("contexts") >= policy.min_contexts)
    representatives = eligible_entities.groupBy("holders", "texts").agg(
        F.min("entity").alias("entity")
    )
    return lookup_join(by_text, stage(representatives.drop("texts")), ["entity"])


def _broadcast_if_small(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    return F.broadcast(df) if df.count() <= policy.max_broadcast_rows else df


def _join_texts_by_key(
    doc_keys: DataFrame, docs: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    """Join ``text`` onto a staged table of keys. Small key sets are broadcast to avoid shuffling unmatched texts."""
    keyed_docs = docs.select("doc_id", "text", *document_key())
    return join_texts(
        doc_keys,
        keyed_docs.join(
            _broadcast_if_small(doc_keys.select(*DOCUMENT_KEY), policy),
            list(DOCUMENT_KEY),
            "left_semi",
        ),
    )


def _find_terms(docs: DataFrame, terms: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per occurrence of a disclosing term."""
    doc_terms = docs.select(
        *document_key(), F.explode(_extract_terms(text_or_empty())).alias(TERM)
    )
    doc_terms = doc_terms.join(_broadcast_if_small(terms, policy), TERM)
    terms_to_remove = F.collect_set(
        F.when(F.col("disclosure") >= policy.remove_from, F.col(TERM))
    )
    doc_terms = stage(
        doc_terms.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(TERM).alias("terms"), terms_to_remove.alias("removed")
        )
    )

    texts = _join_texts_by_key(doc_terms.drop("removed"), docs, policy)
    case_variants = F.filter(
        _words(F.col("text")), lambda word: F.array_contains("terms", _lower(word))
    )
    prefix = F.lit(f"(?<![{_WORD_CHARACTERS}])(?:(?!)")
    suffix = F.lit(f")(?![{_WORD_CHARACTERS}])")
    pattern = F.concat(F.concat_ws("|", prefix, case_variants), suffix)
    texts = with_columns_evaluated_once(
        texts, pattern=pattern, rank=F.lit(len(policy.kinds))
    )

    match = F.col("match")
    placeholder = (
        F.when(match.rlike(r"\p{N}"), "[NUMBER]")
        .when(match.rlike(r"\A\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    replacement = F.when(F.array_contains("removed", _lower(match)), "").otherwise(
        placeholder
    )
    matches = _locate_matches(texts, 0).join(
        doc_terms.drop("terms"), list(DOCUMENT_KEY)
    )
    return matches.withColumns({"kind": F.lit(TERM), "replacement": replacement})


def _locate_matches(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return each ``match`` of a row's ``pattern`` with its ``start``, ``end``, ``context`` and the row's ``copies``.

    Spark SQL returns the matches and the gaps between them, so offsets are running sums of their lengths.
    """
    parts = with_columns_evaluated_once(
        texts,
        matches=F.regexp_extract_all("text", F.col("pattern"), 0),
        gaps=F.split("text", F.col("pattern")),
    )
    # A context can span neighbouring matches. Build each side from the ends of at most ``window_size`` of
    # them, because taking a substring would rescan the text from the start for every match.
    gaps = F.col("gaps")
    window_size = F.lit(context_chars + 1)
    parts = with_columns_evaluated_once(
        parts.drop("text", "pattern"),
        tails=F.transform(
            "matches",
            lambda match, index: F.right(F.concat(gaps[index], match), window_size),
        ),
        heads=F.transform(
            "matches",
            lambda match, index: F.left(F.concat(match, gaps[index + 1]), window_size),
        ),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        num_preceding = F.least(index, window_size)
        before = F.right(
            F.concat_ws(
                "",
                F.slice("tails", index - num_preceding + 1, num_preceding),
                gaps[index],
            ),
            window_size,
        )
        after = F.concat_ws(
            "", gaps[index + 1], F.slice("heads", index + 2, window_size)
        )
        context = F.concat_ws(
            " ",
            F.reverse(_truncate_at_word_boundary(F.reverse(before), context_chars)),
            _truncate_at_word_boundary(after, context_chars),
        )
        offset_delta = F.length(gaps[index]) + F.length(match)
        return F.struct(
            index.alias("place"),
            match.alias("match"),
            offset_delta.alias("advance"),
            context.alias("context"),
        )

    matches = parts.select(
        *DOCUMENT_KEY, "rank", F.inline(F.transform("matches", build_match_struct))
    )
    matches = (
        matches.repartition(*DOCUMENT_KEY)
        .groupBy(*matches.columns)
        .agg(F.count("*").alias("copies"))
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*DOCUMENT_KEY, "rank").orderBy("place"))
        .cast("int")
    )
    return matches.withColumns({"start": end - F.length("match"), "end": end}).drop(
        "place", "advance"
    )


def _truncate_at_word_boundary(text: Column, max_chars: int) -> Column:
    """Truncate text to at most ``max_chars`` code points, dropping any trailing partial word."""
    prefix = F.substring(text, 1, max_chars + 1)
    whole_words = F.regexp_replace(prefix, rf"(?s)(?:[{_WORD_CHARACTERS}]+|.)\z", "")
    return F.when(F.length(prefix) > max_chars, whole_words).otherwise(prefix)


def _split_on_non_word_chars(text: Column) -> Column:
    return F.split(text, f"[^{_WORD_CHARACTERS}]+")


def _words(text: Column) -> Column:
    """Return the distinct words (runs of letters, marks and digits) in a text."""
    return F.array_except(_split_on_non_word_chars(text), F.array(F.lit("")))


def _extract_terms(text: Column) -> Column:
    return _words(_lower(text))
