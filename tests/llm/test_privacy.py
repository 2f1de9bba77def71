"""Tests for PII detection against reference regexes, and term disclosure scores against their formula.

All names, addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from legwork.llm.privacy import (
    PrivacyPolicy,
    find_entities,
    sanitise,
    compute_term_disclosure,
    with_private_spans,
)
from legwork.llm.queries import personal_data
from legwork.sources.tables import read_input
from legwork.workspace import stage
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, records, collect_sorted_tuples


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits(match)))
    )
    return 12 <= len(digits(match)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}

PII_TEXTS = [
    "Write to Zorblat at zq@example.org about the Larkspur lease, flat 77b.",
    "zq@example.org is how the Larkspur office reaches ZORBLAT in 77b.",
    *(f"Letter {number} for Zorblat, copy to ZQ@example.org" for number in range(8)),
    "Only the name Zorblat, and Zorblats is another word.",
    *["A form letter from the quibble desk: help@example.org"] * 5,
    *(f"A letter for the desk, copy to {prose(seed, 10)}" for seed in range(200)),
]


def find_rule_based_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_span_tuples(row: dict) -> list[tuple[str, int, int]]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_rule_based_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "256",
        "0",
        "4111 1111 1111 1111",
        "😀",
        "\n",
        "1.2.",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "😀 +411111111117@x.yz",
        "1.2.3.4.5.6.7.8 0001.2.3.0255",
        "999.1.1.1.1",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    ids = [*range(len(texts)), 2, None]
    spans_df = with_private_spans(
        with_conflicting_columns(documents(spark, [*texts, texts[2], texts[3]], ids))
    )
    rows = records(spans_df)
    assert len(rows) == len(ids)
    for row in rows:
        assert [
            span for span in get_span_tuples(row) if span[0] != "term"
        ] == find_rule_based_spans(row["text"])
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(spans_df))


def test_long_inputs_avoid_stack_overflow_and_catastrophic_backtracking(spark):
    size = 300_000
    texts = [
        "a" * size + " x@y.z",
        "7" * size + " 1.2.3.4",
        "x@y" + ".z" * size,
        "+1" + "(" * size,
        "a@b.c " * 20_000,
    ]
    entity_stats_df = (
        find_entities(documents(spark, texts))
        .groupBy("id", "kind")
        .agg({"end": "max", "*": "count"})
    )
    assert collect_sorted_tuples(
        entity_stats_df, "id", "kind", "count(1)", "max(end)"
    ) == [
        (0, "email", 1, size + 6),
        (1, "ip", 1, size + 8),
        (2, "email", 1, 2 * size + 3),
        (4, "email", 20_000, 119_999),
    ]


def test_disclosure_is_fraction_of_entity_information_content(spark):
    docs_df = documents(spark, PII_TEXTS)
    disclosure = dict(
        collect_sorted_tuples(
            compute_term_disclosure(docs_df, stage(find_entities(docs_df)))
        )
    )
    information_content = math.log((len(PII_TEXTS) + 1) / 10)
    assert disclosure["larkspur"] == pytest.approx(1)
    assert disclosure["zorblat"] == pytest.approx(
        1 + math.log(10 / 11) / information_content
    )
    assert disclosure["copy"] == pytest.approx(
        1 + math.log(8 / 208) / information_content
    )
    assert not {"lease", "quibble"} & disclosure.keys()


@pytest.mark.parametrize("max_broadcast_rows", [500_000, 0])
def test_identifying_terms_are_masked_or_removed_in_all_documents(
    spark, max_broadcast_rows
):
    docs_df = with_conflicting_columns(
        documents(spark, [*PII_TEXTS, None, "Call +4111 1111 1117 or 10.0.0.1!"])
    )
    sanitised_df = sanitise(
        docs_df, PrivacyPolicy(max_broadcast_rows=max_broadcast_rows)
    )
    assert sanitised_df.dtypes == docs_df.dtypes
    rows = [row for _, row in sorted(collect_by_id(sanitised_df).items())]
    texts = [row["text"] for row in rows]
    assert texts[0] == "Write to [NAME] at [EMAIL] about the  lease, flat ."
    assert texts[1] == "[EMAIL] is how the  office reaches [NAME] in ."
    assert texts[10] == "Only the name [NAME], and Zorblats is another word."
    assert texts[11] == "A form letter from the quibble desk: [EMAIL]"
    assert texts[16:] == [*PII_TEXTS[16:], None, "Call [PHONE][CARD] or [IP]!"]
    assert all(
        row["n_chars"] == len(row["text"] or "") and row["spans"] == "mine"
        for row in rows
    )


def test_masks_name_far_from_email_address(spark):
    signature = "With kind regards from all of us at the desk, where you can always reach us by mail:"
    pii_texts = [
        f"Dear Zorblat, {prose(seed)} {signature} zq@example.org" for seed in range(10)
    ]
    clean_texts = [f"Dear reader, {prose(seed)} {signature}" for seed in range(10, 200)]
    sanitised = collect_by_id(
        sanitise(documents(spark, [*pii_texts, "Ask Zorblat.", *clean_texts]))
    )
    assert all(
        sanitised[doc_id]["text"].startswith("Dear [NAME], ") for doc_id in range(10)
    )
    assert sanitised[10]["text"] == "Ask [NAME]."


def test_counts_cooccurrences_within_one_document(spark):
    mentions = " ".join(
        f"{prose(seed)} Ask Zorblat at zq@example.org today." for seed in range(3)
    )
    clean_texts = [f"{prose(seed % 3)} Ask at desk {seed} today." for seed in range(30)]
    sanitised = collect_by_id(
        sanitise(documents(spark, [f"{mentions} Quibble.", *clean_texts]))
    )
    assert (
        sanitised[0]["text"]
        == mentions.replace("Zorblat at zq@example.org", " at [EMAIL]") + " Quibble."
    )


def test_near_duplicate_mentions_are_not_independent_evidence(spark):
    docs_df = documents(
        spark,
        [
            f"{prose(seed)} {prose(9)} Quibble. {prose(8)} zq@example.org"
            for seed in range(2)
        ],
    )
    assert "quibble" not in dict(
        collect_sorted_tuples(
            compute_term_disclosure(docs_df, stage(find_entities(docs_df)))
        )
    )


def test_entity_context_extends_past_other_regex_matches(spark):
    docs_df = documents(
        spark, ["Zorblat, exp 12/27, card 4111 1111 1111 1111, flat 12 at Larkspur"]
    )
    assert collect_sorted_tuples(find_entities(docs_df), "context") == [
        ("Zorblat, exp 12/27, card  , flat 12 at Larkspur",)
    ]


@pytest.mark.parametrize("least", [-math.inf, 0.8])
def test_disclosure_matches_brute_force_document_counts(spark, least):
    rng = random.Random(0)
    addresses = [f"a{number}@example.org" for number in range(30)]
    word_lists = [
        [f"w{int(rng.expovariate(0.02))}" for _ in range(40)] for _ in range(120)
    ]
    texts = [
        " ".join([*words, *rng.sample(addresses, rng.randint(0, 3))])
        for words in word_lists
    ]
    texts += [
        *texts[:20],
        "list one b@example.org c@example.org",
        "list two b@example.org c@example.org",
    ]
    terms = {text: set(re.findall(r"\w+", text)) for text in texts}
    expected = {}
    for address in [*addresses, "b@example.org", "c@example.org"]:
        entity_texts = [text for text in texts if address in text.split()]
        for term in set().union(*map(terms.get, entity_texts)):
            joint_texts, term_texts = (
                [text for text in corpus if term in terms[text]]
                for corpus in (entity_texts, texts)
            )
            score = 1 + math.log(len(joint_texts) / len(term_texts)) / math.log(
                (len(texts) + 1) / len(entity_texts)
            )
            if len(set(joint_texts)) >= 2 and score >= least:
                expected[term] = max(score, expected.get(term, score))
    docs_df = documents(spark, texts)
    assert dict(
        collect_sorted_tuples(
            compute_term_disclosure(docs_df, stage(find_entities(docs_df)), least=least)
        )
    ) == pytest.approx(expected)


def test_personal_data_on_sample_documents(spark, sample_dir):
    actual = collect_by_id(personal_data(spark, sample_dir))
    for doc_id, document in collect_by_id(
        read_input(spark, sample_dir, "documents")
    ).items():
        spans, row = find_rule_based_spans(document["text"]), actual.pop(doc_id)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert set(serialised_spans) <= set(row["spans"].split(","))
    assert not actual
