"""All emails, addresses, card numbers, phone numbers and handles are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from crewledger.llm.personal_data import find_personal_data
from crewledger.llm.queries import personal_data_report, read_table
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def seeds_of(text: str | None) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_identifiers(texts: list[str], **options) -> set[str]:
    rows = find_personal_data(make_documents_df(texts), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "identifier"
    }


def test_seeds_match_reference_regexes_on_random_fragments():
    fragments = [
        "a@b.c",
        "_x@y.z",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "1.2.3.4",
        "0000255.1.1.256",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "7",
        "é",
        "😀",
        "\n",
        "٤",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    rows = find_personal_data(make_documents_df(texts)).collect()
    seed_spans = {
        row.doc_id: [span[:3] for span in row.spans if span.kind != "identifier"]
        for row in rows
    }
    assert seed_spans == dict(enumerate(map(seeds_of, texts)))
    for row in rows:
        identifier_spans = [span for span in row.spans if span.kind == "identifier"]
        assert not any(
            start < span.end and span.start < end
            for span in identifier_spans
            for _, start, end in seed_spans[row.doc_id]
        )


def test_report_contains_seed_counts_and_digest_per_document(spark, sample_dir):
    rows = (
        personal_data_report(spark, sample_dir)
        .join(read_table(spark, sample_dir), "doc_id")
        .collect()
    )
    assert len(rows) == 1000 and sum(row.n_email for row in rows) > 5
    for row in rows:
        seeds = seeds_of(row.text)
        serialized, kind_counts = ",".join(
            ":".join(map(str, span)) for span in seeds
        ), Counter(span[0] for span in seeds)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers():
    handles = [f"user_{n}x" for n in range(8)]
    texts = [
        *(f"Please reach me at p{n}@example.org" for n in range(30)),
        *(f"You can reach me at {handle}." for handle in handles),
        *(f"my handle is {handle}" for handle in [*handles, "never_seen_7"]),
        *(f"the part number AB-{n}000 is sold out" for n in range(9)),
        "Greetings to user_0x!",
    ]
    assert detect_identifiers(texts, iterations=1) == set(handles)
    assert detect_identifiers(texts) == {*handles, "never_seen_7"}
    greeting_row = (
        find_personal_data(make_documents_df(texts))
        .filter(f"doc_id = {len(texts) - 1}")
        .first()
    )
    assert [span[:3] for span in greeting_row.spans] == [("identifier", 13, 20)]


def test_learns_no_patterns_from_duplicates_or_ambiguous_contexts():
    duplicates = ["sent by ann@example.org"] * 50 + ["sent by truck77"]
    ambiguous = [
        *(f"one of p{n}@example.org" for n in range(4)),
        *(f"one of model{n}00" for n in range(9)),
    ]
    assert detect_identifiers(duplicates + ambiguous) == set()


def generate_card_numbers(valid: bool, count: int) -> list[str]:
    numbers = map(str, range(4111 * 10**12, 4111 * 10**12 + 20 * count))
    return [number for number in numbers if passes_luhn(number) == valid][:count]


def test_numbers_failing_luhn_check_are_not_detected_as_identifiers():
    texts = [
        f"pay by card {number}"
        for number in [
            *generate_card_numbers(True, 40),
            *generate_card_numbers(False, 3),
            "77123456",
        ]
    ]
    assert detect_identifiers(
        [*texts, *(f"page {100_000 + n}" for n in range(40))]
    ) == {"77123456"}


def test_learns_no_patterns_from_contexts_at_base_rate():
    rng = random.Random(3)
    numbers = [
        *generate_card_numbers(True, 200),
        *(str(77_000_000 + n) for n in range(20)),
    ]
    assert (
        detect_identifiers(
            [f"{rng.choice(['of', 'in', 'the', 'was'])} {number}" for number in numbers]
        )
        == set()
    )


def test_confidences_match_reference_bootstrap():
    rng, contexts = random.Random(4), defaultdict(set)
    for word, num_seeds, num_others in (
        ("card", 40, 8),
        ("pay", 25, 9),
        ("of", 10, 40),
        ("page", 0, 90),
        ("ref", 9, 2),
    ):
        contexts[word] |= {
            *rng.sample(generate_card_numbers(True, 60), num_seeds),
            *map(str, range(10**7, 10**7 + num_others)),
        }
    values, confidences = set().union(*contexts.values()), {}
    confidences |= dict.fromkeys(values & set(generate_card_numbers(True, 60)), 1.0)
    for _ in range(2):
        precisions = {}
        for word, matches in contexts.items():
            support = sum(confidences.get(value, 0) for value in matches)
            base_rate = (sum(confidences.values()) - support + 1) / (
                len(values - matches) + 2
            )
            if support >= max(
                0.6 * (len(matches) + 1),
                len(matches) * base_rate
                + 3 * math.sqrt(len(matches) * base_rate * (1 - base_rate)),
            ):
                precisions[word] = support / (len(matches) + 1)
        error_probs = {
            value: math.prod(
                1 - precisions[word] for word in precisions if value in contexts[word]
            )
            for value in values
        }
        confidences |= {
            value: max(confidences.get(value, 0), 0.9 * (1 - error_prob))
            for value, error_prob in error_probs.items()
            if error_prob < 1
        }

    texts = [
        f"{word} {value}" for word, matches in contexts.items() for value in matches
    ]
    rows = find_personal_data(make_documents_df(texts), iterations=2).collect()
    actual = {
        texts[row.doc_id][span.start :]: span.confidence
        for row in rows
        for span in row.spans
    }
    assert actual == pytest.approx(confidences)
    assert 0 < min(confidences.values()) < 1 and len(confidences) < len(values)


def test_handles_edge_case_rows_and_long_repetitive_text(odd_documents, no_documents):
    rows = find_personal_data(odd_documents).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in EDGE_CASE_DOCUMENTS
    )
    assert {row.doc_id: row.spans for row in rows if row.spans} == {
        10: [("email", 7, 22, 1), ("ip", 28, 37, 1)]
    }
    assert find_personal_data(no_documents).isEmpty()

    long_text = (
        " ".join(fragment * 200_000 for fragment in ("a", "1", "12 ", "a.", "@"))
        + " ann@example.org"
    )
    assert [
        span.end
        for span in find_personal_data(make_documents_df([long_text])).first().spans
    ] == [len(long_text)]
