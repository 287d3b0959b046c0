"""All keys, passwords, user names and hosts in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import regex

from crewledger.llm.credentials import (
    SCOPE_END_PATTERN,
    SECRET_KINDS,
    STRONG_PATTERNS,
    WEAK_PATTERNS,
    find_secrets,
    redact_secrets,
)
from crewledger.llm.queries import secrets_report
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import rows_of

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "q7Zt/MadeUp9xK2mVb4Rw8LpN3cY6hD1sGf5JuEa"
URL = "https://api.example.org/v1"


def find_strong_spans(text: str | None) -> list[tuple]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reported(texts: list[str], **options) -> list[list[str]]:
    rows = find_secrets(make_documents_df(texts), **options).orderBy("doc_id").collect()
    return [[row.text[span.start : span.end] for span in row.spans] for row in rows]


def test_report_matches_reference_patterns_on_random_fragments(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "abcde",
        "0123456789ab",
        "f" * 23,
        "AKIA",
        "MADEUP00",
        FAKE_ACCESS_KEY,
        "é",
        "😀",
        "\n",
        "\n\n",
        URL,
        FAKE_SECRET,
    ]
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)),
    ]
    make_documents_df(texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = secrets_report(spark, str(tmp_path))
    rows = report.collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 50
    for row in rows:
        spans = find_strong_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == serialized
    assert not re.search(
        "Python|Pandas|Arrow", report._jdf.queryExecution().executedPlan().toString()
    )


def test_weak_matches_require_complementary_match_in_scope():
    cases = {
        f"checksum {FAKE_SECRET}": [],
        f"see {URL} as user: alice": [],
        f"pwd=swordfish and {FAKE_SECRET}": [],
        f"😀 {FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [FAKE_ACCESS_KEY, FAKE_SECRET],
        f'["{FAKE_ACCESS_KEY}", "{FAKE_SECRET}"]': [FAKE_ACCESS_KEY, FAKE_SECRET],
        "host=db.example.org;uid=alice;pwd=swordfish": [
            "host=db.example.org",
            "uid=alice",
            "pwd=swordfish",
        ],
        f'{URL} with token = "{FAKE_SECRET}"': [URL, f'token = "{FAKE_SECRET}'],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [FAKE_ACCESS_KEY],
        "user=alice\n[other]\npwd=swordfish": [],
        f"{URL}?page={FAKE_SECRET}": [],
    }
    assert reported(list(cases)) == list(cases.values())


def test_fully_redacts_secrets_in_urls_and_with_special_characters():
    cases = {
        "postgres://admin:swordfish9@db.example.org:5432/main": "postgres://_:_@_",
        "amqp://user:p@ss#1@example.org, redis://:abc@10.0.0.1": "amqp://_:_@_, redis://:_@_",
        "password=abcdef!rest#99, and so on": "_, and so on",
        'password="made up pass!phrase" here': '_" here',
        "uid=alice pwd='made up phrase'": "_ _'",
        "https://example.org:8080?to=ann@example.org": "https://example.org:8080?to=ann@example.org",
        "ssh://git@example.org:22/repo, token: (no)": "ssh://git@example.org:22/repo, token: (no)",
    }
    assert [
        row.text
        for row in sorted(redact_secrets(make_documents_df(cases), "_").collect())
    ] == list(cases.values())


def test_span_linking_matches_brute_force():
    def find_expected_spans(text: str) -> set[tuple]:
        scope_ends = [
            match.start() for match in regex.finditer(SCOPE_END_PATTERN, text)
        ]
        spans, expected = find_strong_spans(text), set()
        for kind, pattern in {
            "value": STRONG_PATTERNS["value"],
            **WEAK_PATTERNS,
        }.items():
            spans += [(kind, *match.span()) for match in regex.finditer(pattern, text)]
        for kind, start, end in spans:
            in_scope = (
                span
                for span in spans
                if not any(
                    min(start, span[1]) < pos <= max(start, span[1])
                    for pos in scope_ends
                )
            )
            gaps = [
                (other_kind, max(other_start - end, start - other_end))
                for other_kind, other_start, other_end in in_scope
            ]
            nearby_secret_flags = {
                other_kind in SECRET_KINDS for other_kind, gap in gaps if 0 <= gap <= 25
            }
            is_duplicate = kind == "secret" and any(
                other_kind in STRONG_PATTERNS and gap < 0 for other_kind, gap in gaps
            )
            if kind in STRONG_PATTERNS or (
                (kind not in SECRET_KINDS) in nearby_secret_flags and not is_duplicate
            ):
                expected.add((kind, start, end))
        return expected

    fragments = [
        "uid=alice",
        "pwd=swordfish",
        "token=ab#cdef",
        "ftp://a:b@c.test",
        "é" * 20,
        "\n\n",
    ]
    fragments += [URL, FAKE_SECRET, FAKE_ACCESS_KEY]
    rng = random.Random(2)
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(500)]
    rows = sorted(find_secrets(make_documents_df(texts), reach=25).collect())
    assert [set(row.spans) for row in rows] == list(map(find_expected_spans, texts))


def test_max_link_distance_is_exact_across_bucket_boundaries():
    placements = [(offset, gap) for offset in range(12) for gap in (1, 9, 10, 11, 30)]
    orderings = ([URL, FAKE_SECRET], [FAKE_SECRET, URL])
    texts = [
        " " * offset + (" " * gap).join(fragments)
        for offset, gap in placements
        for fragments in orderings
    ]
    expected = [2 * (gap <= 10) for _, gap in placements for _ in range(2)]
    assert list(map(len, reported(texts, reach=10))) == expected


def test_fully_redacts_text_with_many_weak_matches():
    text = "uid=alice pwd=swordfish é\n" * 20_000
    assert (
        redact_secrets(make_documents_df([text]), "_").first().text
        == "_ _ é\n" * 20_000
    )


def test_consecutive_blank_lines_form_one_scope_boundary():
    gap = "\r\n \n" * 300_000
    assert reported(
        [f"{URL}{gap}{FAKE_SECRET}{gap}[db]\nuid=alice\npwd=swordfish"], reach=10**7
    ) == [["uid=alice", "pwd=swordfish"]]


def test_handles_edge_case_documents_and_empty_input(odd_documents, no_documents):
    result = find_secrets(odd_documents)
    assert sorted(result.columns) == sorted(odd_documents.columns)
    expected_spans = {10: [("assign", 39, 57)], 2**63 - 1: [("hex", 20_001, 40_001)]}
    assert Counter((row.doc_id, *row.spans) for row in result.collect()) == Counter(
        (row.doc_id, *expected_spans.get(row.doc_id, ())) for row in EDGE_CASE_DOCUMENTS
    )
    before = rows_of(odd_documents)
    after = rows_of(redact_secrets(odd_documents, length_column="n_chars"))
    changed = {
        (doc_id, text[-12:], length)
        for doc_id, text, _, _, length, *_ in after - before
    }
    assert changed == {(10, ", <redacted>", 49), (2**63 - 1, "x <redacted>", 20_011)}
    assert after.total() == before.total()
    assert (
        find_secrets(no_documents).isEmpty() and redact_secrets(no_documents).isEmpty()
    )


def test_rows_with_duplicate_or_null_ids_are_redacted_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in (
            f"a {FAKE_ACCESS_KEY}",
            f"a {FAKE_ACCESS_KEY}",
            f"x= {FAKE_SECRET}",
            None,
        )
    ]
    redacted = redact_secrets(
        spark.createDataFrame(rows, "doc_id long, text string"), "_"
    )
    assert rows_of(redacted) == Counter(
        (doc_id, text and text.replace(FAKE_ACCESS_KEY, "_")) for doc_id, text in rows
    )
