"""Tests for credential detection and linking. All keys, passwords and addresses here are fake."""

import hashlib
import re

import pytest

from emptychair.llm import jobs
from emptychair.llm.credentials import (
    SECRET,
    STRONG_PATTERNS,
    WEAK_PATTERNS,
    find_credentials,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    load_sample_mapping,
)
from tests.support import assert_rows, write_table

ACCESS = "AKIA" + "MADEUP0123456789"
BARE_KEY = "Made/Up+" * 5
HEX = "0123456789abcdef" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def jumbled():
    fragments = [
        *(ACCESS, ACCESS[:15], BARE_KEY, HEX, HEX[1:], f"Token = '{HEX}'"),
        *("token=token: abcdefghij", "API_KEY:1234567"),
        *(
            "user=nobody",
            "pwd: hunt3r",
            "pass=longenough",
            "db://example.invalid/x",
            "host: db.example.invalid:1",
        ),
        *("\n\n", "\n", " ", " ", " ", "🙂é", "." * 45, ", " * 70),
    ]
    generator = TextGenerator(3)
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("".join(generator.choices(fragments, k=14)) for _ in range(150)),
            ]
        )
    )


def test_strong_patterns_match_reference_regex_scan(spark, jumbled, tmp_path):
    texts = dict(
        enumerate(
            [
                *jumbled.values(),
                *load_sample_mapping("documents", "doc_id", "text").values(),
            ]
        )
    )
    expected = []
    for doc_id, text in texts.items():
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(rank == match_rank for _, match_rank, _ in matches) for rank in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(
                    ",".join(span for *_, span in matches).encode()
                ).hexdigest(),
            )
        )
    folder = write_table(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    assert_rows(
        jobs.credential_report(spark, folder).drop("spans", "n_linked"), expected
    )


def test_links_match_brute_force_pairwise_comparison(spark, jumbled):
    actual = collect_by_doc_id(find_credentials(documents(spark, jumbled), reach=50))
    for doc_id, text in jumbled.items():
        paragraph_breaks = [
            match.start() for match in re.finditer(r"\n[ \t\r]*\n", text or "")
        ]
        parts = [
            (
                rule,
                *match.span(),
                sum(offset < match.start() for offset in paragraph_breaks),
            )
            for rule in STRONG_PATTERNS + WEAK_PATTERNS
            for match in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(match[rule.value_group]) >= rule.min_value
        ]
        expected = {
            (rule.name, start, end)
            for rule, start, end, paragraph in parts
            for other_rule, other_start, other_end, other_paragraph in parts
            if not rule.weak
            or (rule.role == SECRET) != (other_rule.role == SECRET)
            and paragraph == other_paragraph
            and 0 <= max(start - other_end, other_start - end) <= 50
        }
        assert {
            (part.kind, part.start, part.end) for part in actual[doc_id].parts
        } == expected, text


def test_weak_match_requires_nearby_complementary_match(spark):
    texts = {
        1: f"{ACCESS} {BARE_KEY}",
        2: BARE_KEY,
        3: f"{ACCESS}\n\n{BARE_KEY}",
        4: f"{ACCESS}{' ' * 201}{BARE_KEY}",
        5: "user=nobody at https://example.invalid",
        6: "host=db.example.invalid user=nobody password=abc12",
    }
    expected = [
        ["access", "bare_key"],
        [],
        ["access"],
        ["access"],
        [],
        ["host", "account", "short_password"],
    ]
    assert_rows(
        find_credentials(documents(spark, texts)).select("doc_id", "parts.kind"),
        zip(texts, expected),
    )
