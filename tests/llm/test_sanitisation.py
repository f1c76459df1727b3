"""Tests for PII detection against reference regexes, and disclosure risk against its formula.

All addresses, numbers and names here are synthetic.
"""

import hashlib
import math
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.identifiers import find_identifiers
from skyledger.llm.sanitisation import sanitise
from tests.compare import to_records
from tests.llm.corpus import index_by_id, make_df, generate_text, read

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.-_+ (a0é",
    "a@b.c",
    "1.2",
    "256",
    "007",
    "4111 1111 ",
    "1111-1111",
    "+1 555",
    "😀",
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == reference_pii_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = " x ".join(
        ["a" * 10**6 + "@", "7" * 10**6, "1 " * 10**6, "0" * 9000 + "1.2.3.4"]
    )
    assert [(kind, entity) for kind, _, _, entity in find_identifiers(text)] == [
        ("ip", "1.2.3.4")
    ]


def test_personal_data_matches_reference_on_sample(spark, sample_dir):
    rows_by_id = index_by_id(queries.personal_data(spark, sample_dir))
    for doc in read(sample_dir):
        row, spans = rows_by_id.pop(doc["doc_id"]), reference_pii_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == formatted_spans
        )
        assert bool(row.spans) == bool(spans)
    assert not rows_by_id


def test_quasi_identifiers_are_generalised_or_removed(spark):
    pii_texts = [
        f"😀 Dear Zorblat, room 41b has quux; mail Z@x.example {n}{n}" for n in "abc"
    ]
    clean_texts = [
        f"dear reader, the room has mail {generate_text(n, 5)}" for n in range(50)
    ]
    duplicate_texts = ["Only Once: o@x.example"] * 5
    rows_by_id = index_by_id(
        sanitise(make_df(spark, enumerate(pii_texts + clean_texts + duplicate_texts)))
    )
    assert rows_by_id[0].text == " Dear <NAME>, room <NUMBER> has ; mail <EMAIL> "
    assert [pii_texts[0][start:end] for _, start, end in rows_by_id[0].spans] == (
        ["😀", "Zorblat", "41b", "quux", "Z@x.example", "aa"]
    )
    assert [rows_by_id[n + 3].text for n in range(50)] == clean_texts
    assert rows_by_id[53].text == "<NAME> <NAME>: <EMAIL>"


def test_disclosure_risk_is_evaluated_for_rare_entities(spark):
    filler = "write to us or mail " * 40
    expected = {
        "write to Quillon 7731 q@x.example": "write to <NAME> <NUMBER> <EMAIL>",
        "write to Vexmoor v@x.example": "write to <NAME> <EMAIL>",
        "mail v@x.example or Vexmoor": "mail <EMAIL> or <NAME>",
        "Mail drelba d@x.example": "Mail  <EMAIL>",
        f"Ombrick seldom {filler}o@x.example": f"<NAME> seldom {filler}<EMAIL>",
        **{
            f"always {filler * n}a@x.example": f" {filler * n}<EMAIL>"
            for n in (1, 2, 3)
        },
    }
    texts = [*expected, *["Mail drelba d@x.example"] * 1000, *[filler] * 2000]
    rows_by_id = index_by_id(sanitise(make_df(spark, enumerate(texts))))
    for n, text in enumerate(texts):
        assert rows_by_id[n].text == expected.get(text, text)
    assert rows_by_id[0].spans == [("term", 9, 16), ("term", 17, 21), ("email", 22, 33)]


def test_disclosure_risk_matches_reference_formula(spark):
    texts = [
        " ".join(
            [f"w{n % k}x{k}" for k in range(2, 24)] + [f"p{n % 20}@q.r"] * (n % 7 > 2)
        )
        for n in range(300)
    ]
    word_sets = [set(text.split()) for text in texts]
    doc_freq = Counter(word for words in word_sets for word in words)
    cooccurrences = Counter(
        (a, b)
        for words in word_sets
        for a in words
        if "@" in a
        for b in words
        if "@" not in b
    )
    risky_pairs = {
        (entity, term)
        for (entity, term), n in cooccurrences.items()
        if math.log(300 * n / doc_freq[term] / doc_freq[entity], 300 / doc_freq[entity])
        >= 0.7
    }
    assert 10 < len(risky_pairs) < len(cooccurrences) / 2
    for n, row in index_by_id(
        sanitise(make_df(spark, enumerate(texts)), threshold=0.7)
    ).items():
        redacted_terms = {
            texts[n][start:end] for kind, start, end in row.spans if kind == "term"
        }
        assert redacted_terms == {
            term for entity, term in risky_pairs if {entity, term} <= word_sets[n]
        }


def test_sanitise_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, "1.2.3.4@b.c!"),
        (3, "1.2.3.4@b.c!"),
    ]
    sanitised_df = sanitise(make_df(spark, [*rows, (4, f"{long_text} +49 30 1234567")]))
    # These words occur in only one of the six rows, so those nearest the phone number disclose it.
    nearby_words = {
        match[0]
        for match in re.finditer(r"\w+", long_text)
        if 1 / 3 + 2 / 3 * 50 / (len(long_text) + 1 - match.end()) >= 6**-0.05
    }
    expected_words = [
        "" if word in nearby_words else word for word in long_text.split()
    ]
    assert nearby_words == set(long_text.split()[-7:])
    assert to_records(sanitised_df.select("doc_id", "text", "spans.kind")) == [
        (None, "<EMAIL>", ["email"]),
        (1, None, []),
        (2, "", []),
        (3, "<EMAIL>!", ["email", "ip"]),
        (3, "<EMAIL>!", ["email", "ip"]),
        (
            4,
            f"{' '.join(expected_words)} <PHONE>",
            ["term"] * expected_words.count("") + ["phone"],
        ),
    ]
    assert sanitise(make_df(spark, [])).count() == 0
