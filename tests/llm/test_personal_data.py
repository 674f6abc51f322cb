"""PII detection and redaction tests. All addresses, numbers and codes are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from tests.comparing import get_physical_plan
from tests.llm.corpus import make_df, make_edge_case_rows, with_conflicting_columns
from wickwork.llm.identifiers import extract_formatted_identifiers
from wickwork.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_strict_spans(spark, texts):
    spans_df = make_df(spark, enumerate(texts)).select(
        extract_formatted_identifiers(col("text"))
    )
    return [[(s.kind, s.start, s.end) for s in row[0]] for row in spans_df.collect()]


def test_strict_spans_match_reference_regexes(spark):
    parts = [
        *"a@.+- ()_1\n😀é",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "+44 20 7946",
    ]
    parts += ["4111111111111111", "4111 1111-1111 1111", "4111111111111112", "9" * 400]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "a@b@c.d", "999.1.2.3.4", None]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for kind, *_ in spans} == set(REFERENCE_RULES)
    assert collect_strict_spans(spark, texts) == expected


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    texts = ["1 " * 200_000 + "1x", "a" * 400_000 + "@", "a@b" + ".c" * 200_000]
    texts += ["7" * 400_000 + ".", "+1" + " " * 400_000, "ab:" * 100_000 + "1"]
    texts += ["me@example.org, " * 20_000]
    span_counts = find_personal_data(make_df(spark, enumerate(texts))).select(
        "doc_id", size("spans")
    )
    assert [count for _, count in sorted(span_counts.collect())] == [
        0,
        0,
        1,
        0,
        0,
        0,
        20_000,
    ]


@pytest.fixture(scope="module")
def phone_book():
    """Texts where strict matches bootstrap `ring me on`, whose matches then bootstrap `my fax is`."""
    local_numbers = [f"(020) 555-01{n:02}" for n in range(8)]
    return [
        *(f"please ring me on +1 202 555 01{n:02} today" for n in range(12)),
        *(f"😀 ring me on {number} today" for number in local_numbers),
        *(f"my fax is {number} thanks" for number in local_numbers),
        "my fax is 555-0199 thanks",
        "it was 555-0199",
        "ring me on ticket-12345 today",
        *(f"order number 8800{n:04} shipped" for n in range(20)),
        "order number +1 202 555 0100 shipped",
    ]


def discovered(result):
    rows = result.collect()
    return Counter(
        (s.kind, r.text[s.start : s.end]) for r in rows for s in r.spans if s.discovered
    )


def test_discovered_identifiers_bootstrap_more_patterns(spark, phone_book):
    docs = make_df(spark, enumerate(phone_book))
    first_pass = {("phone", f"(020) 555-01{n:02}"): 2 for n in range(8)}
    assert (
        discovered(find_personal_data(docs, settings=BootstrapConfig(passes=1)))
        == first_pass
    )
    assert discovered(find_personal_data(docs)) == {
        **first_pass,
        ("phone", "555-0199"): 2,
    }


def test_seeds_bootstrap_new_kind_and_duplicates_add_no_support(spark, as_if_large):
    texts = [f"staff badge EMP-10{n:02} was used" for n in range(10)]
    texts += ["ring me on +1 202 555 0100 today"] * 50 + ["ring me on 555-0199 today"]
    seed_rows = [("badge", f"emp-10{n:02}") for n in range(8)]
    seeds = make_df(spark, seed_rows, "kind string, value string")
    result = find_personal_data(make_df(spark, enumerate(texts)), seeds)
    assert discovered(result) == {("badge", f"EMP-10{n:02}"): 1 for n in range(10)}
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_bootstrap_converges_on_long_context_chain(spark):
    numbers = [[f"+1 202 555 01{n:02}" for n in range(12)]]
    numbers += [[f"55{hop}-01{n:02}" for n in range(12)] for hop in range(5)]
    texts = [
        f"by {context} {number} please"
        for hop, context in enumerate(["phone", "fax", "pager", "telex", "mobile"])
        for number in numbers[hop] + numbers[hop + 1]
    ]
    match_counts = discovered(find_personal_data(make_df(spark, enumerate(texts))))
    assert set(match_counts) == {
        ("phone", number) for group in numbers[1:] for number in group
    }
    assert match_counts.total() == len(texts) - 12


def test_every_seed_is_redacted_or_rejected(spark):
    seed_rows = [
        ("staff", "E1234"),
        ("name", "Ann Example"),
        ("name", "Bo"),
        ("road", "Example Road"),
    ]
    seed_rows += [
        ("phone", "(020) 555-0100"),
        (None, "Zoë"),
        ("name", None),
        ("name", "Bo"),
    ]
    redactions = {
        "😀 e1234 is ANN\nExample, not E12345": "😀 <STAFF> is <NAME>, not E12345",
        "Bo, Bob and zoë": "<NAME>, Bob and <IDENTIFIER>",
        "Ann Example Road": "<NAME>",
        "bo@example.org or (020) 555-0100": "<EMAIL> or <PHONE>",
    }
    rows = [*enumerate(redactions), *make_edge_case_rows()]
    schema = "kind string, value string"
    docs = make_df(spark, rows)
    seeds = make_df(spark, seed_rows, schema)
    redacted = Counter(map(tuple, redact_personal_data(docs, seeds).collect()))
    assert redacted == Counter(
        (doc_id, redactions.get(text, text)) for doc_id, text in rows
    )
    with pytest.raises(ValueError, match="no letter or digit"):
        find_personal_data(docs, make_df(spark, [("name", "?!")], schema))


def test_short_codes_are_discovered_and_contexts_are_whole_words(spark):
    # The two contexts differ only at about 60 characters before the code.
    badge_context, room_context = (
        f"{word}{'x' * 40} {'-' * 20}" for word in ("badge", "room")
    )
    texts = [f"{badge_context} E{n} used" for n in range(10)] + [
        f"{room_context} R1 used"
    ]
    seeds = make_df(
        spark, [("badge", f"E{n}") for n in range(8)], "kind string, value string"
    )
    result = find_personal_data(make_df(spark, enumerate(texts)), seeds)
    assert discovered(result) == {("badge", f"E{n}"): 1 for n in range(10)}


def test_redaction_changes_only_matched_spans(spark):
    redactions = {
        "😀 a@example.org,b@example.org end": "😀 <EMAIL>,<EMAIL> end",
        "\ufeffé me@example.org" * 50_000: "\ufeffé <EMAIL>" * 50_000,
        "+1.20.255.100 overlaps an address": "<PHONE> overlaps an address",
        "4111 1111 1111 1111 at 10.0.0.1": "<CARD> at <IP>",
        "4111 1111 1111 1112 at 10.0.0.256": "4111 1111 1111 1112 at 10.0.0.256",
    }
    rows = [*enumerate(redactions), *make_edge_case_rows()]
    expected = make_df(
        spark, [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    )
    result = redact_personal_data(with_conflicting_columns(make_df(spark, rows)))
    assert result.columns == with_conflicting_columns(expected).columns
    assert Counter(result.collect()) == Counter(
        with_conflicting_columns(expected).collect()
    )
