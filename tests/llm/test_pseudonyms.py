"""Test pseudonym format preservation, validity, consistency and reversibility. All identifiers and secrets are synthetic."""

import hashlib
import hmac
import ipaddress
import random
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from playmill.llm import queries
from playmill.llm.feistel import Feistel
from playmill.llm.pseudonyms import pseudonymize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    read_document_texts,
)

SECRET = "made-up secret"
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "29.02.2024": "%d.%m.%Y",
    "02/29/2024": "%m/%d/%Y",
    "February 29, 2024": "%B %d, %Y",
    "29 February 2024": "%d %B %Y",
    "29/2/2024": "%d/%m/%Y",
    "2024/02/29": "%Y/%m/%d",
    "Feb 29, 2024": "%b %d, %Y",
}
IDENTIFIERS = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "3782 822463 10005",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
        "BE68 5390 0754 7034",
    ],
    "phone": [
        "+1 (212) 555-0142",
        "212.555.0142",
        "+12125550142",
        "+1 (017) 555-0100",
        "+44 20 7946 0958",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip": ["192.0.2.15", "203.0.113.255"],
    "email": [
        "Ana.Lee7@mail.example.com",
        "ana.lee7@MAIL.example.com",
        "4111111111111111@example.org",
    ],
    "date": [
        *DATES,
        "1900-01-01",
        "2099-12-31",
        "25/12/1990",
        "3/5/1990",
        "5 May 1990",
    ],
}
IDENTIFIERS["email"] += [
    "josé@example.com",
    "François.MÜLLER@bücher.example",
    "ana@a.b.c.d.e.f.g.h.i.j.example",
]
FALSE_POSITIVE_CASES = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "112-555-0142",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "01.2.3.4",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "13/13/2020",
    "ana@localhost",
    "9" * 5000,
]
IDENTIFIER_VALUES = [value for values in IDENTIFIERS.values() for value in values]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(card):
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(extract_digits(card)[::-1])
        )
        % 10
        == 0
    )


def shape(text):
    return [
        (unicodedata.category(char), char.isascii()) if char.isalnum() else char
        for char in text
    ]


@pytest.fixture(scope="module")
def results(spark):
    """Embed each test value in a sentence and map the value to its pseudonymized row."""
    texts = [f"Née: {value}. Fin" for value in IDENTIFIER_VALUES + FALSE_POSITIVE_CASES]
    rows = sorted(
        collect_and_check_passthrough(
            pseudonymize(
                make_documents_df(spark, list(enumerate(texts)), "n_pseudonyms"), SECRET
            )
        )
    )
    return dict(zip(IDENTIFIER_VALUES + FALSE_POSITIVE_CASES, rows, strict=True))


@pytest.fixture(scope="module")
def new(results):
    return {
        value: re.fullmatch(r"Née: (.*)\. Fin", row.text)[1]
        for value, row in results.items()
    }


def test_feistel_network_permutes_entire_domain(spark):
    values = array(
        col("id") % 3 + 5, floor(col("id") / 3) % 10, floor(col("id") / 30)
    ).cast("array<int>")
    bounds = lit([5, 0, 0]), lit([7, 9, 6])
    encrypted_col = Feistel(SECRET, "a")(values, *bounds)
    other_key_cols = Feistel(SECRET, "b")(values, *bounds), Feistel("another", "a")(
        values, *bounds
    )
    rows = (
        spark.range(210)
        .select(
            values,
            encrypted_col,
            Feistel(SECRET, "a", inverse=True)(encrypted_col, *bounds),
            *other_key_cols,
        )
        .collect()
    )
    original, encrypted, decrypted, *other_key_outputs = zip(*rows)
    assert sorted(encrypted) == sorted(original) and decrypted == original
    assert all(
        sum(a == b for a, b in zip(encrypted, other)) < 8
        for other in (original, *other_key_outputs)
    )


def test_replaces_identifiers_and_preserves_format(results, new):
    for kind, values in IDENTIFIERS.items():
        for value in values:
            assert (results[value].n_pseudonyms, results[value].pseudonym_kinds) == (
                1,
                [kind],
            ), value
            assert new[value] != value and (
                shape(new[value]) == shape(value) or "February" in value
            )


def test_false_positive_cases_are_unchanged(results, new):
    assert [
        value
        for value in FALSE_POSITIVE_CASES
        if new[value] != value or results[value].n_pseudonyms
    ] == []


def test_pseudonyms_are_valid(new):
    assert all(passes_luhn(new[value]) for value in IDENTIFIERS["card"])
    for iban in (new[value].replace(" ", "") for value in IDENTIFIERS["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d+-(?!00)\d+-(?!0000)\d+", new[value])
        for value in IDENTIFIERS["ssn"]
    )
    assert all(ipaddress.IPv4Address(new[value]) for value in IDENTIFIERS["ip"])


def test_pseudonyms_are_consistent_across_formats(new):
    assert (
        len(
            {
                datetime.strptime(new[value], date_format)
                for value, date_format in DATES.items()
            }
        )
        == 1
    )
    assert (
        len({extract_digits(new[value])[-10:] for value in IDENTIFIERS["phone"][:3]})
        == 1
    )
    for kind in ("card", "iban", "email"):
        assert (
            len(
                {new[value].lower().replace(" ", "") for value in IDENTIFIERS[kind][:2]}
            )
            == 1
        )


def test_pseudonyms_are_independent_of_surrounding_text(spark, new):
    templates = [
        "{}",
        "paid in 2024 {}",
        "ref 0042 {}",
        "{} 100 EUR",
        "{} 24 hours",
        "{} 2024",
        "🎵({})",
    ]
    expected = {
        template.format(value): template.format(new[value])
        for value in IDENTIFIER_VALUES
        for template in templates
    }
    expected["212.555.0142x12"] = f"{new['212.555.0142']}x12"
    sampled_values = random.Random(1).choices(IDENTIFIER_VALUES, k=600)
    expected[" ".join(sampled_values)] = " ".join(map(new.get, sampled_values))
    rows = sorted(
        pseudonymize(
            make_documents_df(spark, list(enumerate(expected))), SECRET
        ).collect()
    )
    assert [row.text for row in rows] == list(expected.values())


def reference_feistel(kind, values, lows, highs):
    key = hmac.new(SECRET.encode(), kind.encode(), "sha256").hexdigest()

    def hash_with_key(*parts):
        serialized = (
            ",".join(map(str, part)) if isinstance(part, list) else str(part)
            for part in parts
        )
        return hashlib.sha256("|".join([key, *serialized]).encode()).hexdigest()

    for round_index in range(10):
        seed = hash_with_key(
            lows + highs, round_index, values[1 - round_index % 2 :: 2]
        )
        for position in range(round_index % 2, len(values), 2):
            shifted = (
                values[position]
                - lows[position]
                + int(hash_with_key(seed, position)[:15], 16)
            )
            values[position] = lows[position] + shifted % (
                highs[position] - lows[position] + 1
            )
    return values


def with_cards_replaced(groups):
    """Scan four-digit groups left to right, pseudonymizing each non-overlapping run of four that forms a card number."""
    if len(groups) < 4:
        return groups
    card = "".join(groups[:4])
    if not passes_luhn(card) or (
        groups[4:] and not ("22" <= card < "28" or "3" <= card < "7")
    ):
        return groups[:1] + with_cards_replaced(groups[1:])
    payload = list(map(int, card[:15]))
    prefix = payload[: 1 + (payload[0] == 2)]
    payload = "".join(
        map(
            str,
            reference_feistel(
                "card", payload, *((prefix + [bound] * 15)[:15] for bound in (0, 9))
            ),
        )
    )
    card = next(
        payload + check_digit
        for check_digit in "0123456789"
        if passes_luhn(payload + check_digit)
    )
    return re.findall("....", card) + with_cards_replaced(groups[4:])


def test_overlapping_card_candidates_match_reference_implementation(spark):
    rng = random.Random(2)
    sequences = [
        [f"{rng.randrange(10_000):04d}" for _ in range(length)]
        for length in [*range(12)] * 20 + [700]
    ]
    rows = sorted(
        pseudonymize(
            make_documents_df(spark, list(enumerate(map(" ".join, sequences)))), SECRET
        ).collect()
    )
    assert [row.text.split() for row in rows] == list(
        map(with_cards_replaced, sequences)
    )
    assert sum(row.n_pseudonyms for row in rows) > 40


def test_inverse_with_same_secret_restores_original_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, ", ".join(IDENTIFIER_VALUES + FALSE_POSITIVE_CASES)),
        (2, f"{LONG_TEXT} 192.0.2.15 2024-02-29T12:00"),
    ]
    pseudonymized_rows = collect_and_check_passthrough(
        pseudonymize(make_documents_df(spark, rows), SECRET)
    )
    assert {
        row.doc_id: row.n_pseudonyms
        for row in pseudonymized_rows
        if row[:2] not in rows
    } == {1: len(IDENTIFIER_VALUES), 2: 2}
    restored_df = pseudonymize(
        make_documents_df(spark, [row[:2] for row in pseudonymized_rows]),
        SECRET,
        inverse=True,
    )
    assert_rows_equal(restored_df.select("doc_id", "text"), rows)


def test_handles_empty_input_and_rejects_empty_or_missing_secret(spark, tiny_tables):
    assert pseudonymize(make_documents_df(spark, []), SECRET).collect() == []
    with pytest.raises(ValueError):
        pseudonymize(make_documents_df(spark, []), "")
    with pytest.raises(ValueError):
        queries.pseudonymized_documents(spark, tiny_tables)


def test_query_replaces_only_valid_identifiers(spark, small_tables):
    pii_pattern = re.compile(
        r"\S+@\S+\.com\b|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    originals = dict(read_document_texts(small_tables))
    rows = queries.pseudonymized_documents(spark, small_tables, SECRET).collect()
    assert len(rows) == len(originals) and sum(row.n_pseudonyms for row in rows) > 50
    for row in rows:
        pii_values = [
            value
            for value in pii_pattern.findall(originals[row.doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in row.text for value in pii_values) and shape(
            row.text
        ) == shape(originals[row.doc_id])
        assert pii_values or "@" in row.text or row.text == originals[row.doc_id]
