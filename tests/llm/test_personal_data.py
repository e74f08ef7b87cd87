"""Spans against plain regular expressions; all addresses and numbers are made up."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventlens.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and pd.luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                yield kind, *m.span()


def base_spans(text):
    return [(s["kind"], s["start"], s["end"]) for s in pd.find_spans(text) if s["kind"] in pd.BASE_KINDS]


@given(st.text("ab@.é-+_ 0123456789()", max_size=60))
def test_equal_to_plain_patterns(text):
    assert base_spans(text) == list(plain_spans(text))


@given(st.text("0123456789 -", min_size=12, max_size=24))
def test_cards_equal_to_plain_patterns(text):
    assert base_spans(text) == list(plain_spans(text))


def test_checksums_and_context():
    assert pd.luhn("4111111111111111") and not pd.luhn("4111111111111112")
    kinds = lambda text: [s["kind"] for s in pd.find_spans(text)]
    assert kinds("transfer to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("transfer to GB82 WEST 1234 5698 7654 33 today") == []
    assert kinds("call 030 1234567 now") == ["local_phone"]
    assert kinds("sum 030 1234567 now") == []


@pytest.mark.parametrize("number", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES9121000418450200051332"])
@pytest.mark.parametrize("behind", ["", " BIC", " EUR", " BIC ABCD EF", " IBAN", " SWIFT", ", BIC"])
def test_words_behind_an_account_number(number, behind):
    found = pd.find_spans(f"Account {number}{behind} today")
    assert [(s["start"], s["end"]) for s in found if s["kind"] == "iban"] == [(8, 8 + len(number))]


@pytest.mark.parametrize("unit", ["a", "1", "@", "a@", "1.", "+1(", "1-", "AB12"])
def test_long_texts_take_linear_time(unit):
    assert pd.find_spans(unit * 100_000) is not None


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "é a@b.cd", "x"), (2, "a@b.cd", "x"), (2, "a@b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, [s.start for s in r.spans]) for r in pd.personal_data(docs).collect())
    assert found == [(0, [2]), (1, []), (1, []), (2, [0]), (2, [0])]
    assert pd.personal_data(docs.limit(0)).count() == 0
