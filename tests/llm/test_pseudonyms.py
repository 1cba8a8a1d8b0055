"""Pseudonyms are valid, stay linked, keep their format and can be turned back."""

from __future__ import annotations

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.pseudonyms import Feistel, Pseudonymiser, luhn_digit, pseudonymise

HIDE, SHOW = Pseudonymiser(b"a key for tests"), Pseudonymiser(b"a key for tests", back=True)


def test_feistel_is_a_permutation():
    network = Feistel(b"k")
    for size in (1, 2, 3, 10, 1000):
        moved = [network.permute("x", v, size) for v in range(size)]
        assert sorted(moved) == list(range(size))
        assert [network.permute("x", v, size, back=True) for v in moved] == list(range(size))


def check(value):
    text = f"see {value}, and {value}."
    hidden, count = HIDE.replace(text)
    assert count == 2 and SHOW.replace(hidden)[0] == text
    new = re.fullmatch(r"see (.*), and \1\.", hidden)[1]
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value) or "." in value
    return new


@settings(max_examples=150, deadline=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)), st.sampled_from(["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y"]))
def test_dates(day, form):
    new = check(day.strftime(form))
    assert re.fullmatch(r"\d{4}-\d\d-\d\d|\d\d([/.])\d\d\1\d{4}", new)


@settings(max_examples=150, deadline=None)
@given(st.text("0123456789", min_size=12, max_size=18))
def test_cards(payload):
    new = check(payload + luhn_digit(payload))
    assert luhn_digit(new[:-1]) == new[-1]


@settings(max_examples=150, deadline=None)
@given(st.tuples(*[st.integers(0, 255)] * 4))
def test_addresses(parts):
    assert max(map(int, check(".".join(map(str, parts))).split("."))) < 256


def test_other_forms_and_invalid_values():
    # Made-up contact details for the test.
    assert check("+49 (123) 456-7890")[0:2] == "+4"
    assert re.fullmatch(r"[a-z]{4}\.\d\d@mail\.example\.com", check("jane.42@mail.example.com"))
    assert len(check("7.2.2003")) == 8
    for text in ["2020-02-30", "4111111111111112", "300.1.1.1", "1.2.3.4.5", "no numbers", "", "12:30", "@home", None]:
        assert HIDE.replace(text) == (text, 0)


@settings(max_examples=150, deadline=None)
@given(st.text("0123456789", min_size=15, max_size=15), st.sampled_from([" 12/25", " 123", " 12", ", 12/25"]), st.booleans())
def test_cards_before_other_digits(payload, after, spaced):
    number = payload + luhn_digit(payload)
    alone = HIDE.replace(number)[0]
    form = (lambda n: " ".join(n[i : i + 4] for i in range(0, 16, 4))) if spaced else str
    hidden, count = HIDE.replace(form(number) + after)
    if luhn_digit(number[:12]) != number[12]:  # else a shorter number is valid too
        assert count == 1 and hidden == form(alone) + after
    assert SHOW.replace(hidden)[0] == form(number) + after


def test_numbers_end_where_they_should():
    # Made-up numbers for the test.
    for before, value, after in [
        ("", "+1 555 123 4567", " 12 people"), ("", "555-123-4567", ""), ("call ", "(555) 123-4567", "."), ("", "123-45-6789", ""),
        ("", "2020-05-06", "T10:00:00Z"), ("to ", "DE89 3704 0044 0532 0130 00", ", now"), ("", "GB82WEST12345698765432", ""),
    ]:
        hidden, count = HIDE.replace(before + value + after)
        assert count == 1 and hidden != before + value + after and SHOW.replace(hidden)[0] == before + value + after
        assert hidden == before + HIDE.replace(value)[0] + after
    for text in ["DE88 3704 0044 0532 0130 00", "000-12-3456", "123-00-6789"]:
        assert HIDE.replace(text) == (text, 0)


def test_on_spark(spark):
    text = "card 4111111111111111 of 2001-05-06"
    rows = [(1, text, 7), (2, None, 7), (3, "", 7), (4, text, 7), (4, text, 7), (5, "x 4111111111111111 " * 20_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    hidden = pseudonymise(docs, b"k")
    got = sorted(hidden.collect(), key=lambda r: r.doc_id)
    assert [r.n_replaced for r in got] == [2, 0, 0, 2, 2, 20_000]
    assert got[0].text == got[3].text != text and got[0].text.split()[1] in got[5].text
    assert sorted(r.text or "" for r in pseudonymise(hidden, b"k", back=True).collect()) == sorted(t or "" for _, t, _ in rows)
    assert pseudonymise(docs.limit(0), b"k").count() == 0
