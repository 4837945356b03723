"""Anchor expansion against plain patterns, and masking."""

from __future__ import annotations

import re
from time import process_time

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import personal_data
from tests.llm.odd_rows import odd_documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


@settings(max_examples=1500, deadline=None)
@given(st.text("a@@.+-_0123456789( )é\n", max_size=40))
def test_base_kinds_equal_their_patterns(text):
    want = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
    assert [s for s in personal_data.find_spans(text) if s[0] in PATTERNS] == want


def test_known_spans_and_masking():
    # Made-up data: documentation addresses, a test card number and the IBAN of the standard's example.
    text = 'Ask jo@example.com, 192.0.2.7, 4111 1111 1111 1111, +49 30 1234567, IBAN GB82 WEST 1234 5698 7654 32 or ftp://me:pw@x.org'
    assert [text[a:b] for _, a, b in personal_data.find_spans(text)] == [
        "jo@example.com", "pw@x.org", "192.0.2.7", "4111 1111 1111 1111", "+49 30 1234567", "me:pw",
        "GB82 WEST 1234 5698 7654 32"]
    masked = personal_data.mask_text(text)
    assert masked.startswith("Ask [EMAIL], [IP], [CARD], [PHONE], IBAN [ACCOUNT] or ftp://[")
    assert personal_data.mask_text("clean text, 12 pages") == "clean text, 12 pages"


def test_numbers_after_a_cue_are_masked_to_their_end():
    # Made-up numbers.
    masked = {"account " + "7" * 60: "account [ACCOUNT]", "the account 2019 2020 report": "the account 2019 2020 report",
              "ssn 123-45-6789.": "ssn [ACCOUNT].", "account 123456": "account [ACCOUNT]", "iban: none": "iban: none"}
    assert {text: personal_data.mask_text(text) for text in masked} == masked


def test_address_parts_may_have_any_number_of_zeros():
    zeros = "0" * 5000
    assert personal_data.find_spans(f"{zeros}.0.{zeros}7.255") == [("ip", 0, 10008)]
    assert personal_data.find_spans(f"1.2.3.{zeros}256") == []


def test_long_runs_take_linear_time():
    for part in ("a", "1", "+1", "a@", "1.", "account", "token", "iban ", "secret=", "account 12 ", "0.", "://a"):
        times = []
        for size in (200_000, 800_000):
            began = process_time()
            personal_data.find_spans(part * (size // len(part)))
            times.append(process_time() - began)
        assert times[1] < 10 * times[0] + 0.5, part


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert personal_data.personal_data(docs).count() == docs.count()
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.where("doc_id in (3, 4)").orderBy("doc_id").collect()] == ["", None]
    assert personal_data.personal_data(docs.limit(0)).count() == 0
