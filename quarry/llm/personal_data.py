"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, ``://`` and words that
announce an identifier.  A parser for each kind of data then reads outwards from its anchor and
checks what it found (octet range, Luhn, digit count, IBAN remainder).  The next anchor of a kind counts only
after what its parser has read, so long unbroken strings cost no more than prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed.  The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
# Words before an account number or a credential, in any case.
ACCOUNT_CUES = ("iban", "account", "konto", "compte", "cuenta", "ssn", "passport")
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@")
_CUE = re.compile(r"[^\W\d]+")
_GAP = re.compile(r"[\s:=#\"']{0,8}")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
# Six digits in one piece, or nine in groups: shorter groups are often years.
_NUMBER = re.compile(r"[0-9]{6,}(?:[ -]?[0-9])*|[0-9](?:[ -]?[0-9]){8,}")
_SECRET = re.compile(r"\s{0,4}[:=]\s{0,4}[\"']?([^\s\"']{8,})")


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind as in ``KINDS`` and then start.

    Positions count code points and ends are exclusive.  Spans of one kind do not overlap; spans of
    different kinds may.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    read = dict.fromkeys(KINDS, 0)  # how far each parser has come
    for end, (anchor, size) in _anchors().iter(text or ""):
        at = end + 1 - size
        for kind, parse in _PARSERS[anchor]:
            if at >= read[kind]:
                start, stop, valid = parse(text, at, read[kind])
                read[kind] = max(read[kind], stop)
                if valid:
                    found[kind].append((start, stop))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _email(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    start = at
    while start > floor and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else (at, floor, False)


def _ip(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    m = _IP.match(text, at)
    if not m:
        return at, _DIGITS.match(text, at).end(), False
    return at, m.end(), all(
        len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))


def _card(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    m = _CARD.match(text, at)
    if not m:
        return at, at + 1, False
    digits = m[0].replace(" ", "").replace("-", "")
    return at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits)


def _phone(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    m = _PHONE.match(text, at)
    if not m:
        return at, at + 1, False
    return at, m.end(), 8 <= sum(map(str.isdigit, m[0])) <= 15


def _login(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    m = _USER_INFO.match(text, at + 3)
    return (at + 3, m.end() - 1, True) if m else (at, at + 3, False)


def _account(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    cue_end = _CUE.match(text, at).end()
    start = _GAP.match(text, cue_end).end()
    if code := _IBAN.match(text, start):  # it may run into the words after it
        ends = [i + 1 for i in range(start, code.end()) if text[i] not in " -"]
        for end in reversed(ends[14:]):
            if _iban(text[start:end].replace(" ", "").replace("-", "")):
                return start, end, True
    number = _NUMBER.match(text, start)
    return (start, number.end(), True) if number else (at, cue_end, False)


def _secret(text: str, at: int, floor: int) -> tuple[int, int, bool]:
    cue_end = _CUE.match(text, at).end()
    m = _SECRET.match(text, cue_end)
    return (m.start(1), m.end(1), True) if m else (at, cue_end, False)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _iban(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


_PARSERS = {"@": [("email", _email)], "+": [("phone", _phone)], "digit": [("ip", _ip), ("card", _card)],
            "://": [("login", _login)], "account": [("account", _account)],
            "secret": [("secret", _secret)]}
_BUILT: list[ahocorasick.Automaton] = []


def _anchors() -> ahocorasick.Automaton:
    """The automaton, built once in each process."""
    if not _BUILT:
        words = ahocorasick.Automaton()
        for anchor, spellings in (("@", "@"), ("+", "+"), ("digit", "0123456789"), ("://", ["://"])):
            for word in spellings:
                words.add_word(word, (anchor, len(word)))
        for anchor, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
            for word in (form for cue in cues for form in (cue, cue.upper(), cue.capitalize())):
                words.add_word(word, (anchor, len(word)))
        words.make_automaton()
        _BUILT.append(words)
    return _BUILT[0]


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` with ``spans`` an array of ``(kind, start, end)``, one row per document.

    A null or empty text has no spans.  Null ids and repeated rows are kept as they are.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)]
                     for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"))


def mask_text(text: str | None) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and, if there is such a column, ``n_chars`` anew.

    All rows and other columns stay as they are; a null text stays null.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text)

    out = docs.withColumn("text", masked(F.col("text").cast("string")))
    if "n_chars" not in docs.columns:
        return out
    return out.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), F.col("n_chars")))
