"""Token alignment against the tokenizers' own output and a search over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import token_alignment
from quarry.llm.token_alignment import align_tokens, byte_level_vocabulary, merge_path, piece_vocabulary
from tests.llm.odd_rows import odd_documents

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FIRST, SECOND = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
TEXTS = ["The river's old stone  bridge, 1998 — é\U0001f600!", " lead", "trail ", "  ", " ", "\n\n a\t b \r\n", "x",
         "</s> <|endoftext|> <0x41> <s>", "naïve Straße 日本語 текст", "a▁b", " no break​", "0" * 30,
         "don't we'll", "", None, "the the the cat", "ﬁne ́e", "\x00\x01",
         "x\n  y\xa0  z\x1c  !\x1c ! \u2003 q", "  two  spaces \n"]


def own_tokens(texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
    """What both tokenizers make of whole texts."""
    first = Tokenizer.from_file(str(FIRST))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(SECOND))
    return ([e.ids for e in first.encode_batch([" " + t for t in texts], add_special_tokens=False)],
            second.encode(texts))


@pytest.fixture(scope="module")
def vocabularies():
    return byte_level_vocabulary(FIRST.read_bytes()), piece_vocabulary(SECOND.read_bytes())


def test_words_apart_have_the_tokens_of_the_whole_text(vocabularies):
    texts = [t for t in TEXTS if t] + [" ".join(TEXTS[i % 10] for i in range(k, k + 20)) for k in range(10)]
    words = token_alignment._Words(vocabularies)
    for text, *want in zip(texts, *own_tokens(texts)):
        for vocabulary, ids in zip(vocabularies, want):
            if b"".join(vocabulary.token_bytes[i] for i in ids) != f" {text}".encode():
                want = [[], []]
        assert [ids.tolist() for ids in words.tokens(text)] == want, text


@pytest.mark.parametrize("piece", [1, 2, 7, 256])
def test_merging_in_pieces_gives_every_overlap(piece):
    draw = np.random.default_rng(piece)
    for last in [1, 2, 5, 40, 300] * 4:
        a, b = (np.unique(np.append(draw.integers(1, last + 1, draw.integers(0, last + 1)), last)) for _ in range(2))
        start_a, start_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        want = [(i, j) for i, j in product(range(len(a)), range(len(b)))
                if max(start_a[i], start_b[j]) < min(a[i], b[j])]
        assert list(zip(*(x.tolist() for x in merge_path(a, b, piece)))) == want


def slow_alignment(texts: list[str | None], vocabularies) -> list[tuple]:
    """Per text: tokens, groups, overlaps, digest, summed counts and overlaps with the best partner."""
    found, counts = [], Counter()
    a_bytes, b_bytes = (v.token_bytes for v in vocabularies)
    for text, a, b in zip(texts, *own_tokens([t or "" for t in texts])):
        whole = f" {text}".encode()
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            found.append((0, 0, [], []))
            continue
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((a_bytes, a), (b_bytes, b))]
        links = [(x, y) for (x, i), (y, j) in product(zip(a, range(len(a))), zip(b, range(len(b))))
                 if max(ends[0][i - 1] if i else 0, ends[1][j - 1] if j else 0) < min(ends[0][i], ends[1][j])]
        groups, at = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, own) if at < e <= end)
                                   for ids, own in zip((a, b), ends)))
            at = end
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[k] for k in links), sum(counts[k] == best[k[1]] for k in links))
            for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("at_once", [1, 50, 1 << 18])
def test_texts_are_aligned_as_by_a_search_over_all_pairs(spark, monkeypatch, vocabularies, at_once):
    monkeypatch.setattr(token_alignment, "TOKENS_AT_ONCE", at_once)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    rows = align_tokens(docs, FIRST.read_bytes(), SECOND.read_bytes()).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == slow_alignment(TEXTS, vocabularies)


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    rows = align_tokens(docs, FIRST.read_bytes(), SECOND.read_bytes()).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    assert {r.doc_id for r in rows if r.n_a == 0 and r.doc_id} == {3, 4}
    assert align_tokens(docs.limit(0), FIRST.read_bytes(), SECOND.read_bytes()).count() == 0
