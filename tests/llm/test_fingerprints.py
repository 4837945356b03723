"""I-Match fingerprints: equal texts, edited texts, odd rows."""

from __future__ import annotations

import numpy as np

from quarry.llm import imatch
from tests.llm.odd_rows import odd_documents, prose


def test_lexicon_holds_the_band_of_document_frequencies(spark):
    rows = [(i, "everywhere " + ("some " if i % 10 == 0 else "") + f"only{i}") for i in range(1000)]
    lexicon = imatch.fit_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string"), band=(1.0, 5.0))
    known = np.unpackbits(np.frombuffer(lexicon, np.uint8)).astype(bool)
    assert [bool(known[imatch.term_hashes(w)[0] % imatch.SLOTS]) for w in ("everywhere", "some", "only7")] == [False, True, False]


def test_edited_texts_stay_closer_than_others():
    every = np.ones(imatch.SLOTS, bool)
    for words in (30, 300, 3000):
        close, far = [], []
        for seed in range(20):
            text, other = prose(seed, words).replace("1", chr(97 + seed)), prose(seed + 50, words).replace("2", chr(97 + seed))
            cut = len(text) // 3
            mark = imatch.fingerprint(text, every)
            close.append(imatch.likeness(mark, imatch.fingerprint(text[:-cut] + other[:cut], every)))
            far.append(imatch.likeness(mark, imatch.fingerprint(other, every)))
            assert imatch.likeness(mark, imatch.fingerprint(text.upper(), every)) == 1.0
        assert np.mean(close) > np.mean(far)


def test_texts_without_a_listed_term_are_told_apart():
    none = np.zeros(imatch.SLOTS, bool)
    short, other = (imatch.fingerprint(text, none) for text in ("This.", "Re."))
    assert imatch.likeness(short, other) == 0 and short == imatch.fingerprint("this", none)
    assert imatch.fingerprint("", none) == imatch.fingerprint(None, none) == imatch.fingerprint(" .", none)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = imatch.fingerprint_documents(docs, imatch.fit_lexicon(docs)).collect()
    marks = {}
    for row, text in zip(rows, (r.text for r in docs.collect())):
        assert marks.setdefault(text or "", row.fingerprint) == row.fingerprint
    assert len(rows) == docs.count()
    assert imatch.fingerprint_documents(docs.limit(0), imatch.fit_lexicon(docs.limit(0))).count() == 0
