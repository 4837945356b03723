"""Every document meets the next one, whatever the number of ranges."""

from __future__ import annotations

import pytest

from quarry.llm.neighbours import with_next_text


@pytest.mark.parametrize("rows", [0, 1, 2, 7, 400])
def test_next_text_in_descending_order_of_ids(spark, rows):
    texts = {(1 << 60) + i * 3: f"{i}" for i in range(rows)} | ({None: "no id"} if rows > 2 else {})
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    order = sorted((i for i in texts if i is not None), reverse=True) + [None] * (None in texts)
    want = {doc: texts[following] for doc, following in zip(order, order[1:] + order[:1])}
    for ranges in (None, 1, 9):
        got = with_next_text(docs, ranges).collect()
        assert {r.doc_id: r.next for r in got} == want and len(got) == len(texts)


def test_rows_that_share_an_id_stay(spark):
    docs = spark.createDataFrame([(i // 40, "same") for i in range(100)] + [(None, "same")] * 5, "doc_id bigint, text string")
    got = with_next_text(docs, 4).collect()
    assert len(got) == 105 and all(r.next == "same" for r in got)
    alone = with_next_text(docs.where("doc_id is null"), 4).collect()
    assert len(alone) == 5 and all(r.next == "same" for r in alone)
