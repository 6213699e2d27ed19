"""Byte-level encoding, decoding and token counts."""

from __future__ import annotations

import hashlib

import pytest

from moneytrail.llm.byte_bpe import decode, default_ranks, encode, encoding, encoding_digests, id_text
from moneytrail.llm.token_counts import count_tokens, token_spans

TEXTS = [
    "", None, " ", "plain words, and more.", "don't we'll 'sour", "tabs\t\tand\n\n\n  breaks  \n x", "x" * 700, "word " * 300, " " * 400 + "a", "naïve 漢字漢字 🙂🙂 ümlaut " * 30,
    "<|endoftext|> isn't special", "1234567890" * 60 + " a\n" * 40, "a" * 90 + "   " * 40 + "'re" * 50,
]


def test_pieces_encode_like_the_whole(spark):
    rows = [(i, text, "clash", [0]) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "clash", [0]), (None, TEXTS[7], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, ids array<int>")
    for chunk, overlap in ((65_536, 256), (50, 16), (7, 5)):
        found = encode(docs, chunk_chars=chunk, overlap=overlap).collect()
        want = sorted((str(i), encoding(default_ranks()).encode_ordinary(text or "")) for i, text, *_ in rows)
        assert sorted((str(r.doc_id), list(r.ids)) for r in found) == want
    digests = {r.doc_id: r for r in encoding_digests(encode(docs, chunk_chars=50, overlap=16)).collect()}
    for i, text in enumerate(TEXTS):
        ids = encoding(default_ranks()).encode_ordinary(text or "")
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encoding_digests(encode(docs.limit(0))).count() == 0


def test_ids_as_text():
    import numpy as np

    ids = np.array([0, 9, 10, 50_255, 7])
    assert id_text(ids, 50_256) == b"0 9 10 50255 7" and id_text(ids[:0], 50_256) == b""
    assert decode(ids[:0], default_ranks()) == b""


def test_token_spans_cover_the_text():
    for text in filter(None, TEXTS):
        first, last = token_spans(text, default_ranks())
        assert first[0] == 0 and last[-1] == len(text) - 1
        assert all(b in (a, a + 1) for a, b in zip(last, first[1:], strict=False))


@pytest.mark.parametrize("rule", ["first", "last"])
def test_lines_share_out_all_tokens(spark, rule):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, section int")
    found = count_tokens(docs, rule=rule).collect()
    for i, text in enumerate(TEXTS):
        rows = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.n_tokens for r in rows) == len(encoding(default_ranks()).encode_ordinary(text or ""))
        assert rows[0].start == 0 and rows[-1].end == len(text or "")


def test_given_sections_may_overlap_and_cut_tokens(spark):
    # " second" is one token; the border lies inside it
    sections = [("a", 0, 8), ("b", 8, 12), ("all", 0, 12), (None, 12, 99)]
    docs = spark.createDataFrame([(1, "first second", sections), (2, "x", None)], "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>")
    counts = lambda rule: {r.section: (r.n_tokens, r.n_crossing) for r in count_tokens(docs, sections="parts", rule=rule).collect()}
    assert counts("first") == {"a": (2, 1), "b": (0, 0), "all": (2, 0), None: (0, 0)}
    assert counts("last") == {"a": (1, 0), "b": (1, 1), "all": (2, 0), None: (0, 0)}
    with pytest.raises(ValueError):
        count_tokens(docs, rule="middle")
    assert count_tokens(docs.limit(0)).count() == 0
