"""Fill-in-the-middle outputs against a plain version on small texts made up for the tests."""

import hashlib

import pytest

from hourcast.llm import middle


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


TEXTS = [None, "", "x", "é😀ß", "ends with <", "S><P", "a <M> b", "<<P<S<M", "word " * 20_000, "😀" * 40_000, "same", "same"]


@pytest.fixture(scope="module")
def rows():
    texts = [(i, t) for i, t in enumerate(TEXTS * 6)]
    return texts + [(3, "another text of this id"), (None, "no id"), (None, "no id"), (5, TEXTS[5]), (5, TEXTS[5])]


@pytest.fixture(scope="module")
def pieces(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, key string, form int")
    return middle.output_pieces(docs.repartition(3))


def test_digests_of_outputs_and_restored_texts(pieces, rows):
    want = sorted(((i, *(e := _expected(i, t))[:4], _sha(e[4]), _sha(t or "")) for i, t in rows), key=str)
    assert sorted((tuple(r) for r in middle.output_digests(pieces).collect()), key=str) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_output_texts(pieces, rows):
    want = sorted(((i, (e := _expected(i, t))[1], e[4]) for i, t in rows), key=str)
    assert sorted((tuple(r) for r in middle.output_texts(pieces).collect()), key=str) == want


def test_markers_across_pieces_and_no_rows(spark, monkeypatch):
    out = middle._Output(1, 1, "psm")
    text = "<P>ab<<S>c>d<M>ef"
    parts = [p for i, c in enumerate(text) for _, p in out.take(i, c)] + [p for _, p in out.end()]
    found = {k: "".join(p[6] for p in parts if p[4] == k) for k in (0, 1, 2)}
    assert found == {0: "ab<", 1: "ef", 2: "c>d"}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert middle.output_digests(middle.output_pieces(empty)).count() == 0
