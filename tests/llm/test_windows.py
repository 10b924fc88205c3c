"""Repeated word windows against brute force, on texts made up for the tests."""

import random

import numpy as np
import pytest

from hourcast.llm import windows
from hourcast.session import ensure_checkpoint_dir


def _text(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    passage = _text(1, 40)
    texts = [_text(i, 60) for i in range(10, 20)]
    texts += [f"{_text(i, 15)} {passage}\n{_text(i + 500, 9)}" for i in range(30, 50)]
    texts += [None, "", " \t\n", "one two", texts[0], texts[0], "again and " * 30, "again and " * 9, texts[1].upper(),
              texts[2].replace(" ", " \n "), _text(7, 5000, 12), "\x0bodd\xa0blank " + texts[3], passage, "é" * 900]
    rows = list(enumerate(texts))
    random.Random(3).shuffle(rows)
    return rows + [(4, texts[5]), (4, texts[5]), (None, texts[6]), (None, None)]


@pytest.mark.parametrize("width", [13, 8])
def test_windows_by_brute_force(spark, rows, width, monkeypatch, tmp_path):
    ensure_checkpoint_dir(spark, str(tmp_path))
    split = [(-1 if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - width + 1):
            w = tuple(words[k:k + width])
            first[w] = min(first.get(w, i), i)
    want = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < i:
                gone.update(range(k, k + width))
        want.append((i, "s", len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, source string, places int")
    got = windows.remove_repeated_windows(docs.repartition(3), width, carry=["source"]).collect()
    assert sorted((-1 if r.row.doc_id is None else r.row.doc_id, r.row.source, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_long_texts_are_hashed_in_pieces():
    data = np.frombuffer((b"some words " * 900) + b"x" * 9000 + b" end", np.uint8)
    border = np.array([500])
    whole = windows.word_table(data, border, 1 << 20)
    pieces = windows.word_table(data, border, 1000)
    assert all((a == b).all() for a, b in zip(whole, pieces)) and len(whole[0]) == 1802


def test_no_documents(spark):
    assert windows.remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0
