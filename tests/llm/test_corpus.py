"""Text corpus operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hourcast.llm import (fingerprints, jaccard, licenses, mixing, neighbours, packing, quality, substrings, toxicity,
                          url_filter)
from hourcast.llm.components import components
from hourcast.session import ensure_checkpoint_dir

TEXT = "doc_id long, text string, source string, _bin string"


@pytest.fixture(scope="module", autouse=True)
def shared_folder(spark, tmp_path_factory):
    ensure_checkpoint_dir(spark, str(tmp_path_factory.mktemp("checkpoints")))


def _words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "ré", "su", "te"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented words: copies, near copies, shared passages, a long text, and odd rows."""
    base = [_words(i, 60) for i in range(12)]
    edited = [b.replace(" ", " x", 1) for b in base[:6]]
    shared = [_words(90 + i, 20) + " " + base[0][50:260] + " " + _words(70 + i, 20) for i in range(4)]
    odd = [None, "", " \n\t ", "one", "a" * 700, base[0], base[0], "\n".join([base[1][:120]] * 5), _words(5, 6000), "  two  blanks "]
    return dict(enumerate(base + edited + shared + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, TEXT).repartition(3)


def test_repeated_substrings_by_brute_force(docs, texts):
    got = {r.doc_id: r for r in substrings.remove_repeats(docs, carry=["source"]).collect()}
    assert len(got) == len(texts)
    seen = set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), sum(gone), spans, kept)


def test_repeated_substrings_with_null_and_repeated_ids(spark):
    text = _words(1, 50)
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (7, _words(2, 50))], "doc_id long, text string")
    got = sorted((r.doc_id is not None, r.n_removed > 0) for r in substrings.remove_repeats(rows).collect())
    assert got == [(False, False), (True, False), (True, True), (True, True)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_jaccard_groups_by_brute_force(docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, width, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]] and sum(n for _, n in pieces) <= 2048


def test_packing_keeps_the_end_of_text_mark_as_one_id():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    coder = packing.ByteBpe(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    # Marks put into texts for the test.
    for text in ("one<|endoftext|>two", "<|endoftext|>", "a  b <|endoftext|> \n c<|endoftext|><|endoftext|>", "<|endoftext|"):
        ids = np.frombuffer(coder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids and ids.count(50256) == text.count("<|endoftext|>")


def test_nearest_against_all_pairs(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(3000, 24))
    vectors[50] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true = {(q, int(v)) for q in range(0, 3000, 20) for v in np.argsort(-scores[q], kind="stable")[:20]}
    assert len(got) == 150 * 20 and all(abs(r.score - scores[r.query_id, r.vec_id]) < 1e-9 for r in got)
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)
    few = neighbours.nearest(table.filter("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert neighbours.nearest(table.filter("vec_id < 0"), F.lit(True)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), f"s{i % 4}" if i % 4 else None) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.pareto_mix(table).toPandas()
    assert len(got) == 4000 and (got.taken <= 3 * got["size"]).all() and (got.taken == got.copies * got["size"]).all()
    sums = got.groupby(got.source.fillna("none")).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(sums.taken - sums.target) <= 7).all() and abs(sums.target.sum() - sums["size"].sum()) < 1e-6
    again = mixing.pareto_mix(table.repartition(5)).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()


def test_longer_documents_are_likelier_to_be_drawn(spark):
    rows = [(i, "w " * (400 if i % 2 else 10), f"s{i % 3}") for i in range(6000)]
    got = mixing.pareto_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    part = got[got.source == "s0"]  # takes half of its words
    drawn = part.groupby("size").copies.mean()
    assert drawn[400] > drawn[10] > 0


def test_targets_stop_at_their_limit(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert got["b"] == 3.0 and got["a"] == pytest.approx(198 / 4) and got[None] == pytest.approx(198 * 3 / 4)


def test_quality_learns_on_held_out_texts():
    good, bad = [_words(i, 40) for i in range(300)], [_words(i, 20).upper() + "!!" for i in range(300, 400)]
    model = quality.fit(good[:200] + bad[:70], np.array([1] * 200 + [0] * 70))
    import pyarrow as pa

    scores = model.score(pa.array(good[200:] + bad[70:] + [None, ""]))
    assert (scores[:100] > 0.5).mean() > 0.95 and (scores[100:130] < 0.5).mean() > 0.95 and scores[-1] == scores[-2]
    assert 0 < quality.fit(["a"], np.array([1])).score(pa.array(["b"]))[0] < 1
    # Texts of white space only have no features.
    assert quality.fit(good[:50] + bad[:50] + [" \n", "\t"], np.array([1] * 50 + [0] * 50 + [1, 0])).score(pa.array(good[60:61]))[0] > 0.5
    assert 0 < quality.fit([" ", "\n"], np.array([0, 1])).score(pa.array(["b"]))[0] < 1


def test_toxicity_scores_clauses():
    # Insults made up for the test.
    toxic = [_words(i, 20) + " you zorgling. " + _words(i + 900, 10) for i in range(40)]
    clean = [_words(i, 30) for i in range(100, 300)]
    grammar = toxicity.fit(toxic + clean, np.array([1] * 40 + [0] * 200))
    assert grammar.score("You are a zorgling.") > 0.9 > 0.2 > grammar.score(_words(999, 30))
    assert grammar.score("never a zorgling") < grammar.score("you zorgling")
    assert grammar.score(None) == grammar.score("") < 0.3


def test_license_phrases_and_notices(spark):
    rows = {
        1: "The MIT License, the mit-license and MIT. Licenses", 2: "under the GNU General Public License", 3: None, 4: "",
        5: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files", 6: "a general license for public use", 7: "Apache\nLicense"}
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(table).collect()}
    assert got[1].places == [1, 4] and got[1].n_words == 9 and got[1].labels == ["mit"]
    assert got[2].places == [3] and got[2].phrase_labels == ["gpl"] and got[7].labels == ["apache"]
    assert got[5].phrase_labels == [] and got[5].labels == ["mit"] and got[5].score > 0.9
    assert all(got[i].labels == [] and got[i].score == 0 for i in (3, 4, 6))


def test_a_long_licence_text_takes_time_in_proportion(spark):
    text = "permission license apache software " * 60_000
    got = licenses.scan(spark.createDataFrame([(1, text + "MIT License")], "doc_id long, text string")).first()
    assert got.places == [240_000] and got.n_words == 240_002


def test_url_rules_and_templates(spark):
    urls = {
        1: "https://WWW.Example.com/en/1?x#y", 2: "http://m.example.com/en/2", 3: "http://a.net/es/3", 4: "http://a.net/en/3",
        5: "no scheme", 6: None, 7: "http://b.org", 8: "ftp://example.com#frag/en/"}
    table = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(table).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2][2:] == ("example.com/en/", "block") and got[3][2:] == ("net/es/", "block") and got[4][2:] == (None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow") and got[8] == ("example.com", "", None, "allow") and len(got) == 8


def test_fingerprints_recover_differing_paragraphs(spark):
    lines = [f"paragraph {i}" for i in range(40)]
    rows = [("\n".join(lines), "\n".join(lines[:37] + ["new"])), ("\n".join(lines), "\n".join(lines[30:] + ["x"] * 3)), ("a", "a"), (None, "")]
    table = spark.createDataFrame(rows, "text string, edited string").coalesce(1)
    digests = table.select(fingerprints.paragraph_digests(F.col("text")).alias("a"), fingerprints.paragraph_digests(F.col("edited")).alias("b"))
    for r in digests.withColumn("found", fingerprints.difference("a", "b")).collect():
        assert {(x.n, x.k) for x in r.found} == {(1, k) for k in set(r.a) - set(r.b)} | {(-1, k) for k in set(r.b) - set(r.a)}
    got = fingerprints.compare_versions(table.withColumn("other_digests", F.lit(None).cast("array<bigint>"))).collect()
    assert [round(r.near_edited, 3) for r in got] == [round(37 / 41, 3), round(10 / 41, 3), 1.0, 1.0]
    assert got[2].fingerprint == got[2].edited_fingerprint and got[0].fingerprint == got[1].fingerprint


def test_short_texts_keep_their_likeness_when_the_end_changes(spark):
    texts = [_words(i, 40)[:n] for i, n in enumerate((18, 30, 60, 120, 350))]
    rows = [(t, t[:len(t) - len(t) // 3] + "#" * (len(t) // 3)) for t in texts]
    table = spark.createDataFrame(rows, "text string, edited string").withColumn(
        "other_digests", fingerprints.paragraph_digests(F.lit(_words(99, 80))))
    got = fingerprints.compare_versions(table).collect()
    assert all(r.near_edited > 0 and r.near_other == 0 for r in got) and got[-1].near_edited > 0.4


def test_pipeline_stages_with_repeated_rows_and_null_ids(spark):
    a, b, c = (_words(i, 60) for i in (201, 202, 203))
    rows = [(1, a, "s"), (1, a, "s"), (1, a, "s"), (2, a, "s"), (None, b, "s"), (None, b, "s"), (None, c, "s"), (None, a, "s"),
            (3, "", "s"), (3, "", "s"), (None, None, "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    order = lambda rows: sorted(map(repr, map(tuple, rows)))
    assert order(kept) == order([(1, a, "s"), (None, b, "s"), (None, c, "s"), (3, "", "s"), (3, "", "s"), (None, None, "s")])
    # A single source gives each of its documents once.
    assert order(corpus_pipeline.mix_sources(spark, table, "").collect()) == order(rows)


def test_pipeline_stages_keep_clashing_columns_and_replacement_characters(spark, small_dir):
    same = _words(301, 60)
    rows = [(i, f"\ufffd {_words(i, 30)} {same} é{i}", "s", "k", 1, "r", 0.1) for i in range(400, 406)]
    names = "doc_id long, text string, source string, kept string, n_removed int, row string, quality_score double"
    table = spark.createDataFrame(rows, names)
    cut = corpus_pipeline.remove_repeated_passages(spark, table, "")
    got = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == table.columns and got[400].text == rows[0][1]
    assert all("\ufffd" in r.text and (r.kept, r.n_removed, r.row) == ("k", 1, "r") for r in got.values())
    assert len(got[401].text) < len(rows[1][1]) - 90
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources, corpus_pipeline.keep_quality):
        out = stage(spark, table, small_dir)
        assert out.columns == table.columns and {tuple(r) for r in out.collect()} <= set(rows)


def test_empty_tables(spark, docs):
    none = docs.filter("doc_id < 0")
    assert substrings.remove_repeats(none).count() == 0 and jaccard.near_duplicates(none).count() == 0
    assert mixing.pareto_mix(none).count() == 0 and licenses.scan(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0


def test_nearest_among_many_equal_vectors_takes_the_smallest_ids(spark):
    random = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(900)] + [(i, random.normal(size=4).tolist()) for i in range(900, 1000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = neighbours.nearest(table, F.col("vec_id") == 5, k=7, block=100).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 30.0) for i in (0, 1, 2, 3, 4, 6, 7)]


def test_template_blocked_on_one_host_is_blocked_on_hosts_without_rules(spark):
    urls = [f"http://a.example.com/en/{i}" for i in range(40)] + [f"http://b.example.org/en/{i}" for i in range(5)]
    urls += [f"http://b.example.org/about/{i}" for i in range(5)] + [None, "no url"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    verdicts = {r.page_id: (r.rule, r.verdict) for r in got}
    assert len(got) == len(urls)
    assert {verdicts[i] for i in range(40)} == {("example.com/en/", "block")}
    assert {verdicts[i] for i in range(40, 45)} == {(None, "block")}
    assert {verdicts[i] for i in range(45, 52)} == {(None, "allow")}
