"""Find licence texts with a positional index of rare licence words.

The index holds every content word of the licence notices with its places.  The
corpus tells how rare each word is.  Each document looks up its rarest licence
words; places that agree on where a notice would start are a candidate, which
counts if the notice's key words all stand where they should.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.session import materialize
from hourcast.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence, and its label.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: (label, notice, key words): the opening sentences of common licence notices.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "hereby granted free charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution source binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by", "this work is licensed under a creative commons attribution license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "licensed cc nc"),
)

#: Words of notices that any English text has; the index leaves them out.
COMMON = frozenset("a and any are as by can is in it of or that the this to under use with you met not 0 2 3 4".split())

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def notice_index(notices=NOTICES) -> list[tuple[int, str, int, bool]]:
    """(notice, word, place, whether it is a key word) of each content word."""
    return [(n, word, place, word in keys.split()) for n, (_, text, keys) in enumerate(notices)
            for place, word in enumerate(text.split()) if word not in COMMON]


def phrase_places(hits: Column, phrase: str) -> Column:
    """Places where the phrase's words follow each other; `hits` has all of a text's index words, in order."""
    words = phrase.split()

    def stands(hit: Column, i: Column) -> Column:
        found = hit["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            later = F.get(hits, i + k)
            found = found & F.coalesce((later["word"] == word) & (later["at"] == hit["at"] + k), F.lit(False))
        return found

    return F.transform(F.filter(hits, stands), lambda hit: hit["at"])


def scan(docs: DataFrame, notices=NOTICES, phrases=PHRASES, rarest: int = 16, cover: float = 0.6) -> DataFrame:
    """Licences in each document (doc_id, text; more columns are ignored), one row per input row.

    Returns doc_id, n_words, the places of all `phrases`, their labels, the labels of
    notices of which aligned rare words cover a share of at least `cover`, and a score:
    1 for a phrase, else the best cover.  Null and empty texts have no words and no
    labels.  Repeated rows are scanned one by one.
    """
    index = notice_index(notices)
    words = sorted({w for _, w, _, _ in index} | {w for phrase, _ in phrases for w in phrase.split()})
    tokens = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    hit = lambda word, i: F.when(word.isin(words), F.struct(word.alias("word"), i.alias("at")))
    found = docs.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_words"),
        F.filter(F.transform("tokens", hit), lambda h: h.isNotNull()).alias("hits"))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))

    # How rare each index word is in all documents: one row per word of the index.
    with_word = found.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
    total = found.count()
    rarity = with_word.groupBy("word").agg((F.log(F.lit(total + 1.0) / F.count("*"))).alias("idf"))
    spark = docs.sparkSession
    postings = spark.createDataFrame(index, "notice int, word string, place int, key boolean")
    postings = postings.join(rarity, "word", "left").withColumn("idf", F.coalesce("idf", F.log(F.lit(total + 1.0))))
    postings = postings.withColumn("rank", F.row_number().over(Window.partitionBy("notice").orderBy(F.desc("idf"), "place")))
    rare = F.col("rank") <= rarest
    totals = postings.groupBy("notice").agg(
        F.greatest(F.sum(F.when(rare, F.col("idf"))), F.lit(1e-9)).alias("weight"), F.count_if("key").alias("n_keys"))
    postings = postings.filter(rare | F.col("key")).join(totals, "notice")
    postings = materialize(postings.select("notice", "word", "place", F.when(rare, F.col("idf")).otherwise(0.0).alias("idf"),
                                           "key", "weight", "n_keys"))

    own = found.select("row", F.inline("hits"))
    aligned = own.join(F.broadcast(postings), "word").groupBy("row", "notice", (F.col("at") - F.col("place")).alias("start"))
    # A place holds one word, so the key words all stand where they should if as many are aligned.
    aligned = aligned.agg((F.sum("idf") / F.first("weight")).alias("cover"), (F.count_if("key") == F.first("n_keys")).alias("has_keys"))
    aligned = aligned.filter("has_keys")
    label = F.element_at(F.array(*[F.lit(name) for name, _, _ in notices]), F.col("notice") + 1)
    matched = aligned.filter(F.col("cover") >= cover).groupBy("row").agg(
        F.collect_set(label).alias("notices"), F.least(F.max("cover"), F.lit(1.0)).alias("cover"))

    based = found.select("row", "doc_id", "n_words", *[phrase_places(F.col("hits"), p).alias(f"p{i}") for i, (p, _) in enumerate(phrases)])
    starts = F.concat(*[F.col(f"p{i}") for i in range(len(phrases))])
    base = F.filter(F.array(*[F.when(F.size(f"p{i}") > 0, F.lit(name)) for i, (_, name) in enumerate(phrases)]), lambda x: x.isNotNull())
    based = based.select("row", "doc_id", "n_words", starts.alias("places"), F.array_distinct(base).alias("base"))
    joined = based.join(matched, "row", "left")
    everything = F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "places", F.array_sort("base").alias("phrase_labels"), F.array_sort(everything).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = scan(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
