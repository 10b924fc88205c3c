"""Remove long word windows that an earlier document already has, through super-k-mers.

The word pairs of a window are ordered by a hash, pairs known to be common last; the
least one is the window's minimiser.  Equal windows have equal minimisers, so they meet
in the same bucket.  Neighbouring windows that share a minimiser travel there as one
packed string of words instead of one by one.  In the bucket all windows are sorted, and
each run of equal ones shows which document has it first.

Windows that an earlier document of the same block repeats are settled before anything
is sent.  A passage that a third of all documents hold therefore reaches its bucket once
a block, and the windows that reach over its border are filed under their rarer pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.samples import common_values
from hourcast.llm.text import WordHasher, byte_view, document_blocks, join_ids, least_of, mix, opened, sealed
from hourcast.sources.tables import read_table

GRAM = 2  # words of a minimiser
BLOCK = 1 << 24  # bytes of text whose strings are packed together
BUCKET = 1 << 25  # bytes of text a bucket is meant to hold
_COMMON = np.uint64(1 << 63)
_NO_ID = np.iinfo(np.int64).min  # a missing id is the smallest


def word_table(data: np.ndarray, borders: np.ndarray, size: int = 1 << 20):
    """(hash, start, end) of all words in `data`, hashed in pieces of about `size` bytes cut at white space."""
    hasher, parts, at = WordHasher(), [], 0
    while at < len(data):
        stop = min(at + size, len(data))
        while stop < len(data):  # move on to the next white space
            ahead = data[stop:stop + 4096]
            blank = np.flatnonzero((ahead == 32) | ((ahead >= 9) & (ahead <= 13)))
            if len(blank):
                stop += int(blank[0])
                break
            stop = min(stop + 4096, len(data))
        inside = borders[(borders > at) & (borders < stop)] - at
        words, starts, ends = hasher.words(data[at:stop], inside, lower=False)
        parts.append((words, starts + at, ends + at))
        at = stop
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def window_ids(words: np.ndarray, width: int) -> np.ndarray:
    """Identifier of the `width` words that start at each word, built from those of half as many."""
    ids, size = words, 1
    while size * 2 <= width:
        ids = join_ids(ids[:-size], ids[size:])
        size *= 2
    return ids if size == width else join_ids(ids[:len(ids) - (width - size)], ids[width - size:])


def minimisers(words: np.ndarray, windows: np.ndarray, width: int, common: np.ndarray) -> np.ndarray:
    """What each window is filed under: its least word pair, or itself if all of its pairs are common."""
    grams = mix(window_ids(words, GRAM))
    order = grams >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        order = np.where(common[at] == grams, order | _COMMON, order)
    least = least_of(order, width - GRAM + 1)
    return np.where(least >= _COMMON, mix(windows), least)


def _runs(values: np.ndarray, wanted: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of wanted neighbours with equal value and owner."""
    places = np.flatnonzero(wanted)
    if not len(places):
        return places, places
    new = np.ones(len(places), bool)
    a, b = places[:-1], places[1:]
    new[1:] = (b != a + 1) | (values[a] != values[b]) | (owner[a] != owner[b])
    first = np.flatnonzero(new)
    return places[first], np.diff(np.append(first, len(places)))


def first_owner(ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The least owner of each identifier, at every place."""
    order = np.argsort(ids, kind="stable")
    new = np.ones(len(ids), bool)
    new[1:] = ids[order[1:]] != ids[order[:-1]]
    group = np.cumsum(new) - 1
    out = np.empty(len(ids), owner.dtype)
    out[order] = np.minimum.reduceat(owner[order], np.flatnonzero(new))[group] if len(ids) else owner
    return out


def _places(ids, keys, owner, starts, counts) -> pa.RecordBatch:
    """Rows that name windows by document, first word and number."""
    ids = pa.array(ids[owner], mask=ids[owner] == _NO_ID)
    return pa.RecordBatch.from_arrays([ids, pa.array(keys[owner]), pa.array(starts), pa.array(counts)],
                                      names=["doc_id", "key", "start", "count"])


def _pack(width: int, n_buckets: int, common):
    """Packed strings of super-k-mers by bucket, and the windows that are settled in their block."""
    def block(ids, keys, borders, data) -> Iterator[tuple]:
        words, starts, ends = word_table(data, borders)
        if len(words) < width:
            return
        document = np.searchsorted(borders, starts, side="right") - 1
        first_word = np.searchsorted(document, np.arange(len(ids)))
        windows = window_ids(words, width)
        n = len(windows)
        owner = document[:n]
        whole = owner == document[width - 1:]
        least = np.full(n, np.iinfo(np.int64).max)
        least[whole] = first_owner(windows[whole], ids[owner[whole]])
        settled = whole & (least < ids[owner])
        at, counts = _runs(np.zeros(n, np.int8), settled, owner)
        if len(at):
            # They pass through a bucket of their block's number as they are.
            mine = int(mix(windows[:1])[0] % np.uint64(n_buckets))
            yield mine, True, (ids[owner[at]], keys[owner[at]], at - first_word[owner[at]], counts)
        filed = minimisers(words, windows, width, common.value)
        at, counts = _runs(filed, whole & ~settled, owner)
        bucket = (mix(filed[at]) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if not len(part):
                continue
            here, some = at[part], counts[part]
            docs, local = np.unique(owner[here], return_inverse=True)
            low, high = starts[here], ends[here + some + width - 2]
            text = b"\n".join(data[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist()))
            yield int(bucket[part[0]]), False, (
                ids[docs], keys[docs], local.astype(np.uint32), (here - first_word[owner[here]]).astype(np.uint32),
                some.astype(np.uint32), text)

    def pack(batches):
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            offsets, data = byte_view(batch.column(2))
            for first, last in document_blocks(offsets, BLOCK):
                own = offsets[first:last + 1] - offsets[first]
                rows = [(b, s, *sealed(content)) for b, s, content in block(
                    ids[first:last], keys[first:last], own, data[offsets[first]:offsets[last]])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "settled", "size", "packed"])
    return pack


def _unpack(width: int, packed: list[tuple]):
    """Windows of a bucket's strings: identifier, document, first word."""
    ids, keys, owner, windows, starts, base = [], [], [], [], [], 0
    for docs, doc_keys, local, first, counts, text in packed:
        words, _, _ = word_table(np.frombuffer(text, np.uint8), np.zeros(0, np.int64))
        counts = counts.astype(np.int64)
        # Each string has `width` - 1 words more than windows.
        begin = np.cumsum(counts + width - 1) - (counts + width - 1)
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        windows.append(window_ids(words, width)[np.repeat(begin, counts) + step])
        starts.append(np.repeat(first.astype(np.int64), counts) + step)
        owner.append(np.repeat(local.astype(np.int64) + base, counts))
        ids.append(docs)
        keys.append(doc_keys)
        base += len(docs)
    return tuple(map(np.concatenate, (ids, keys, owner, windows, starts)))


def _sort_bucket(width: int, packed: list[tuple]):
    """Windows of a bucket that a smaller document has too, as runs."""
    ids, keys, owner, windows, starts = _unpack(width, packed)
    late = first_owner(windows, ids[owner]) < ids[owner]
    if late.any():
        owner, starts = owner[late], starts[late]
        order = np.lexsort((starts, owner))
        owner, starts = owner[order], starts[order]
        at, counts = _runs(starts - np.arange(len(starts)), np.ones(len(starts), bool), owner)
        yield _places(ids, keys, owner[at], starts[at], counts)


def _count(width: int):
    def count(batches):
        bucket, held = None, []
        for batch in batches:
            for b, settled, size, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if settled:
                    ids, keys, starts, counts = opened(size, packed)
                    yield _places(ids, keys, np.arange(len(ids)), starts, counts)
                    continue
                if b != bucket and held:
                    yield from _sort_bucket(width, held)
                    held = []
                bucket = b
                held.append(opened(size, packed))
        if held:
            yield from _sort_bucket(width, held)
    return count


def _cut(width: int):
    def cut(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist()):
                words = (text or "").encode().split()
                if not places:
                    rows.append((len(words), 0, b" ".join(words)))
                    continue
                edge = np.zeros(len(words) + 1, np.int32)
                for p in places:
                    edge[p["start"]] += 1
                    edge[p["start"] + p["count"] + width - 1] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                rows.append((len(words), int(gone.sum()), b" ".join(words[i] for i in np.flatnonzero(~gone))))
            n, removed, kept = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "n_words", "n_removed", "kept"])
    return cut


def common_grams(docs: DataFrame) -> np.ndarray:
    """Word pairs that many documents of a bounded sample hold, ascending."""
    def grams(texts):
        offsets, data = byte_view(texts)
        for i in range(len(offsets) - 1):
            words, _, _ = word_table(data[offsets[i]:offsets[i + 1]], np.zeros(0, np.int64))
            if len(words) >= GRAM:
                yield np.unique(mix(window_ids(words, GRAM)))
    return common_values(docs, grams)


def remove_repeated_windows(docs: DataFrame, width: int = 13, carry: list[str] = ()) -> DataFrame:
    """Remove every word that a window of `width` words covers which also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are; windows never cross documents and are judged
    on the input.  `docs` has doc_id and text (null: no words).  Returns row (a struct of doc_id and the columns named
    in `carry`), n_words, n_removed and kept, the remaining words joined by single spaces, for every input row.  Rows
    that share an id never remove each other's words; a null id is the smallest.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), "text",
                        F.struct(F.col("doc_id").cast("long").alias("doc_id"), *carry).alias("row"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Super-k-mers overlap, so that they hold about three times the text.
    n_buckets = 3 * size // BUCKET + 1
    common = docs.sparkSession.sparkContext.broadcast(common_grams(docs))
    packed = texts.select("doc_id", "key", "text").mapInArrow(
        _pack(width, n_buckets, common), "bucket long, settled boolean, size long, packed binary")
    # Several buckets a task even out their sizes.
    places = packed.repartition(n_buckets // 2 + 8, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _count(width), "doc_id long, key long, start long, count long")
    listed = places.groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("start", "count")).alias("places"))
    found = texts.join(listed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    row_type = texts.schema["row"].dataType.simpleString()
    return found.select("row", "places", "text").mapInArrow(
        _cut(width), f"row {row_type}, n_words long, n_removed long, kept string")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without windows of 13 words that an earlier one has."""
    kept = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
