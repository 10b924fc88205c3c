"""Join of documents whose shingle sets have a high Jaccard similarity.

Two sets that are similar enough share one of a few leading shingles in any fixed
order.  Documents with such a shingle in common form a tile; in it, sets of near
sizes are compared by hashed bitmaps, whose differing bits bound the true
difference from below.  What passes forms small families, whose sorted sets are
then intersected exactly.  Equal sets are compared once, however many documents
have them, and a tile returns a tree of links, not its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.components import components
from hourcast.llm.samples import common_values
from hourcast.llm.text import WordHasher, byte_view, document_blocks, mix, shingles
from hourcast.session import materialize
from hourcast.sources.tables import read_table

BITS = 256  # of the narrowest bitmap


def _shingle_blocks(column, width: int):
    """(first, last, sorted hashes, borders) for blocks of a text column's documents."""
    offsets, data = byte_view(column)
    hasher = WordHasher()
    for first, last in document_blocks(offsets):
        own = offsets[first:last + 1] - offsets[first]
        words, starts, _ = hasher.words(data[offsets[first]:offsets[last]], own)
        owner = np.searchsorted(own, starts, side="right") - 1
        yield first, last, *shingles(words, owner, last - first, width)


def bitmap_widths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bits for sets of these sizes: a power of two at which unlike sets differ in more bits than like ones may."""
    most = 2 * sizes * (100 - percent) / (100 + percent)
    return 1 << np.ceil(np.log2(np.maximum(BITS, 2.5 * most))).astype(np.int64)


def bitmaps(hashes: np.ndarray, borders: np.ndarray, percent: int) -> list[bytes]:
    """A bitmap per set: bit i is set if an odd number of hashes leave i when divided by the bitmap's width."""
    sizes = np.diff(borders)
    widths, out = bitmap_widths(sizes, percent), [b""] * len(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for width in np.unique(widths):
        chosen = np.flatnonzero(widths == width)
        for part in np.array_split(chosen, -(-len(chosen) * width // (1 << 22))):
            row = np.full(len(sizes), -1)
            row[part] = np.arange(len(part))
            inside = row[owner] >= 0
            bit = (hashes[inside] % np.uint64(width)).astype(np.int64)
            odd = np.bincount(row[owner[inside]] * width + bit, minlength=len(part) * width) & 1
            packed = np.packbits(odd.astype(np.uint8).reshape(len(part), width), axis=1)
            for i, bits in zip(part, packed):
                out[i] = bits.tobytes()
    return out


class Bitmaps:
    """Bitmaps of several widths.  Halves of a bitmap, XORed, are the bitmap of half the width."""

    def __init__(self, rows):
        rows = list(rows)
        self.width, self.row = np.array([len(r) for r in rows], np.int64), np.zeros(len(rows), np.int64)
        self.stored, self.folded = {}, {}
        for width in np.unique(self.width):
            chosen = np.flatnonzero(self.width == width)
            self.row[chosen] = np.arange(len(chosen))
            self.stored[width] = np.frombuffer(b"".join([rows[i] for i in chosen]), np.uint64).reshape(len(chosen), -1)

    def _at(self, stored: int, width: int) -> np.ndarray:
        if (stored, width) not in self.folded:
            full = self.stored[stored]
            self.folded[stored, width] = np.bitwise_xor.reduce(full.reshape(len(full), stored // width, width // 8), axis=1)
        return self.folded[stored, width]

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Differing bits of each pair: no more than the sets' differing members."""
        out = np.zeros(len(left), np.int64)
        a, b = self.width[left], self.width[right]
        for x, y in set(zip(a.tolist(), b.tolist())):
            pairs, width = np.flatnonzero((a == x) & (b == y)), min(x, y)
            bits = self._at(x, width)[self.row[left[pairs]]] ^ self._at(y, width)[self.row[right[pairs]]]
            out[pairs] = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        return out


def may_link(bits: Bitmaps, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs have near sizes and few enough differing bits to be similar."""
    near = np.minimum(sizes[left], sizes[right]) * 100 >= np.maximum(sizes[left], sizes[right]) * percent
    at = np.flatnonzero(near)
    most = (100 - percent) * (sizes[left[at]] + sizes[right[at]])
    near[at] = bits.apart(left[at], right[at]) * (100 + percent) <= most
    return near


def link_tree(bits: Bitmaps, sizes: np.ndarray, rows: np.ndarray, percent: int, exact=None) -> np.ndarray:
    """For each of `rows`, the place of the first row that similar pairs lead to, through others if need be.

    Rows are compared only until they hang together.  `exact(i, others)` decides on
    pairs that the bitmaps let pass; without it they count as similar.
    """
    root = np.arange(len(rows))
    for i in range(len(rows) - 1):
        others = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
        if not len(others):
            if (root == root[0]).all():
                break
            continue
        others = others[may_link(bits, sizes, np.full(len(others), rows[i]), rows[others], percent)]
        if exact is not None and len(others):
            others = others[exact(i, others)]
        if len(others):
            joined = np.unique(np.append(root[others], root[i]))
            root[np.isin(root, joined)] = joined[0]
    return root


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of shingles that many documents of a bounded sample hold, ascending.

    They go last in the order of shingles, which keeps tiles small.  Any order gives the same links.
    """
    return common_values(docs, lambda texts: (hashes for _, _, hashes, _ in _shingle_blocks(texts, width)))


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document: text_key, digest and size of its shingle set, bitmap, and leading shingles."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def describe(batches):
        late = common.value
        for batch in batches:
            for first, last, hashes, borders in _shingle_blocks(batch.column(2), width):
                sizes = np.diff(borders)
                owner = np.repeat(np.arange(last - first), sizes)
                spread = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
                digest = mix(spread[borders[1:]] - spread[borders[:-1]] + sizes.astype(np.uint64))
                if len(late) and len(hashes):
                    at = np.minimum(np.searchsorted(late, hashes), len(late) - 1)
                    order = np.lexsort((late[at] == hashes, owner))  # stable: hashes ascend within each part
                    hashes = hashes[order]
                lead = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                kept = np.arange(len(hashes)) - np.repeat(borders[:-1], sizes) < np.repeat(lead, sizes)
                part = batch.slice(first, last - first)
                bits = pa.array(bitmaps(hashes, borders, percent), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(digest.view(np.int64)), pa.array(sizes), bits,
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lead)).astype(np.int32)),
                                              pa.array(hashes[kept].view(np.int64)))],
                    names=["doc_id", "text_key", "digest", "n", "bits", "leading"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, "doc_id long, text_key long, digest long, n long, bits binary, leading array<long>")


def candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Trees of links (a, b) between distinct sets that share a leading shingle and whose bitmaps are near enough."""
    tiles = sets.select(F.explode("leading").alias("shingle"), "digest")
    # Most shingles lead one set only; bitmaps go where there is something to compare.
    tiles = tiles.withColumn("members", F.count("*").over(Window.partitionBy("shingle"))).filter("members > 1")
    tiles = tiles.select("shingle", "digest").join(sets.select("digest", "n", "bits"), "digest")

    def compare(frames):
        held = None
        for rows in frames:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = int(np.searchsorted(rows["shingle"].to_numpy(), rows["shingle"].iloc[-1]))
            held, rows = rows.iloc[last:], rows.iloc[:last]
            yield trees(rows)
        if held is not None:
            yield trees(held)

    def trees(rows):
        shingle, digest, size, bits = rows["shingle"].to_numpy(), rows["digest"].to_numpy(), rows["n"].to_numpy(), Bitmaps(rows["bits"])
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])) if len(rows) else np.zeros(0, int)
        ends = np.append(starts[1:], len(rows)) if len(rows) else starts
        pairs = ends - starts == 2  # most tiles: all at once
        i = starts[pairs]
        i = i[may_link(bits, size, i, i + 1, percent)]
        left, right = [digest[i]], [digest[i + 1]]
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            root = link_tree(bits, size, np.arange(start, end), percent)
            own = digest[start:end]
            moved = root != np.arange(end - start)
            left.append(own[moved])
            right.append(own[root[moved]])
        return pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).drop_duplicates()

    return tiles.select("shingle", "digest", "n", "bits").repartition("shingle").sortWithinPartitions("shingle", "digest").mapInPandas(compare, "a long, b long").distinct()


def exact_links(docs: DataFrame, families: DataFrame, width: int, percent: int, block: int = 3000) -> DataFrame:
    """Trees of true links (a, b) within families.

    `families` has doc_id, text_key, digest and family of one document per set.
    A family over `block` sets is compared in pairs of blocks, each a task's work.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    families = families.join(sizes, "family").withColumn("part", F.expr("pmod(xxhash64(digest), parts)"))
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    texts = keyed.join(families, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))

    def shingled(batches):
        for batch in batches:
            for first, last, hashes, borders in _shingle_blocks(batch.column(0), width):
                part = batch.slice(first, last - first)
                raw = [hashes[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(raw, pa.binary())],
                                                 names=["digest", "family", "part", "parts", "hashes"])

    sets = texts.select("text", "digest", "family", F.col("part").cast("int"), "parts").mapInArrow(
        shingled, "digest long, family long, part int, parts int, hashes binary")
    sets = sets.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    sets = sets.select("digest", "family", "hashes", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("digest")
        rows = rows.iloc[np.argsort(rows["hashes"].str.len().to_numpy(), kind="stable")]
        digest = rows["digest"].to_numpy()
        size = rows["hashes"].str.len().to_numpy() // 8
        borders, hashes = np.append(0, np.cumsum(size)), np.frombuffer(b"".join(rows["hashes"]), np.uint64)

        def exact(i, others):
            own = hashes[borders[i]:borders[i + 1]]
            theirs = np.concatenate([hashes[borders[k]:borders[k + 1]] for k in others])
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            shared = np.add.reduceat((own[at] == theirs).astype(np.int64), np.append(0, np.cumsum(size[others]))[:-1])
            return 100 * shared >= percent * (size[i] + size[others] - shared)

        root = link_tree(Bitmaps(bitmaps(hashes, borders, percent)), size, np.arange(len(rows)), percent, exact)
        moved = root != np.arange(len(rows))
        return pd.DataFrame({"a": digest[moved], "b": digest[root[moved]]})

    return sets.groupBy("family", "i", "j").applyInPandas(compare, "a long, b long")


def _grouped(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """For each distinct set of the documents' shingle sets, its group and its first document, null ids last."""
    own = sets.filter("n > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"), F.first("n").alias("n"),
        F.first("bits").alias("bits"), F.first("leading").alias("leading"))
    own = materialize(own)
    near = components(candidate_links(own, percent))
    families = own.join(near, F.col("digest") == F.col("node")).select(
        F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"), "digest", F.col("component").alias("family"))
    linked = components(exact_links(docs, families, width, percent))
    return own.select("digest", "first").join(linked, F.col("digest") == F.col("node"), "left").select(
        "digest", "first", F.coalesce("component", "digest").alias("group"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text; more columns are ignored) that links connect.

    Two documents are linked when their sets of `width`-word shingles have a Jaccard
    similarity of `percent` / 100 or more.  Words are split at ASCII white space and A-Z
    is lower-cased; fewer than `width` words are one shingle.  Returns one row per input
    row: doc_id, n_shingles and component_id, the smallest doc_id of the group.  Null
    texts and texts without words have no shingles and are linked with nothing.  Rows
    that repeat an id are documents of their own; null ids name a group only if it has
    no others.
    """
    sets = materialize(shingle_sets(docs, width, percent))
    grouped = _grouped(docs, sets, width, percent)
    names = grouped.groupBy("group").agg(F.min("first.doc_id").alias("component_id"))
    named = grouped.join(names, "group").select("digest", "component_id")
    result = sets.select("doc_id", "digest", "n").join(named, "digest", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def first_of_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of `near_duplicates`, that of the smallest id, with all columns of `docs`.

    Rows that repeat id and text are in one group, so one of them stays.  Rows
    without words are in no group and all stay.
    """
    # The sets are read once here, so they needn't be stored.
    grouped = _grouped(docs, shingle_sets(docs, width, percent), width, percent)
    first = grouped.groupBy("group").agg(F.min("first").alias("first")).select(
        F.struct("first.doc_id", "first.text_key").alias("_row"))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    # Equal structs may hold nulls, so null ids are told apart by their texts.
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    once = docs.filter(has_words).withColumn("_row", row).dropDuplicates(["_row"])
    return once.join(first, "_row", "left_semi").select(docs.columns).unionByName(docs.filter(~has_words))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents by links of similarity 0.9 on three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
