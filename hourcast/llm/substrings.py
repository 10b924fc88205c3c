"""Remove long byte strings that already occurred, by a suffix array refined through bucket pointers.

Suffixes start in buckets of 32-byte strings, and a bucket's identifier is the same on all
workers.  A suffix is filed under the least bucket within its first `length` bytes, which
equal strings share; buckets known to be common come last in that order, so that a suffix
which only reaches into a widespread passage is filed under its own words.  Neighbouring
suffixes with the same such bucket travel as one run.

Sorting runs by bucket and content shows which runs are repeated whole, and which buckets
hold different runs.  Only the latter are opened: their suffixes are sorted by the bucket
at their start, those still together by the bucket 32 bytes further on, and so on to the
full length.  Every round reuses the order and the identifiers of the one before, and
drops the suffixes that have become unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.samples import common_values
from hourcast.llm.text import byte_view, document_blocks, join_ids, least_of, mix, opened, sealed
from hourcast.session import materialize
from hourcast.sources.tables import read_table

_FILED = 32  # bytes of the buckets under which suffixes are filed
_COMMON = np.uint64(1 << 63)
_NO_ID = np.iinfo(np.int64).min  # a missing id is the smallest
_OPEN_BYTES = 1 << 21  # of opened runs that are sorted together


def bucket_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the `length`-byte string at each position, from those of strings half as long."""
    ids, size = data.astype(np.uint64) + np.uint64(1), 1
    while size * 2 <= length:
        ids = join_ids(ids[:-size], ids[size:])
        size *= 2
    return ids if length == size else join_ids(ids[:len(ids) - (length - size)], ids[length - size:])


def suffix_runs(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray = np.zeros(0, np.uint64)):
    """(document, start, count, bucket, content) of runs of neighbouring suffixes filed in one bucket.

    `content` names the set of `length`-byte strings that start in the run.  `common` buckets are filed under last.
    """
    filed = bucket_ids(data, _FILED)
    far = length // _FILED * _FILED
    full = filed[:len(data) - length + 1]
    for at in [*range(_FILED, far - _FILED + 1, _FILED), length - _FILED]:
        full = join_ids(full, filed[at:at + len(full)])
    filed = filed >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, filed), len(common) - 1)
        filed[common[at] == filed] |= _COMMON
    least = least_of(filed, length - _FILED + 1)
    n = len(full)
    # A suffix counts if its string ends within its document.
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = document[:n] == document[length - 1:length - 1 + n]
    first = whole.copy()
    # The bucket's place moves on when its string has just left the window.
    first[1:] &= (least[1:] != least[:-1]) | (filed[:n - 1] == least[:-1]) | ~whole[:-1] | (document[1:n] != document[:n - 1])
    starts = np.flatnonzero(first)
    good = np.append(0, np.cumsum(whole))
    stops = np.append(starts[1:], n)
    counts = good[stops] - good[starts]
    sums = np.append(np.uint64(0), np.cumsum(mix(full)))
    content = mix(sums[starts + counts] - sums[starts])
    return document[starts], starts - offsets[document[starts]], counts, least[starts], content


# A suffix's place is one integer: 24 bits of its text's hash, which order the rows of one id, then its start, and the
# number of suffixes in its run in the last 7 bits.


def _columns(batch):
    return batch.column(0), batch.column(1).to_numpy(zero_copy_only=False), byte_view(batch.column(2))


def _later(bucket, content, ids, places) -> np.ndarray:
    """Which runs of a block repeat one that comes before them in it."""
    order = np.lexsort((places, ids, content, bucket))
    new = np.ones(len(order), bool)
    new[1:] = (bucket[order[1:]] != bucket[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = (ids[order] != ids[first]) | (places[order] != places[first])
    return out


def _find_runs(length: int, common):
    """Runs of all texts.  Those that their own block shows to be repeated get a bucket of their own, so that a passage
    of many documents reaches its bucket once a block."""
    def find(batches):
        for batch in batches:
            _, keys, (offsets, data) = _columns(batch)
            ids, keys = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False), keys & 0xFFFFFF
            for first, last in document_blocks(offsets):
                own = offsets[first:last + 1] - offsets[first]
                if own[-1] < length:
                    continue
                document, starts, counts, bucket, content = suffix_runs(
                    data[offsets[first]:offsets[last]], own, length, common.value)
                document = document + first
                places = (keys[document] << 39) | (starts << 7) | counts
                settled = _later(bucket, content, ids[document], places)
                bucket = np.where(settled, mix(places.astype(np.uint64)), bucket)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(pa.array(document)),
                     pa.array(places), pa.array(settled)], names=["bucket", "content", "doc_id", "place", "settled"])
    return find


def _open_runs(length: int, groups: int):
    """The strings of each document's open runs, packed by group of buckets."""
    def pack(batches):
        for batch in batches:
            _, _, (offsets, data) = _columns(batch)
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            found = batch.column(3)
            runs = found.flatten()
            bucket, places = (runs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            owner = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy(zero_copy_only=False))
            group = (mix(bucket.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            low = offsets[owner] + ((places >> 7) & 0xFFFFFFFF)
            high = low + (places & 127) + length - 1
            rows = []
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(part):
                    text = b"".join(data[a:b].tobytes() for a, b in zip(low[part].tolist(), high[part].tolist()))
                    rows.append((int(group[part[0]]), *sealed((ids[owner[part]], places[part], text))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "size", "packed"])
    return pack


def equal_strings(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (as indices into `at`) whose first `length` bytes another one shares, and the group of each.

    Each round sorts the suffixes that are still together by the bucket that many bytes further on.
    """
    pointers = bucket_ids(data, _FILED)
    still, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for further in [*range(0, length - _FILED, _FILED), length - _FILED]:
        pointer = pointers[at[still] + further]
        order = np.lexsort((pointer, group))
        still, group, pointer = still[order], group[order], pointer[order]
        new = np.ones(len(still) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (pointer[1:] != pointer[:-1])
        shared = ~(new[:-1] & new[1:])
        still, group = still[shared], np.cumsum(new[:-1])[shared]
    return still, group


def _refine(length: int):
    """Repeated suffixes of the open runs of one group of buckets, as runs."""
    def repeated(packed):
        ids, places = (np.concatenate(c) for c in list(zip(*packed))[:2])
        data = np.frombuffer(b"".join(text for _, _, text in packed), np.uint8)
        counts = places & 127
        begin = np.cumsum(counts + length - 1) - (counts + length - 1)
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found, group = equal_strings(data, np.repeat(begin, counts) + step, length)
        run = np.repeat(np.arange(len(ids)), counts)[found]
        doc, place = ids[run], (places[run] & ~127) + (step[found] << 7)
        order = np.lexsort((place, doc, group))
        doc, place, group = doc[order], place[order], group[order]
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
        late = (doc != doc[first]) | (place != place[first])
        doc, place = doc[late], place[late]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 128)
        head = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
        first = np.flatnonzero((np.arange(len(doc)) - head) % 127 == 0)
        sizes = np.diff(np.append(first, len(doc)))
        doc = doc[first]
        return pa.RecordBatch.from_arrays([pa.array(doc, mask=doc == _NO_ID), pa.array(place[first] + sizes)], names=["doc_id", "place"])

    def refine(batches):
        now, held = None, []
        for batch in batches:
            for part, size, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if part != now and held:
                    yield repeated(held)
                    held = []
                now = part
                held.append(opened(size, packed))
        if held:
            yield repeated(held)
    return refine


def _cut(length: int, whole_characters: bool):
    """Remaining bytes of each document once the strings of all repeated suffixes are gone."""
    def cut(batches):
        for batch in batches:
            ids, _, (offsets, data) = _columns(batch)
            rows = []
            for i, places in enumerate(batch.column(3).to_pylist()):
                own = data[offsets[i]:offsets[i + 1]]
                edge = np.zeros(len(own) + 1, np.int32)
                if places:
                    places = np.array(places, np.int64)
                    starts = (places >> 7) & 0xFFFFFFFF
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + (places & 127) + length - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                removed = int(gone.sum())
                if whole_characters and removed:
                    lead = np.flatnonzero((own & 0xC0) != 0x80)
                    gone = np.repeat(np.maximum.reduceat(gone, lead), np.diff(np.append(lead, len(own))))
                rows.append((len(own), removed, spans, own[~gone].tobytes()))
            size, removed, spans, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column(4), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "row", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def common_buckets(docs: DataFrame) -> np.ndarray:
    """Buckets that many documents of a bounded sample hold, ascending, as suffixes are filed under them."""
    def buckets(texts):
        offsets, data = byte_view(texts)
        for i in np.flatnonzero(np.diff(offsets) >= _FILED):
            yield np.unique(bucket_ids(data[offsets[i]:offsets[i + 1]], _FILED) >> np.uint64(1))
    return common_values(docs, buckets)


def remove_repeats(docs: DataFrame, length: int = 100, carry: list[str] = (), whole_characters: bool = False) -> DataFrame:
    """Remove every byte that a `length`-byte string covers which also starts earlier.

    Earlier is a smaller doc_id, or an earlier start in the same document.  Strings are
    judged on the input and never cross documents.  `docs` has doc_id and text (as
    UTF-8; null is empty); the columns named in `carry` are returned too.  Returns
    n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the remaining bytes,
    for every input row; with `whole_characters`, characters of which a byte is removed
    are left out of it.  Rows that share an id come in the order of a hash of their
    texts; rows that share id and text are one document.  A null id is the smallest.
    """
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    carried = F.struct(*carry) if carry else F.lit(0)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), "text", carried.alias("row"))
    common = docs.sparkSession.sparkContext.broadcast(common_buckets(docs))
    found = texts.select("doc_id", "key", "text").mapInArrow(
        _find_runs(length, common), "bucket long, content long, doc_id long, place long, settled boolean")

    in_order = Window.partitionBy("bucket").orderBy("content", "doc_id", "place")
    all_rows = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = found.select(
        "bucket", "content", "doc_id", "place", "settled", F.lag(F.struct("content", "doc_id", "place")).over(in_order).alias("before"),
        (F.first("content").over(all_rows) != F.last("content").over(all_rows)).alias("mixed"))
    new = F.col("before").isNull() | (F.col("before.content") != F.col("content"))
    itself = same("before.doc_id", "doc_id") & (F.col("before.place") == F.col("place"))
    whole = F.col("settled") | (~new & ~itself)
    # The first run of each content is refined where its bucket has other contents.
    marked = marked.filter(whole | (new & F.col("mixed")))
    marked = materialize(marked.select("bucket", "doc_id", "place", whole.alias("whole")))

    def with_places(places: DataFrame, value: str, how: str) -> DataFrame:
        listed = places.groupBy(F.col("doc_id").alias("_id"), F.shiftright("place", 39).alias("_key")).agg(
            F.collect_set(F.expr(value)).alias("places"))
        joined = texts.join(listed, same("doc_id", "_id") & (F.col("key").bitwiseAND(0xFFFFFF) == F.col("_key")), how)
        return joined.select("doc_id", "key", "text", "places", "row")

    still_open = marked.filter(~F.col("whole"))
    groups = (still_open.agg(F.sum(F.expr(f"(place & 127) + {length - 1}"))).first()[0] or 0) // _OPEN_BYTES + 1
    opened_runs = with_places(still_open, "struct(bucket, place)", "inner").select("doc_id", "key", "text", "places")
    packed = opened_runs.mapInArrow(_open_runs(length, groups), "part long, size long, packed binary")
    repeated = packed.repartition(groups // 8 + 8, "part").sortWithinPartitions("part").mapInArrow(
        _refine(length), "doc_id long, place long")
    gone = marked.filter("whole").select("doc_id", "place").unionByName(repeated)
    row_type = texts.schema["row"].dataType.simpleString()
    kept = with_places(gone, "place", "left").mapInArrow(
        _cut(length, whole_characters), f"doc_id long, row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.select("doc_id", *[F.col(f"row.{c}").alias(c) for c in carry], "n_bytes", "n_removed", "n_spans", "kept")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without repeated 100-byte strings."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
