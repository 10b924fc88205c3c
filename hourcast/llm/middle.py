"""Fill-in-the-middle training texts, assembled by a secondary sort.

A document is cut into prefix, middle and suffix, and its output moves the middle to the
end behind markers.  No task ever holds a whole output: documents leave their task as
pieces of at most `PIECE` code points, keyed by document and output position.  One
shuffle by document and a sort by position bring them into order, and each output
streams past as a sequence of pieces.  Restoration reads that stream, looks for the
markers, gives every part its place in the original text and sorts again in place,
without a second shuffle.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources.tables import read_table

PIECE = 1 << 14  # code points
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Order of the parts in an output, by form.
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE), "plain": ("",)}
# Order of the parts in the original text.
ORIGINAL = {"": 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
_END = 3  # sorts behind all parts of a document


def with_cuts(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Form and cuts of each document, drawn from a hash of the seed and its id.

    Adds form, _first and _second (code points before the middle and before the suffix).  Empty texts and
    those that hold a marker stay plain, so that an output can always be taken apart again.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = [d % (F.char_length("text") + 1) for d in draws[:2]]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.length("text") == 0) | marked | (draws[2] % 100 >= moved_percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    return docs.withColumns({"form": form, "_first": F.least(*cuts), "_second": F.greatest(*cuts)})


def _cut_pieces(batches):
    """Output pieces of whole documents: (key, doc_id, form, position, piece)."""
    for batch in batches:
        keys, ids, texts, forms, firsts, seconds = (column.to_pylist() for column in batch.columns)
        out, size = [], 0
        for key, doc_id, text, form, first, second in zip(keys, ids, texts, forms, firsts, seconds):
            parts = {"": text} if form == "plain" else {
                PREFIX: text[:first], MIDDLE: text[first:second], SUFFIX: text[second:]}
            position = 0
            for marker in LAYOUTS[form]:
                part = marker + parts[marker]
                for at in range(0, max(len(part), 1), PIECE):
                    piece = part[at:at + PIECE]
                    out.append((key, doc_id, form, position, piece))
                    position += len(piece)
                    size += len(piece)
                    if size > 1 << 22:
                        yield _rows(out, _PIECES)
                        out, size = [], 0
        if out:
            yield _rows(out, _PIECES)


_PIECES = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("form", pa.string()), ("position", pa.int64()),
                     ("piece", pa.string())])
_PARTS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("form", pa.string()), ("copies", pa.int64()),
                    ("part", pa.int32()), ("place", pa.int64()), ("text", pa.string())])
_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                      ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _rows(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _in_groups(rows, limit: int, schema: pa.Schema):
    """Record batches of a stream of (size, row), each of about `limit` characters."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n + 50
        if size > limit:
            yield _rows(held, schema)
            held, size = [], 0
    if held:
        yield _rows(held, schema)


def _stream(batches):
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


class _Output:
    """Digest of one output whose pieces arrive in order, and the parts of the original text found in it."""

    def __init__(self, key, doc_id, form):
        self.key, self.doc_id, self.form, self.copies, self.position = key, doc_id, form, 0, -1
        self.sha, self.part, self.place, self.rest = hashlib.sha256(), 0, 0, ""
        self.awaited = [m for m in LAYOUTS[form] if m]

    def _found(self, text: str):
        if text:
            yield len(text), (self.key, self.doc_id, self.form, 0, self.part, self.place, text)
            self.place += len(text)

    def take(self, position: int, piece: str):
        # Equal documents of one task share a key: each position then comes once for every copy.
        if position == 0:
            self.copies += 1
        if position == self.position:
            return
        self.position = position
        self.sha.update(piece.encode())
        text = self.rest + piece
        while self.awaited and (at := text.find(self.awaited[0])) >= 0:
            yield from self._found(text[:at])
            marker = self.awaited.pop(0)
            self.part, self.place, text = ORIGINAL[marker], 0, text[at + len(marker):]
        # A marker may lie across two pieces.
        keep = len(text) - 2 if self.awaited else len(text)
        yield from self._found(text[:max(keep, 0)])
        self.rest = text[max(keep, 0):]

    def end(self):
        yield from self._found(self.rest)
        yield 64, (self.key, self.doc_id, self.form, self.copies, _END, 0, self.sha.hexdigest())


def _take_apart(batches):
    """Digests of the outputs that stream past, and the parts of the original texts with their places."""
    def rows():
        now = None
        for key, doc_id, form, position, piece in _stream(batches):
            if now is None or (now.key, now.doc_id) != (key, doc_id):
                if now is not None:
                    yield from now.end()
                now = _Output(key, doc_id, form)
            yield from now.take(position, piece)
        if now is not None:
            yield from now.end()
    return _in_groups(rows(), 1 << 22, _PARTS)


def _restore(batches):
    """Digests of the original texts, whose parts stream past in order."""
    def rows():
        sha, sizes = hashlib.sha256(), [0, 0, 0]
        for _, doc_id, form, copies, part, _, text in _stream(batches):
            if part < _END:
                sha.update(text.encode())
                sizes[part] += len(text)
                continue
            cut = (None, None) if form == "plain" else sizes[:2]
            for _ in range(copies):
                yield 200, (doc_id, sum(sizes), form, *cut, text, sha.hexdigest())
            sha, sizes = hashlib.sha256(), [0, 0, 0]
    return _in_groups(rows(), 1 << 22, _DIGESTS)


def _join_pieces(batches):
    """Whole outputs of the pieces that stream past."""
    def rows():
        now, held, position, copies = None, [], -1, 0
        for key, doc_id, form, at, piece in _stream(batches):
            if now != (key, doc_id, form):
                for _ in range(copies):
                    yield len(held[0]), (now[1], now[2], "".join(held))
                now, held, position, copies = (key, doc_id, form), [], -1, 0
            copies += at == 0
            if at != position:
                held.append(piece)
                position = at
        for _ in range(copies):
            yield len(held[0]), (now[1], now[2], "".join(held))
    return _in_groups(rows(), 1 << 22, pa.schema([("doc_id", pa.int64()), ("form", pa.string()), ("output", pa.string())]))


def output_pieces(docs: DataFrame, **draws) -> DataFrame:
    """The outputs of all documents in pieces: key, doc_id, form, position (code points before it) and piece.

    A document's pieces follow each other in one partition.  `docs` has doc_id and text; other columns are ignored,
    a null text is empty, and a null id draws like the text "null".  `draws` are the settings of `with_cuts`.  Each
    row gives an output of its own, also if rows share their id or are equal.  An empty table gives no pieces.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # All pieces of a row leave from one task, so its number keeps copies of other tasks apart.
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text", F.spark_partition_id()))
    cut = with_cuts(texts, **draws).select("key", "doc_id", "text", "form", "_first", "_second")
    pieces = cut.mapInArrow(_cut_pieces, "key long, doc_id long, form string, position long, piece string")
    return pieces.repartition("key").sortWithinPartitions("key", "doc_id", "position")


def output_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and the whole output of each document, from its pieces in order."""
    return pieces.mapInArrow(_join_pieces, "doc_id long, form string, output string")


def output_digests(pieces: DataFrame) -> DataFrame:
    """Sizes and digests of each output and of the original text restored from it, without holding either."""
    parts = pieces.mapInArrow(_take_apart, "key long, doc_id long, form string, copies long, part int, place long, text string")
    return parts.sortWithinPartitions("key", "doc_id", "part", "place").mapInArrow(
        _restore, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
        "restored_sha256 string")


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle output and the text restored from it, as digests."""
    return output_digests(output_pieces(read_table(spark, data_dir, "documents")))
