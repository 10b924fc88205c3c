"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest goes
to one cell in each of three rows, and a cell keeps the count and the XOR of its
digests.  Subtracting two tables cancels what both texts have.  Cells with one
digest left give it away; taking it out of its other cells frees more, until all
differing digests are known.  If cells remain, the difference was too large, and
larger tables are tried, up to a width at which comparing the digests themselves
costs less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each row of the table that a fingerprint stores.
STORED = 10
#: Cells in each row of the largest table that is tried.
LARGEST = 64
_CELLS = "array<struct<n:int,k:bigint,c:bigint>>"


def paragraph_digests(text: Column, lead: int = 12, step: int = 20) -> Column:
    """Distinct digests of short parts of the text's paragraphs: the first `lead` characters, then steps of `step`.

    The short lead gives even a text of 17 characters a part that a change
    at its end leaves alone.  Null and empty texts have none.
    """
    pattern = rf"(?<![^\n])[^\n]{{1,{lead}}}|[^\n]{{1,{step}}}"
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _bind(value: str, name: str, body: str) -> str:
    """SQL of `body` with `name` standing for `value`, which is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _place(digests: str, width: str) -> str:
    """Cells of `digests`, an array of (n, k), in three rows of `width` cells.

    Digests are dealt to runs of about sqrt(width) cells first and then to the
    cells, so that no cell looks through all of them.
    """
    entries = (f"transform({digests}, x -> named_struct('n', x.n, 'k', x.k, 'c', cast(hash(x.k) as bigint), 'r0', pmod(x.k, w),"
               f" 'r1', pmod(shiftright(x.k, 20), w), 'r2', pmod(shiftright(x.k, 40), w)))")
    rows = []
    for r in range(3):
        cells = (f"transform(sequence(b, least(b + g, w) - 1), i -> aggregate(filter(d, x -> x.r{r} = i),"
                 f" named_struct('n', 0, 'k', 0L, 'c', 0L),"
                 f" (s, x) -> named_struct('n', s.n + x.n, 'k', s.k ^ x.k, 'c', s.c ^ x.c)))")
        run = _bind(f"filter(e, x -> x.r{r} >= b and x.r{r} < b + g)", "d", cells)
        rows.append(f"flatten(transform(sequence(0L, w - 1, g), b -> {run}))")
    placed = _bind("cast(ceil(sqrt(w)) as bigint)", "g", _bind(entries, "e", f"concat({', '.join(rows)})"))
    return _bind(f"cast({width} as bigint)", "w", placed)


def table(digests: str, width: str) -> str:
    """SQL of the lookup table of an array of digests."""
    return _place(f"transform({digests}, x -> named_struct('n', 1, 'k', x))", width)


def subtract(left: str, right: str) -> str:
    """SQL of the difference of two tables of one size."""
    return f"zip_with({left}, {right}, (a, b) -> named_struct('n', a.n - b.n, 'k', a.k ^ b.k, 'c', a.c ^ b.c))"


def peel(cells: str, width: str, rounds: int = 24) -> str:
    """SQL that recovers the digests of a difference as (n, k), n = 1 left and -1 right; null if cells remain."""
    pure = ("array_distinct(transform(filter(s.cells, x -> abs(x.n) = 1 and x.c = cast(hash(x.k) as bigint)),"
            " x -> named_struct('n', x.n, 'k', x.k)))")
    removed = subtract("s.cells", _place("p", width))
    step = _bind(pure, "p", f"if(size(p) = 0, named_struct('cells', s.cells, 'found', s.found, 'go', false),"
                            f" named_struct('cells', {removed}, 'found', concat(s.found, p), 'go', true))")
    start = (f"named_struct('cells', {cells}, 'found', cast(array() as array<struct<n:int,k:bigint>>), 'go', true)")
    return (f"aggregate(sequence(1, {rounds}), {start}, (s, r) -> if(s.go, {step}, s),"
            f" s -> if(exists(s.cells, x -> x.n != 0 or x.k != 0), null, s.found))")


def difference(left: str, right: str, left_table: str | None = None, right_table: str | None = None) -> Column:
    """Digests that only one of two digest arrays (column names) has, as (n, k): n is 1 on the left and -1 on the right.

    The stored tables are tried first, then tables of 1.5 and 3 cells per digest of
    both texts, up to `LARGEST`.  Should those fail or be too wide, the arrays are
    compared themselves, which gives the same digests.
    """
    stored = str(STORED)
    tries = [peel(subtract(left_table or table(left, stored), right_table or table(right, stored)), stored)]
    for width in (f"(size({left}) + size({right})) div 2 + 4", f"size({left}) + size({right}) + 9"):
        tries.append(f"if({width} <= {LARGEST}, {peel(subtract(table(left, width), table(right, width)), width)}, null)")
    plain = (f"concat(transform(array_except({left}, {right}), x -> named_struct('n', 1, 'k', x)),"
             f" transform(array_except({right}, {left}), x -> named_struct('n', -1, 'k', x)))")
    return F.expr(f"coalesce({', '.join(tries)}, {plain})")


def fingerprint(cells: str) -> Column:
    """A table (column name) as text: for each cell its count, digest XOR and check XOR."""
    return F.expr(f"array_join(transform({cells}, x -> concat_ws('.', x.n, hex(x.k), hex(x.c))), ' ')")


def likeness(left: str, right: str, left_table: str | None = None, right_table: str | None = None) -> Column:
    """Shared share of two texts' digests, 0 to 1, from their counts and their difference; 1 for two empty texts."""
    differing = F.array(F.size(difference(left, right, left_table, right_table)))
    total = F.size(left) + F.size(right)
    # Through an array, so that the difference is found once.
    share = F.element_at(F.transform(differing, lambda d: (total - d) / F.greatest(total + d, F.lit(1))), 1)
    return F.when(total == 0, F.lit(1.0)).otherwise(share)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and how alike each is to a base text.

    `versions` has text and edited, and other_digests, the `paragraph_digests` of a
    third text.  Adds fingerprint, edited_fingerprint, near_edited and near_other
    to the other columns.  Null counts as empty.
    """
    kept = [c for c in versions.columns if c not in ("text", "edited", "other_digests")]
    digests = versions.select(
        *kept, paragraph_digests(F.col("text")).alias("_own"), paragraph_digests(F.col("edited")).alias("_edited"),
        F.coalesce("other_digests", F.array().cast("array<bigint>")).alias("_other"))
    names = ("_own", "_edited", "_other")
    stored = digests.select("*", *[F.expr(table(name, str(STORED))).alias(f"{name}_table") for name in names])
    return stored.select(
        *kept, fingerprint("_own_table").alias("fingerprint"), fingerprint("_edited_table").alias("edited_fingerprint"),
        likeness("_own", "_edited", "_own_table", "_edited_table").alias("near_edited"),
        likeness("_own", "_other", "_own_table", "_other_table").alias("near_other"))
