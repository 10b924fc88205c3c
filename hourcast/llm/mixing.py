"""Mix sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r) whole
copies for certain.  The rest of the target is drawn without replacement:
documents are ranked by their random odds divided by their inclusion odds, and
the smallest are taken until the words are reached.  The ranking value is a
hash of the document, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.session import materialize
from hourcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: float = 3.0, cycle: int = 3) -> DataFrame:
    """Words that each source (source, source_size) should give.

    Sources in code-point order, null last, weigh 1, 2, ... `cycle`, repeating,
    and share the sum of all sizes.  No target exceeds `most` times its source's
    size; what is cut off is shared again by weight.  That settles at one level
    of words per weight: sources that reach their limit below it are cut.
    """
    ranked = sources.withColumn("_w", F.expr(
        f"(row_number() over (order by source asc nulls last) - 1) % {cycle} + 1"))
    ranked = ranked.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("_cap") / F.col("_w"), "_w", "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(from_here)
    ranked = ranked.withColumn("_level", level).withColumn("_free", F.col("_cap") > F.col("_level") * F.col("_w"))
    # The first source under its limit, in limit order, sees the final level; with none, all are at their limit.
    final = F.min(F.when(F.col("_free"), F.struct(F.col("_cap") / F.col("_w"), F.col("_w"), F.col("source"), F.col("_level")))).over(everything)
    return ranked.withColumn("_final", final["_level"]).select(
        "source", "source_size",
        F.when(F.col("_final").isNull(), F.col("_cap")).otherwise(F.least("_cap", F.col("_final") * F.col("_w"))).alias("target"))


def pareto_mix(docs: DataFrame, most: float = 3.0, seed: int = 17, weight: str | None = None, bins: int = 4096,
               carry: list[str] = ()) -> DataFrame:
    """Words taken of every document (doc_id, text, source; and `weight`, if named; more columns are ignored).

    `weight` multiplies a document's inclusion odds within its source (null or
    not positive: 1).  Without it they grow with the square root of its words, so
    that a source's share is met with fewer, fuller documents.  Returns one row per input row: doc_id, source, size,
    source_size, target, copies and taken = copies * size, and the columns named in
    `carry`.  A source's taken words differ from its target by half a document's size at most.  Null and empty
    texts have size 0.  Rows that repeat id and text are ranked next to each
    other.  No documents give no rows.
    """
    words = word_count(F.col("text"))
    odds = F.sqrt((words + 1) / 256) if weight is None else F.when(F.col(weight) > 0, F.col(weight).cast("double")).otherwise(F.lit(1.0))
    draw = (F.expr(f"shiftrightunsigned(xxhash64(doc_id, text, {int(seed)}), 11)") + 0.5) / F.lit(float(2 ** 53))
    carried = [F.struct(*carry).alias("_row")] if carry else []
    sized = docs.select("doc_id", "source", words.alias("size"), (draw / (1 - draw) / odds).alias("_odds"), *carried)
    sized = materialize(sized.withColumn("_bin", F.floor(F.col("_odds") / (1 + F.col("_odds")) * bins)))

    # The two tables joined below have one row per source, and per source and bin.
    in_bin = sized.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    targets = source_targets(in_bin.groupBy("source").agg(F.sum("_words").alias("source_size")), most)
    targets = targets.withColumn("_ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = targets.withColumn("_whole", F.floor("_ratio")).withColumn("_part", F.col("_ratio") - F.col("_whole"))
    targets = targets.withColumn("_goal", F.col("target") - F.col("_whole") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    in_bin = in_bin.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    bounds = in_bin.withColumnRenamed("source", "_s").join(
        targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s").withColumnsRenamed({"source": "_s", "_bin": "_b"})

    joined = sized.join(bounds, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_bin") == F.col("_b")))
    pareto = F.col("_odds") / F.when(F.col("_part") > 0, F.col("_part") / (1 - F.col("_part"))).otherwise(1.0)
    rank = Window.partitionBy("source", "_bin").orderBy(pareto, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.sum("size").over(rank)
    joined = joined.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("size"))
    # The document that crosses the goal is taken if that ends nearer to it.
    drawn = (F.col("_start") < F.col("_goal")) & (F.col("_end") - F.col("_goal") <= F.col("_goal") - F.col("_start"))
    copies = (F.col("_whole") + drawn.cast("int")).cast("long")
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"), *[F.col(f"_row.{c}").alias(c) for c in carry])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = pareto_mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
