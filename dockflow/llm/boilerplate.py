"""Remove lines that are spread over many sites, such as notices, menus and licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved

SKETCH_BITS = 10
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)  # relative standard error of an estimate


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def spread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """Lines on at least ``least_sites`` sites, with the ``first`` document that has each.

    Every line's sites are counted with a HyperLogLog sketch, which tasks merge.  Where the estimate
    is within four standard errors of the limit, the sites are counted exactly.
    """
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("doc_id").alias("first"))
    margin = 4 * SKETCH_ERROR * least_sites + 1
    likely = saved(sketched.where(F.col("sites") >= least_sites - margin), "spread-lines")
    unsure = likely.where(F.col("sites") <= least_sites + margin)
    exact = lines.join(unsure.select("line"), "line").groupBy("line").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= least_sites)
    return likely.where(F.col("sites") > least_sites + margin).select("line", "first").union(unsure.join(exact.select("line"), "line").select("line", "first"))


def remove_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = 10, count_column: str = "lines_removed") -> DataFrame:
    """All rows and columns of ``docs``, without the lines in ``text`` that at least ``least_sites`` sites have.

    Lines are compared without spaces around them; blank lines stay.  The document of the least id
    keeps such a line, so nothing is lost altogether.  Their number is added as ``count_column``, or
    replaces a column of that name.  A null text stays null; a row without a site counts for none, but loses
    lines too.  ``doc_id`` is unique.
    """
    hashes = F.transform(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), line_hash)
    lines = docs.select("doc_id", F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(hashes)).alias("line"))
    lines = saved(lines, "lines")
    found = lines.join(spread_lines(lines, least_sites), "line").where(F.col("doc_id") != F.col("first"))
    spread = found.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    joined = docs.alias("docs").join(spread.alias("spread"), F.col("docs.doc_id") == F.col("spread.doc_id"), "left")
    own, gone = F.split("docs.text", "\n"), F.col("spread.lines")
    kept = F.filter(own, lambda line: (F.trim(line) == "") | ~F.array_contains(gone, line_hash(line)))
    text = F.when(gone.isNull(), F.col("docs.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(gone.isNull(), 0).otherwise(F.size(own) - F.size(kept))
    columns = [text.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns if c != count_column]
    return joined.select(*columns, removed.cast("long").alias(count_column))
