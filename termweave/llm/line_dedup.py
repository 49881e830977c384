"""Removal of boilerplate lines by how common a line is on its own site.

A line that a large share of a site's pages contain is boilerplate there, however
rare it is elsewhere. Pages are grouped by site; the pages that contain a line are
divided by the site's pages, and lines above a ratio are dropped. Copies and near
copies of a page count as one page, so they do not make their own text boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.similar_texts import similar_text_components
from termweave.sources.store import materialize

BOILERPLATE_RATIO = 0.01
LEAST_PAGES = 5
SMALL_SITE_RATIO = 0.8  # on fewer pages than that, a line must be on more than this share of the site
SENT_KEYS = 500_000  # most line keys sent to every task, 8 MB; more are joined by site


def _is_common(ratio: float, least_pages: int) -> Column:
    """Whether a line on ``n`` of a site's ``pages`` is boilerplate."""
    n, pages = F.col("n"), F.col("pages")
    return (n > ratio * pages) & ((n >= least_pages) | (n >= 2) & (n > SMALL_SITE_RATIO * pages))


def boilerplate_lines(docs: DataFrame, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(source, line_key)`` of the lines that more than ``ratio`` of a site's pages, and at
    least ``least_pages`` of them, contain. A line on fewer pages, but two at least, counts if it
    is on more than ``SMALL_SITE_RATIO`` of them, as a footer of a small site is.

    Texts that are equal or share four fifths of their five-word shingles are one page
    here. Only texts with a line that is common among different texts are compared.
    """
    pages = docs.select("source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("page"), F.array_distinct(F.split("text", "\n")).alias("lines"))
    lines = pages.select("source", "page", F.explode("lines").alias("line")).where("trim(line) <> ''")
    on_pages = lines.select("source", "page", F.unhex(F.md5("line")).alias("line_key")).distinct()
    counts = on_pages.groupBy("source", "line_key").agg(F.count("*").alias("n")).where("n >= 2")
    sites = materialize(pages.select("source", "page").distinct().groupBy("source").agg(F.count("*").alias("pages")))
    often = counts.join(sites, counts["source"].eqNullSafe(sites["source"])).where(_is_common(ratio, least_pages))
    often = materialize(often.select(counts["source"].alias("site"), F.col("line_key").alias("key")))
    n_often = often.count()
    if not n_often:
        return often.select(F.col("site").alias("source"), F.col("key").alias("line_key"))

    sent = F.broadcast(often) if n_often <= SENT_KEYS // 4 else often
    found = lines.select("source", "page", F.unhex(F.md5("line")).alias("line_key"))
    found = materialize(found.join(sent, (F.col("line_key") == F.col("key")) & F.col("source").eqNullSafe(F.col("site")), "left_semi").distinct())
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("doc_id"), "text")
    held = found.select(F.col("page").alias("doc_id")).distinct()
    if held.count() <= SENT_KEYS:
        texts = texts.join(F.broadcast(held), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    else:  # copies go first, so that those of one text do not meet in one task
        texts = texts.dropDuplicates(["doc_id"]).join(held, "doc_id", "left_semi")
    texts = materialize(texts)
    groups = similar_text_components(texts, width=5, threshold=(4, 5)).select(F.col("doc_id").alias("page"), F.col("component_id").alias("group"))
    grouped = materialize(found.join(groups, "page"))

    copies = grouped.groupBy("source").agg((F.count_distinct("page") - F.count_distinct("group")).alias("copies"))
    sites = sites.join(copies.withColumnRenamed("source", "site"), F.col("source").eqNullSafe(F.col("site")))
    sites = sites.select("site", (F.col("pages") - F.col("copies")).alias("pages"))
    counts = grouped.select("source", "line_key", "group").distinct().groupBy("source", "line_key").agg(F.count("*").alias("n"))
    common = counts.join(sites, F.col("source").eqNullSafe(F.col("site"))).where(_is_common(ratio, least_pages))
    return common.select("source", "line_key")


def drop_boilerplate(docs: DataFrame, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` without their boilerplate lines, with the same columns and rows.

    ``docs`` holds text and source, its site; a null source is a site of its own. Lines
    end at a line feed and are compared exactly; blank lines stay. A text may end up
    empty, and a null text stays null. ``n_chars`` is renewed where it exists. Repeated
    rows and doc_ids are treated row by row; other columns are kept.
    """
    # A site has at most (lines per page) / ratio such lines, so its list is short.
    common = boilerplate_lines(docs, ratio, least_pages).groupBy("source").agg(F.collect_list("line_key").alias("common_keys"))
    sites = materialize(common.select(F.col("source").alias("common_source"), "common_keys"))
    if sites.agg(F.coalesce(F.sum(F.size("common_keys") + 4), F.lit(0))).first()[0] <= SENT_KEYS:
        sites = F.broadcast(sites)  # the texts then stay where they are
    # The row is kept as one value, as its own columns may have any name.
    joined = docs.select(F.struct("*").alias("doc")).join(sites, F.col("doc.source").eqNullSafe(F.col("common_source")), "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("common_keys", F.unhex(F.md5(line))) | (F.trim(line) == ""))
    text = F.when(F.col("common_keys").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    renewed = joined.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        renewed = renewed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return renewed.select(docs.columns)


def documents_without_boilerplate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that more than a hundredth of their source's documents contain."""
    return drop_boilerplate(spark.read.parquet(f"{tables_dir}/documents.parquet"))
