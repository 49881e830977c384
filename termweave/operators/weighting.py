"""Term statistics and TF-IDF weights, as DataFrame-to-DataFrame steps.

Relations (all long-format, one row per fact):

- tokens ``(doc_id, term, ...)``: one row per occurrence
- counts ``(term, doc_id, cnt)``: occurrences per term and document
- tf ``(term, doc_id, tf)`` with ``tf = 1 + log10(cnt)``
- stats ``(term, df, idf)`` with ``idf = log10(1 + N / df)``
- index ``(term, doc_id, weight)`` with ``weight = tf * idf``

``N`` is passed as a one-row DataFrame and enters the plan as a scalar
subquery, which Spark evaluates once and inlines as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.text import extract_terms, split_lines


def tokenize(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("doc_id", "path", "line_no")) -> DataFrame:
    """One row per term occurrence, with its 1-based position ``pos`` in the line."""
    return lines.select(*keep, F.posexplode(extract_terms(text_col)).alias("p", "term")).select(
        *keep, (F.col("p") + 1).cast("int").alias("pos"), "term"
    )


def document_terms(documents: DataFrame, per_line: bool = True) -> DataFrame:
    """Occurrences ``(doc_id, term)`` straight from document bodies.

    With ``per_line`` the body is split into lines first and each line is
    tokenized on its own, as for plain-text files; otherwise the whole body is
    tokenized at once, as for a JSON record's text.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    if per_line:
        terms = F.flatten(F.transform(split_lines(body), lambda line: extract_terms(line)))
    else:
        terms = extract_terms(body)
    return documents.select("doc_id", F.explode(terms).alias("term"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(term, doc_id, cnt)``: occurrences per term and document.

    Counting combines map-side first, so one row per term, document and input
    partition crosses the shuffle instead of one per token.
    """
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("cnt"))


def log_tf(counts: DataFrame) -> DataFrame:
    """``(term, doc_id, tf)`` with ``tf = 1 + log10(cnt)``; no length normalisation."""
    return counts.select("term", "doc_id", (1 + F.log10(F.col("cnt"))).alias("tf"))


def doc_frequency(postings: DataFrame) -> DataFrame:
    """``(term, df)``: postings per term. Input is unique on (term, doc_id), so
    this is an exact document count, computed with a map-side partial count."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_expr(n_docs: Column, df: Column) -> Column:
    """Smoothed inverse document frequency ``log10(1 + N / df)``."""
    return F.log10(1 + n_docs / df)


def idf(doc_freq: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``(term, df, idf)``; ``n_docs`` is a one-row, one-column DataFrame."""
    return doc_freq.select("term", "df", idf_expr(n_docs.scalar(), F.col("df")).alias("idf"))


def tfidf(tf: DataFrame, stats: DataFrame) -> DataFrame:
    """``(term, doc_id, tf, idf, weight)``: each posting joined to its term's idf.

    An equi-join on term. The statistics side has one row per term, so Spark's
    adaptive execution broadcasts it when its measured size is small and
    otherwise splits skewed terms (such as '.') of the postings side.
    """
    return tf.join(stats.select("term", "idf"), "term").select(
        "term", "doc_id", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight")
    )


LONG_LIST = 10_000  # postings; the list of a term that has more may be divided over several tasks


def weights(tf: DataFrame, n_docs: DataFrame, in_order: bool = False) -> DataFrame:
    """The index ``(term, doc_id, weight)`` from a tf table and the corpus size.

    With ``in_order`` every task gets a range of its own of terms and documents, sorted. The
    postings are then sent once: a term's list is counted where it lies, and only the
    statistics of terms with long lists, which are few, go to every task.
    """
    if not in_order:
        return tfidf(tf, idf(doc_frequency(tf), n_docs)).select("term", "doc_id", "weight")
    long = doc_frequency(tf).where(F.col("df") > LONG_LIST).withColumnRenamed("df", "_df")
    divided = F.when(F.col("_df").isNotNull(), F.col("doc_id")).alias("_divided")
    dealt = tf.join(F.broadcast(long), "term", "left").select("*", divided).repartitionByRange("term", "_divided")
    whole = Window.partitionBy("term", "_divided").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = F.coalesce("_df", F.count(F.lit(1)).over(whole))
    return dealt.withColumn("df", df).select("term", "doc_id", (F.col("tf") * idf_expr(n_docs.scalar(), F.col("df"))).alias("weight"))


def posting_lists(tf: DataFrame) -> DataFrame:
    """``(term, postings)``: each term's ``(doc_id, tf)`` pairs sorted by doc_id.

    One array per term, so a term present in most documents yields one large
    value; this view is for inspection and export, not for the indexing path.
    """
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )
