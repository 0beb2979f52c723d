"""How far each source's words depart from its language and from the other sources.

Copies are collapsed first: identical texts of one language become one text
with the number of copies in each source, are read once, and count that often.
Sources are then compared by how probable each term is in them. Two sources
differ in most terms only by whether one of them has the term at all, so a
pair's divergence is a sum over the few different counts of either source, put
right for the terms that both have.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.operators.lookups import broadcast_if_bounded

# Letters: ASCII ones and every character beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {code: code + 32 for code in range(65, 91)}
MIN_DOCUMENTS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
# Counts that a task sums up before it passes them on, which bounds its memory.
MAX_COUNTS = 300_000
DOCUMENT = 1 << 60
COUNTS = "lang string, source string, term string, n bigint, documents bigint"


def distinct_texts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Identical texts of a language as one row with ``copies``: how many documents of each source hold it.

    Only texts that have copies are brought together; the others stay where they were read.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))]).withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = stored(rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "n")).alias("copies"), F.sum("n").alias("n")).filter("n > 1").drop("n"))
    known = broadcast_if_bounded(copies)
    alone = rows.join(known, ["lang", "digest"], "left_anti").select(
        "lang", "text", F.array(F.struct("source", F.lit(1).cast("bigint").alias("n"))).alias("copies"))
    copied = rows.join(known.drop("copies"), ["lang", "digest"], "left_semi").groupBy("lang", "digest").agg(
        F.any_value("text").alias("text"))
    return alone.unionByName(copied.join(known, ["lang", "digest"]).select("lang", "text", "copies"))


def count_terms(texts: DataFrame) -> DataFrame:
    """Occurrences and documents of each term per language and source, partly summed: equal keys may repeat."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each number holds the documents above the unit ``DOCUMENT`` and the occurrences below it.
        numbers: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in numbers.items():
                documents, n = zip(*[divmod(both, DOCUMENT) for both in terms.values()]) if terms else ((), ())
                columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.string()),
                           pa.array(n, pa.int64()), pa.array(documents, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])
            numbers.clear()

        for batch in batches:
            for lang, text, copies in zip(*[batch.column(c).to_pylist() for c in ("lang", "text", "copies")]):
                terms = Counter(TERM.findall(text.translate(_LOWER)))
                for copy in copies:
                    of_source, times = numbers[lang, copy["source"]], copy["n"]
                    for term, n in terms.items():
                        of_source[term] += (n + DOCUMENT) * times
            if sum(map(len, numbers.values())) > MAX_COUNTS:
                yield from summed()
        yield from summed()

    return texts.mapInArrow(count, COUNTS)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def probability(n: Column | str, total: str, terms: str) -> Column:
    """The share of ``n`` in ``total`` in billionths, with one added to the count of each of the language's ``terms``."""
    wide = lambda c: F.col(c).cast("decimal(20,0)") if isinstance(c, str) else c.cast("decimal(20,0)")
    return _div((wide(n) + 1) * F.lit(SCALE), F.greatest(wide(total) + wide(terms), F.lit(1))) + 1


def divergence(p: Column | str, q: Column | str) -> Column:
    """The squared difference of two probabilities relative to the second one, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return _div((p - q) * (p - q), q)


def pair_divergences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every ordered pair of one language's sources, summed over all kept terms.

    First every pair gets the value it would have if no term occurred in both:
    the terms of one source against the other's probability of a missing term,
    and the terms that neither has. Terms of both then replace their two values
    by the right one.
    """
    others = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("q0"), F.col("n_terms").alias("item_terms"))
    others = broadcast_if_bounded(others)
    paired = lambda rows: rows.join(others, "lang").filter("source <> item")
    neither = paired(groups).select("lang", "source", "item", (
        (F.col("terms") - F.col("n_terms") - F.col("item_terms")) * divergence("missing", "q0")).alias("value"))
    same_count = kept.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("m"))
    of_pair = lambda source, item, value: F.struct(F.col(source).alias("source"), F.col(item).alias("item"), (F.col("m") * value).alias("value"))
    alone = paired(same_count).select("lang", F.inline(F.array(
        of_pair("source", "item", divergence("p", "q0")), of_pair("item", "source", divergence("q0", "p")))))

    holders = kept.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "missing")).alias("all")).filter(F.size("all") > 1)
    both = holders.select("lang", "all", F.explode("all").alias("a")).select("lang", "a", F.explode("all").alias("b")).filter(
        "a.source <> b.source").select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), (
            divergence("a.p", "b.p") - divergence("a.p", "b.missing") - divergence("a.missing", "b.p")
            + divergence("a.missing", "b.missing")).alias("value"))
    return neither.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language and source: the other sources by divergence, and the terms most typical of the source.

    ``part`` is ``pair`` (``item`` is another source, all are ranked) or
    ``term`` (``item`` is a term more probable in the source than in its
    language, the first 200 are ranked); ``value`` is the divergence in
    billionths. Terms are runs of letters, A-Z in lower case, that occur in at least 3
    documents of the language. All arithmetic is exact. Null languages,
    sources and texts count as empty ones; repeated rows count each; other
    columns are left out. Sources without terms are compared too.
    """
    texts = distinct_texts(docs, text_col, lang_col, source_col)
    counts = count_terms(texts).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    kept = stored(counts.select("*", F.sum("documents").over(of_term).alias("in_lang"), F.sum("n").over(of_term).alias("lang_n"),
                                F.min("source").over(of_term).alias("first")).filter(F.col("in_lang") >= MIN_DOCUMENTS).select(
        "lang", "source", "term", "n", "lang_n", (F.col("source") == F.col("first")).alias("once")))

    langs = kept.groupBy("lang").agg(F.count_if("once").alias("terms"), F.sum("n").alias("lang_total"))
    sources = kept.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("total"))
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]).distinct()
    groups = stored(named.join(sources, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0).withColumn(
        "missing", probability(F.lit(0), "total", "terms")))

    known = kept.join(broadcast_if_bounded(groups), ["lang", "source"]).withColumn("p", probability("n", "total", "terms"))
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    pairs = ranked(pair_divergences(known, groups)).withColumn("part", F.lit("pair"))
    typical = known.withColumn("q", probability("lang_n", "lang_total", "terms")).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(columns).unionByName(ranked(typical).filter(F.col("rank") <= TOP_TERMS).select(columns))
