"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits, and
the rest of its target is sampled: every document draws an exponential key
divided by its quality weight, and documents are taken from the lowest key up
until one has more words than are still missing. Documents that long are passed over, and
the same goes on with the others until none fits. Each such pass is told by two
numbers, how many words were missing and the key it stopped at, so a few numbers for each
source say which documents are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.running_totals import BUCKETS, running_total
from jobmart.llm.sharding import uniform
from jobmart.llm.storage import stored
from jobmart.operators.lookups import broadcast_if_bounded

WORD = r"[^\x20\x09-\x0D]+"
MARKUP = r"[#*$%&|<>]"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def markup_weight(text: str, size: Column) -> Column:
    """Quality weight between 0 and 1, falling with the number of markup characters per word."""
    markup = F.coalesce(F.regexp_count(text, F.lit(MARKUP)), F.lit(0))
    return 1 / (1 + 4 * markup / F.greatest(size, F.lit(1)))


def source_targets(rows: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source: its size and its target, which add up to the size of all sources.

    Targets follow the weights, dealt in turn to the sources by name. Where
    a target exceeds ``max_epochs`` times the source's size it stops there, and
    the excess is shared out among the others by weight. With the sources sorted by the
    level (target per unit of weight) at which they are full, the common level
    is that of the first source which it does not fill. The table has one row
    per source, so a single task sorts it.
    """
    turn = (F.row_number().over(Window.orderBy("__source")) - 1) % len(weights) + 1
    sources = rows.groupBy("__source").agg(F.sum("size").alias("source_size")).select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * max_epochs).alias("most"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "__source")
    fuller = by_level.rowsBetween(Window.unboundedPreceding, -1)
    others = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0))
    level = (left / F.sum("weight").over(others)).alias("level")
    levels = sources.select("*", level)
    common = F.max(F.when(F.col("level") < F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    return levels.select("__source", "source_size", F.least(
        F.col("most").cast("double"), F.col("weight") * F.coalesce(common, F.lit(0.0))).alias("target"))


def _source_key(source_col: str) -> Column:
    """The source as text that is never null: '=' sorts before '>', so named sources keep their order."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(">")).alias("__source")


def _draw(id_col: str, weight: Column, seed: int) -> Column:
    """A document's exponential key: the lower, the earlier it is sampled."""
    return -F.log(uniform(F.col(id_col), F.lit(seed))) / weight


def _sampled(size: Column | str, draw: Column | str) -> Column:
    """Whether any pass over the document's source takes it."""
    size, draw = (F.col(c) if isinstance(c, str) else c for c in (size, draw))
    return (size > 0) & F.exists("passes", lambda p: (size <= p["missing"]) & (draw < p["stop"]))


def sampling_passes(rows: DataFrame, targets: DataFrame, max_epochs: int) -> DataFrame:
    """``targets`` with each source's complete ``epochs`` and the ``passes`` that sample the rest of its target."""
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))).otherwise(0)
    rest = F.when(F.col("epochs") < max_epochs, F.col("target") - F.col("epochs") * F.col("source_size")).otherwise(0.0)
    mean = rows.groupBy("__source").agg(F.avg("draw").alias("mean"))
    sources = stored(targets.join(mean, "__source").withColumn("epochs", epochs.cast("int")).withColumn("missing", rest).withColumn(
        "passes", F.array().cast("array<struct<missing: double, stop: double>>")))
    while True:
        fitting = stored(rows.join(broadcast_if_bounded(sources.select("__source", "missing", "mean", "passes")), "__source").filter(
            (F.col("size") <= F.col("missing")) & (F.col("size") > 0) & ~_sampled("size", "draw")).drop("passes"))
        if fitting.isEmpty():
            return sources.drop("missing", "mean")
        # Draws are spread evenly over the buckets of a source, whatever its weights.
        bucket = F.floor((1 - F.exp(-F.col("draw") / F.col("mean"))) * BUCKETS)
        placed = running_total(fitting, "__source", bucket, ["draw", "size"], "size", "before")
        too_long = F.col("before") + F.col("size") > F.col("missing")
        ended = placed.groupBy("__source").agg(
            F.min(F.when(too_long, F.struct("draw", "before"))).alias("end"), F.sum("size").alias("all"))
        one = F.struct(F.col("missing"), F.coalesce("end.draw", F.lit(float("inf"))).alias("stop"))
        sources = stored(sources.join(ended, "__source", "left").withColumn(
            "passes", F.when(F.col("all").isNull(), F.col("passes")).otherwise(F.concat("passes", F.array(one)))).withColumn(
            "missing", F.col("missing") - F.coalesce("end.before", "all", F.lit(0))).drop("end", "all"))


def _passes(docs: DataFrame, weights: Sequence[float], max_epochs: int, id_col: str, text_col: str, source_col: str,
            weight: Column | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and draws, and the decision on their sources."""
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), _source_key(source_col), n_words(text_col).alias("size"),
                        (_weight(weight, text_col)).alias("weight"))
    rows = stored(sized.select("id", "source", "__source", "size", _draw("id", F.col("weight"), seed).alias("draw")))
    return rows, sampling_passes(rows.select("__source", "size", "draw"), source_targets(rows, weights, max_epochs), max_epochs)


def _weight(weight: Column | None, text_col: str) -> Column:
    return markup_weight(text_col, n_words(text_col)) if weight is None else weight


def mix_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weight: Column | None = None, seed: int = 0) -> DataFrame:
    """Per document: id, source, ``size`` in words, source totals, and how often the mix takes it.

    It is taken once in each of the source's complete ``epochs`` and once more
    if ``sampled``; ``taken`` is the words of all these copies. Only whole
    documents are taken, and sampling ends when every document left out is longer
    than what its source still lacks. ``weight`` (above 0) says how readily a
    document is sampled; by default it falls with the share of markup. The draw
    is fixed by the id and ``seed``, so reruns
    agree. A null text has no words, and a text without words is never
    sampled; documents with a null source form one source, sorted last.
    Repeated rows are taken or left together. Other columns are left out.
    """
    rows, sources = _passes(docs, weights, max_epochs, id_col, text_col, source_col, weight, seed)
    return rows.join(broadcast_if_bounded(sources), "__source").withColumn("sampled", _sampled("size", "draw")).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "epochs", "sampled",
        (F.col("size") * (F.col("epochs") + F.col("sampled").cast("int"))).alias("taken"))


def mixed_corpus(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weight: Column | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_documents` takes it.

    The passes of a source say which documents it samples, so the texts are
    not shuffled. Columns stay as they are.
    """
    _, sources = _passes(docs, weights, max_epochs, id_col, text_col, source_col, weight, seed)
    decided = sources.select("__source", F.col("epochs").alias("__epochs"), "passes")
    sized = docs.select(F.struct(*docs.columns).alias("__row"), _source_key(source_col), n_words(text_col).alias("__size"),
                        _draw(id_col, _weight(weight, text_col), seed).alias("__draw"))
    copies = F.col("__epochs") + _sampled("__size", "__draw").cast("int")
    return sized.join(broadcast_if_bounded(decided), "__source").withColumn(
        "__copy", F.explode(F.array_repeat(F.lit(0), copies))).select("__row.*")
