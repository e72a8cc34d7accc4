"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import WORD, fixed, running_totals

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, source_before (size of all earlier sources) and target.

    Sources take the weights in turn, in code-point order with null last. The targets share the size of all documents
    by weight, but none exceeds ``max_repeats`` times its source; what a full source can't use goes to the others.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = F.col("source").asc_nulls_last()
    ranked = running_totals(sizes, [by_name], {"source_before": "source_size", "rank": F.lit(1)}, "sources")
    weighted = ranked.select(
        "source", "source_size", "source_before", F.col("source_before_total").alias("budget"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap"),
    ).withColumn("full_at", F.col("cap") / F.col("weight"))
    # Raise one level for all sources, target = level * weight. Those that are full first stay at their cap.
    levels = running_totals(weighted, ["full_at", by_name], {"caps": "cap", "weights": "weight"}, "levels")
    needed = F.col("caps") + F.col("full_at") * (F.col("weights_total") - F.col("weights"))
    levels = fixed(levels.withColumn("full", needed <= F.col("budget")), "targets")
    rest, share = levels.agg(F.max("budget") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)),
                             F.sum(F.when(~F.col("full"), F.col("weight")))).first()
    level = rest / share if share else 0.0
    target = F.when(F.col("full"), F.col("cap").cast("double")).otherwise(F.col("weight") * level)
    return levels.select("source", "source_size", "source_before", target.alias("target"))


def _draw(seed: int, id_: Column, size: Column) -> Column:
    """Where a document stands in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), id_, size)


def _queue(rows: DataFrame, weights: tuple[float, ...], max_repeats: int, seed: int) -> DataFrame:
    """Every copy of every row that the mix could take, and whether it is ``within`` the mix.

    Of one source's copies, those within come before all others in the order of copy, draw, doc_id and row_id.
    """
    shuffled = rows.withColumn("draw", _draw(seed, F.col("doc_id"), F.col("size")))
    queued = running_totals(shuffled, [F.col("source").asc_nulls_last(), "draw", "doc_id", "row_id"],
                            {"before": "size"}, "queues")
    targets = source_targets(shuffled, weights, max_repeats).withColumnRenamed("source", "of")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("of")))
    # A source whose target exceeds its size starts over, up to the highest number of repeats.
    rounds = F.when(F.col("target") > 0, F.least(F.lit(max_repeats), F.floor(F.col("target") / F.col("source_size")) + 1))
    copies = queued.withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce(rounds, F.lit(1)).cast("int"))))
    # Cumulative words of the source at the middle of the document, so that rounding to whole documents is even.
    words = (F.col("copy") - 1) * F.col("source_size") + F.col("before") - F.col("source_before") + F.col("size") / 2
    timed = copies.select(
        "row_id", "doc_id", "source", "size", "source_size", "target", "draw", "copy", F.col("before_total").alias("budget"),
        F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0)).alias("finish"))
    served = running_totals(timed, ["finish", "copy", "draw", "doc_id", "row_id"], {"served": "size"}, "served")
    return served.withColumn("within", 2 * F.col("served") + F.col("size") <= 2 * F.col("budget"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes from every document.

    Each source queues its documents in a shuffled order. A document's virtual finish time is the number of words that
    its source has sent by then, divided by the source's target; the mix takes documents by that time until it holds
    as many words as the table. So each source comes within about one document of its target.

    Returns doc_id, size (words), source_size, target and taken, one row per input row. A null text has no words, null
    is a source of its own, repeated rows queue separately, and other columns are ignored. The draw depends on the
    seed and the documents alone, so reruns agree.
    """
    queue = _queue(_sizes(docs, id_col, text_col, source_col), weights, max_repeats, seed)
    copies = queue.groupBy("row_id", "doc_id", "size", "source_size", "target").agg(F.count_if("within").alias("copies"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return fixed(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                             F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")


def _cuts(queue: DataFrame) -> DataFrame:
    """Per source (``of``) the place up to which the mix takes one copy more, and the numbers of copies on both sides.

    Rows with the same draw and id share a place. If the cut runs through them, ``split`` of them get the further copy.
    """
    rows, taken = F.count_if(F.col("copy") == 1), F.count_if("within")
    places = queue.groupBy("source", F.struct("draw", "doc_id").alias("place")).agg(
        F.floor(taken / rows).alias("copies"), (taken % rows).alias("split"))
    most = F.max(F.col("copies") + F.signum("split").cast("long"))
    cut = places.groupBy(F.col("source").alias("of")).agg(F.min(F.struct("copies", "place", "split")).alias("cut"),
                                                          most.alias("most"))
    return fixed(cut.select("of", F.col("cut.place").alias("cut"), F.col("cut.copies").alias("least"), "most",
                            F.col("cut.split").alias("split")), "cuts")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mix itself: the documents, all columns as they came, each as often as ``mix_plan`` takes it.

    The mix takes a source's documents up to one place in its queue, so each document is compared with that place where
    it is read; texts are neither copied nor shuffled. ``docs`` is read twice and must give the same rows each time.
    """
    cuts = _cuts(_queue(_sizes(docs, id_col, text_col, source_col), weights, max_repeats, seed))
    rows = docs.select(F.struct("*").alias("doc"))
    id_, text, source = (F.col("doc")[c] for c in (id_col, text_col, source_col))
    placed = rows.join(cuts, source.eqNullSafe(F.col("of"))).withColumn(
        "place", F.struct(_draw(seed, id_, word_count(text)).alias("draw"), id_.alias("doc_id")))
    copies = F.when(F.col("place") < F.col("cut"), F.col("most")).otherwise(F.col("least")).cast("int")
    mixed = placed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies))).select("doc.*")
    if cuts.where("split > 0").isEmpty():
        return mixed
    # Only rows that repeat an id and a size get here; ids are compared first, so that few words are counted again.
    first = F.row_number().over(Window.partitionBy("of").orderBy(text))
    tied = placed.where((F.col("split") > 0) & id_.eqNullSafe(F.col("cut")["doc_id"]) & (F.col("place") == F.col("cut")))
    return mixed.union(tied.withColumn("rank", first).where(F.col("rank") <= F.col("split")).select("doc.*"))
