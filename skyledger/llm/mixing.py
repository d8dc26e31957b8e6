"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.storage import ensure_checkpoint_dir

#: Rows that one range of a distributed sort should hold.
RANGE_ROWS = 50_000
#: Source tables up to this many rows are broadcast; longer ones are joined by shuffling.
BROADCAST_SOURCES = 10_000

BEFORE = (Window.unboundedPreceding, -1)
UP_TO = (Window.unboundedPreceding, Window.currentRow)


def n_words(text: str = "text") -> Column:
    """Words between white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): its words in the mix.

    The sources share ``share`` times all words by weight. A target stops at ``max_epochs``
    times the source's size, and what is over goes to the others by weight. Sources fill up in
    the order of size by weight, so one pass over them in that order finds the common level
    (words per unit of weight) at which the budget is used up.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_first())
    whole = Window.partitionBy()
    level = (
        sources.withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("most").over(order.rowsBetween(*BEFORE)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(order.rowsBetween(*BEFORE)), F.lit(0.0)))
        .withColumn("even", F.col("left") / F.col("weight_left"))
        # The first source that an even share doesn't fill sets the level of all from there on.
        .withColumn("level", -F.min(F.when(F.col("even") <= F.col("full_at"), F.struct("full_at", -F.col("even")))).over(whole)["col2"])
    )
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return level.select("source", "source_size", "weight", target.alias("target"))


def _running_total(rows: DataFrame, groups: list[str], order: list[str], size: str, name: str) -> DataFrame:
    """Running total of ``size`` within ``groups`` in the order (span, *order).

    Each span is summed by itself and starts from the total of the spans before it, so a
    group may be of any size. Ties in ``order`` get the same total.
    """
    spans = rows.groupBy(*groups, "span").agg(F.sum(size).alias("span_size"))
    offsets = spans.select(*groups, "span", F.coalesce(F.sum("span_size").over(Window.partitionBy(*groups).orderBy("span").rowsBetween(*BEFORE)), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*groups, "span").orderBy(*order).rangeBetween(*UP_TO)
    offsets = offsets.select(*[F.col(g).alias(f"{g}_of") for g in groups], F.col("span").alias("span_of"), "offset")
    on = F.col("span") == F.col("span_of")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"{g}_of"))
    return rows.join(offsets, on).withColumn(name, F.col("offset") + F.sum(size).over(within)).drop("offset", "span", "span_of", *[f"{g}_of" for g in groups])


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3) -> DataFrame:
    """Choose how often each document goes into a mix in which sources hold given shares.

    Weighted fair queueing: each source offers its documents in a shuffled order, again from
    the start after its end, up to ``max_epochs`` times. An offer's virtual finish time is the
    source's words up to its end divided by the source's target. All offers are sorted by
    that time, in ranges, and the mix ends where its words reach the budget (``share`` times
    all words). A source's part is so a whole number of rounds plus the documents up to one
    place of its order; texts never move between tasks.

    ``weights`` has ``source`` and a positive ``weight``; sources without one are left out.
    The order depends only on id and size, so reruns agree.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source``, ``source_size``,
    ``target``, ``copies`` (0 to ``max_epochs``), ``taken`` (words, with repeats) and
    ``document`` (the whole input row).

    A null source is a source of its own. Null and empty texts have size 0 and are taken with
    their neighbours in the order. Rows that repeat id and size are taken alike. An empty
    table gives an empty result. Input columns may have any names.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = n_words()
    place = F.xxhash64("doc_id", "size")
    rows = docs.select("doc_id", "source", size.alias("size")).withColumn("place", place)
    # The sizes are needed several times; counting words once is the only work on texts here.
    sizes = rows.drop("doc_id").checkpoint()
    spans = -(-sizes.count() // RANGE_ROWS) or 1

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = source_targets(totals.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), share, max_epochs).checkpoint()
    few = sources.count() <= BROADCAST_SOURCES
    small = F.broadcast if few else lambda df: df

    def with_source(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(small(right.withColumnRenamed("source", "its")), F.col("source").eqNullSafe(F.col("its"))).drop("its")

    span = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * spans)
    queued = _running_total(sizes.withColumn("span", span), ["source"], ["place"], "size", "finish")
    offers = (
        with_source(queued, sources)
        .where(F.col("target") > 0)
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.least(F.lit(max_epochs - 1), F.ceil(F.col("target") / F.col("source_size")).cast("int")))))
        .withColumn("time", (F.col("round") * F.col("source_size") + F.col("finish")) / F.col("target"))
        .withColumn("span", F.floor(F.col("time") * spans))
        .select("source", "round", "place", "size", "time", "span")
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    mixed = _running_total(offers, [], ["time", "round", "place"], "size", "total").where(F.col("total") <= budget)
    ends = mixed.groupBy("source").agg(F.max(F.struct("round", "place")).alias("end"))
    plan = sources.join(ends.withColumnRenamed("source", "its"), F.col("source").eqNullSafe(F.col("its")), "left").select("source", "source_size", "target", "end").checkpoint()

    copies = F.coalesce(F.col("end.round") + (F.col("place") <= F.col("end.place")).cast("int"), F.lit(0))
    whole = docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("document")).withColumn("place", place)
    return with_source(whole, plan).withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "document"
    )
