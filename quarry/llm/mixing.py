"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order. What it sends finishes at
the virtual time (words the source has sent so far) / (target of the source),
so at any moment all sources have sent about the same share of their targets.
All sources' words are put into one queue by finish time, which is cut where
the budget, the sum of the targets, is spent. A source whose target exceeds
its size sends its documents again.

Long documents are sent in packets of at most a millionth of the budget.
Otherwise one very long document, which finishes late, would let the other
sources overrun their targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import settled

#: Words in a slice of the shuffled order; no task sums more of a source than about this.
SLICE = 1 << 22
#: The budget is sent in at least this many packets.
PACKETS = 1 << 20


def word_count(text) -> F.Column:
    """Number of words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """Target words of each source, from one row per source (``source``, ``source_size``); ``place`` numbers the sources.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share the sum of all sizes by them. No target exceeds ``most_repeats``
    times the source's size: the excess is shared again by weight among the
    others until none is above.

    There is one row per source, not per document; each step of the sharing
    is one aggregation over them.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source"))
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place"), F.lit(len(weights))) + 1).cast("int"))
    sources = settled(sizes.withColumn("place", F.row_number().over(ordered) - 1).select(
        "place", "source", "source_size", pick.alias("weight")), "mix-sources")
    cap = F.col("source_size") * most_repeats
    level, capped = 0.0, -1  # words per unit of weight; number of sources at their cap
    while True:
        full = F.lit(level) * F.col("weight") >= cap
        total, taken, open_weight, now = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, cap).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.sum(F.when(full, 1).otherwise(0))).first()
        if not total or not open_weight or now == capped:
            break
        level, capped = (total - taken) / open_weight, now
    return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), cap).cast("double"))


def _queue(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Documents with ``end``: the words that their source has sent once it has sent them for the first time."""
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    slices = F.pmod("turn", F.lit(1 + total // SLICE))
    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    shuffled = known.withColumn("turn", F.xxhash64("doc_id", F.lit(seed))).withColumn("slice", slices)
    before = Window.partitionBy("place").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sent = shuffled.groupBy("place", "slice").agg(F.sum("size").alias("words")).select(
        "place", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("sent"))
    inside = Window.partitionBy("place", "slice").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return shuffled.withColumn("upto", F.sum("size").over(inside)).join(sent, ["place", "slice"]).withColumn(
        "end", F.col("sent") + F.col("upto")).drop("turn", "slice", "weight", "sent", "upto")


def _cut_queue(queue: DataFrame, budget: int, most_repeats: int) -> DataFrame:
    """Words that each source has sent (``place``, ``reach``) when the packets of all sources, by finish time, have spent the budget.

    Packets are sorted by range. The totals of the ranges, one row each, show
    in which of them the budget ends; only that one is summed packet by packet.
    """
    packet = 1 + budget // PACKETS
    copies = F.least(F.lit(most_repeats), F.floor(F.col("target") / F.col("source_size")) + 1)
    sent = queue.where("size > 0 and target > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies.cast("long"))))
    sent = sent.withColumn("start", F.col("end") - F.col("size") + (F.col("copy") - 1) * F.col("source_size"))
    sent = sent.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(packet).cast("long"))))
    words = F.least(F.lit(packet), F.col("size") - F.col("from"))
    packets = sent.select("place", "target", words.alias("words"), (F.col("start") + F.col("from") + words).alias("reach"))
    packets = packets.withColumn("finish", F.col("reach") / F.col("target")).drop("target")
    packets = settled(packets.repartitionByRange("finish").withColumn("range", F.spark_partition_id()), "mix-packets")
    ranges = packets.groupBy("range").agg(F.sum("words").alias("words"), F.max("finish").alias("last")).orderBy("range").collect()
    end, left = 0.0, budget
    for r in ranges:
        if r["words"] > left:
            upto = F.sum("words").over(Window.partitionBy("range").orderBy("finish"))  # packets of equal time go together
            within = packets.where(F.col("range") == r["range"]).withColumn("upto", upto).where(F.col("upto") <= left)
            end = within.agg(F.max("finish")).first()[0] or end
            break
        end, left = r["last"], left - r["words"]
    # Written, so that its size is known and the join with it needs no shuffle by source.
    return settled(packets.where(F.col("finish") <= end).groupBy("place").agg(F.max("reach").alias("reach")), "mix-reach")


def mix_sources(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3, seed: int = 0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes, in the order in which the mix sends them.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` and ``finish`` (virtual time of the first copy's
    last word). ``taken`` counts repeats, and is below a multiple of ``size``
    only for the documents that their source is sending when the budget ends.
    Each source gets its target to within a few packets.

    A NULL text has no words; documents without words take nothing. NULL is a
    source like any other. Documents of equal hash keep their order by id and
    size, so that reruns agree; repeated rows are sent one after the other. An
    empty table gives an empty result. Other columns are not read.
    """
    sized = settled(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                                word_count(F.col(text)).alias("size")), "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    queue = settled(_queue(sized, sources, seed), "mix-queue")
    budget = sources.agg(F.sum(F.floor("target"))).first()[0] or 0
    reach = F.coalesce("reach", F.lit(0))
    taken = F.lit(0).cast("long")
    for copy in range(most_repeats):
        passed = F.col("end") + F.col("source_size") * copy
        taken = taken + F.greatest(F.lit(0), F.least(passed, reach) - F.least(passed - F.col("size"), reach))
    return queue.join(_cut_queue(queue, budget, most_repeats), "place", "left").select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
        F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish")).orderBy("finish", "doc_id")


def mixed_documents(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3, seed: int = 0,
                    doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: the documents' own rows, each as often as the mix sends it.

    Documents stay whole: the copy at which a source reaches its target is
    sent if at least half of its words fit. Documents without words are not
    sent. Ids are taken to name one document each; rows with a NULL id are left out.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plan = mix_sources(docs, weights, most_repeats, seed, doc_id, text, source)
    copies = plan.where("taken > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    key = names[docs.columns.index(doc_id)]
    rows = docs.toDF(*names).join(copies.where("copies > 0"), F.col(key) == F.col("doc_id"))
    return rows.select(*names, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(*names).toDF(*docs.columns)
