"""Mix sources to target weights using weighted fair queueing.

Each source's documents are queued in pseudorandom order, reshuffled every epoch. A document's
virtual finish time is its source's cumulative word count through that document, divided by the
source's target. Sorting all queues by that time interleaves the sources proportionally, so every
prefix of the mix also has the target proportions. The mix is truncated at the total budget.

A null source is treated like any other source. Rows with the same ``doc_id`` and ``source`` form
one document and are sampled together. Documents without words are never sampled. Results are
deterministic regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.shards import whole_text
from tallyhouse.llm.totals import with_prefix_sums
from tallyhouse.operators.ordered import with_running_aggregate
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.scratch import ScratchSpace, materialize
from tallyhouse.session import get_shuffle_partitions

MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, stored as three materialized tables.

    ``sizes`` has each document's ``doc_id``, ``source`` and ``size``. ``targets`` has each
    ``source`` with its ``source_size`` and ``target`` in words. ``schedule`` has one row for each
    time a document is sampled, with its ``epoch`` and its zero-based ``position`` in the mix.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each document with its source's stats and words ``taken``, including repeats."""
        sampled = self.schedule.select(
            "doc_id", "source", "size", col("size").alias("taken")
        )
        entries = self.sizes.withColumn("taken", lit(0)).unionByName(sampled)
        documents = entries.groupBy("doc_id", "source", "size").agg(
            F.sum("taken").alias("taken")
        )
        return _join_sources(documents, broadcast_if_small(self.targets))

    def documents(self, docs: DataFrame, position_col: str | None = None) -> DataFrame:
        """Return each row of ``docs`` as many times as it is sampled. Text is shuffled only once.

        Pass ``position_col`` to add each row's position in the mix, and sort by it for training.
        """
        schedule = self.schedule.select("doc_id", "source", "position")
        join_conditions = [
            docs[name].eqNullSafe(schedule[name]) for name in ("doc_id", "source")
        ]
        sampled = docs.join(schedule, join_conditions)
        if position_col is None:
            return sampled.select(docs["*"])
        return sampled.select(
            docs.drop(position_col)["*"], schedule["position"].alias(position_col)
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return the ``size`` in words per ``doc_id`` and ``source``, splitting on ASCII whitespace."""
    word_count = regexp_count(whole_text(), lit(r"[^\x20\x09-\x0D]+"))
    sizes = docs.select("doc_id", "source", word_count.alias("size")).groupBy(
        "doc_id", "source"
    )
    return materialize(sizes.agg(F.sum("size").alias("size")), "sizes")


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    with ScratchSpace(sizes.sparkSession, "weights") as scratch:
        sources = sizes.select("source").distinct()
        ranked = with_prefix_sums(
            sources, [_source_sort_order()], {"rank": lit(1)}, scratch
        )
        weight = lit([float(value) for value in weights])[col("rank") % len(weights)]
        return materialize(ranked.select("source", weight.alias("weight")), "weights")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` words (default: the corpus word count) across sources by ``weights``.

    No document is sampled more than ``max_epochs`` times; a source's shortfall is redistributed to
    the others. Sources without a positive weight get nothing. Documents are never split, so each
    source misses its target by less than one of its documents, and the budget is never exceeded.
    """
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    with ScratchSpace(sizes.sparkSession, "mix") as scratch:
        targets = materialize(
            _allocate_budget(sizes, weights, budget, max_epochs, scratch), "targets"
        )
        queued = scratch.save(_build_source_queues(sizes, targets, seed))
        order = ["finish", _source_sort_order(), "epoch", "doc_id"]
        sum_exprs = {"position": lit(1), "start": col("size")}
        merged = with_prefix_sums(queued, order, sum_exprs, scratch)
        schedule = merged.filter(col("start") + col("size") <= budget)
        return MixPlan(sizes, targets, materialize(schedule.drop("finish"), "schedule"))


def _allocate_budget(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int,
    max_epochs: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Allocate words in proportion to weight, capped at each source's capacity (water-filling)."""
    weights = weights.filter(col("weight") > 0).select(
        "source", col("weight").cast("double")
    )
    aggs = F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    sources = (
        sizes.unionByName(weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(*aggs)
    )
    sources = scratch.save(sources.dropna(subset="source_size"))
    capacity = max_epochs * col("source_size")
    weight = col("weight")

    # Sources are exhausted in order of capacity per unit weight. For each source, compute the rate
    # assuming only the earlier ones are exhausted. The maximum of these is the actual rate.
    weighted = sources.dropna(subset="weight")
    total_capacity = weighted.agg(F.sum(capacity)).first()[0] or 0
    order = [(capacity / weight).desc(), _source_sort_order()]
    sum_exprs = {"later_supply": capacity, "later_weight": weight}
    exhausted_capacity = total_capacity - capacity - col("later_supply")
    rates = (budget - exhausted_capacity) / (weight + col("later_weight"))
    rate = (
        with_prefix_sums(weighted, order, sum_exprs, scratch)
        .agg(F.max(rates))
        .first()[0]
        or 0.0
    )
    target = least(capacity.cast("double"), rate * zeroifnull(weight))
    return sources.select("source", "source_size", target.alias("target"))


def _build_source_queues(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Queue each source's documents by virtual ``finish`` time, through the first to reach 1."""
    active_targets = broadcast_if_small(targets.filter(col("target") > 0))
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    entries = (
        _join_sources(sizes.filter(col("size") > 0), active_targets)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    # Bucket by the leading bits of the hash so that even a heavily skewed source is split evenly.
    bucket_bits = (4 * get_shuffle_partitions(sizes.sparkSession)).bit_length()
    bucket = shiftright("lot", 64 - bucket_bits)
    entries = with_running_aggregate(
        entries,
        ["source", "epoch"],
        ["lot", "doc_id"],
        bucket,
        "before",
        col("size"),
        F.sum,
    )
    word_offset = col("epoch") * col("source_size") + zeroifnull("before")
    finish = ((word_offset + col("size")) / col("target")).alias("finish")
    return entries.filter(word_offset < col("target")).select(
        "doc_id", "source", "size", "epoch", finish
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "_source")
    return df.join(sources, col("source").eqNullSafe(col("_source"))).drop("_source")


def _source_sort_order() -> Column:
    return col("source").asc_nulls_last()
