"""Recommend unseen items to each visitor.

The model is a mixture: a visitor picks one of their categories weighted by affinity, then an item
weighted by its popularity in that category, or, rarely, any item weighted by global popularity.

Within a category, item ranking is the same for all visitors. A visitor's top ``n`` unseen items in
a category are therefore within its top ``n + seen_count``. Searching only to that rank gives the
exact top items without scoring every visitor-item pair. It also guarantees that ``n`` unseen items
score at least as high as the item at the cutoff rank, so lower-scoring candidates from any other
category can be pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.ordered import with_running_aggregate
from tallyhouse.operators.skew import salted_join, with_group_aggregate
from tallyhouse.operators.winners import top_per_group
from tallyhouse.scratch import materialize
from tallyhouse.session import (
    group_in_small_tasks,
    limit_task_size,
    estimate_task_count,
)

# Weight of global popularity for every visitor; each event adds 1 to its category's affinity.
GENERAL_INTEREST = 1.0

# Items tied on popularity are split into this many hash buckets, which are ranked in parallel.
TIE_GROUPS = 64

# Rankings are joined one page at a time; most visitors need only the first page.
PLACES_PER_PAGE = 16

# Key of the global ranking. Category rankings are keyed by category hash.
_ALL_ITEMS = 0


def recommend_items(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` unseen items per visitor, with ``item_rank`` and ``score``."""
    valid_events = events.dropna(subset=["user_id", "item_id"])
    with limit_task_size(events.sparkSession, events.count()):
        seen_items = group_in_small_tasks(valid_events, "user_id", "item_id").agg(
            count("*").alias("events"), F.min(_category_hash()).alias("category")
        )
        seen_items = materialize(seen_items, "seen-items")
        rankings = materialize(_rank_items_by_popularity(seen_items), "item-listings")
        affinities = (
            salted_join(
                seen_items.drop("category"),
                rankings.select("item_id", "listing"),
                ["item_id"],
            )
            .groupBy("user_id", "listing")
            .agg(F.sum("events").alias("events"), (count("*") + size).alias("reach"))
        )
        affinities = materialize(affinities, "interests")
        candidates = materialize(_score_candidates(affinities, rankings), "candidates")
        return materialize(
            _top_unseen_items(candidates, seen_items, size), "suggestions"
        )


def _top_unseen_items(
    candidates: DataFrame, seen_items: DataFrame, size: int
) -> DataFrame:
    """Return each visitor's top ``size`` candidates by score, excluding items already seen."""
    pairs = candidates.unionByName(
        seen_items.select("user_id", "item_id"), allowMissingColumns=True
    )
    # A pair occurs at most three times, so map-side aggregation would only waste memory.
    unseen_items = (
        pairs.repartition(
            estimate_task_count(pairs.sparkSession, pairs.count()), "user_id", "item_id"
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_seen"),
        )
        .filter(~col("is_seen"))
    )
    order_by = [desc("score"), asc("item_id")]
    top_items = top_per_group(unseen_items, ["user_id"], order_by, size, "item_rank")
    return top_items.select("user_id", "item_rank", "item_id", "score")


def _score_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Generate and score candidate items per visitor. Seen items are not yet excluded."""
    join_keys = ["listing", "place"]
    rank = col("place")
    max_rank = col("reach")
    affinity = when(col("listing") == _ALL_ITEMS, 0).otherwise(col("events"))
    score = affinity * col("share") + GENERAL_INTEREST * col("general_share")

    # A ranking shorter than the visitor's cutoff rank gives no lower bound, and the join drops it.
    cutoff_items = salted_join(
        affinities.withColumn("place", max_rank), rankings, join_keys
    )
    score_thresholds = cutoff_items.groupBy("user_id").agg(F.max(score).alias("floor"))
    probes = materialize(affinities.join(score_thresholds, "user_id", "left"), "probes")

    page_start = (rank - (rank - 1) % PLACES_PER_PAGE).alias("place")
    entry = struct("place", "item_id", "share", "general_share")
    pages = rankings.groupBy("listing", page_start).agg(
        collect_list(entry).alias("entries")
    )
    page_starts = explode(sequence(lit(1), max_rank, lit(PLACES_PER_PAGE)))
    # Every visitor joins to the first page of the global ranking, making it a hot key.
    # Broadcasting the probes would concentrate all work in the few tasks that hold first pages.
    return (
        salted_join(
            probes.withColumn("place", page_starts),
            pages.hint("shuffle_hash"),
            join_keys,
        )
        .select(*probes.columns, inline("entries"))
        .filter((rank <= max_rank) & (score >= zeroifnull("floor")))
        .select("user_id", "item_id", score.alias("score"))
    )


def _category_hash() -> Column:
    return when(col("category_id").isNotNull(), xxhash64("category_id").bitwiseOR(1))


def _rank_items_by_popularity(seen_items: DataFrame) -> DataFrame:
    """Rank each item by distinct visitors, globally and within its most frequent category."""
    category_frequency = when(col("category").isNotNull(), struct("count", "category"))
    items = (
        seen_items.groupBy("item_id", "category")
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("audience"),
            F.max(category_frequency)["category"].alias("category"),
        )
    )
    ranking_key = explode(array_compact(array(lit(_ALL_ITEMS), "category")))
    entries = materialize(
        items.select("item_id", "audience", ranking_key.alias("listing")), "items"
    )

    slice_expr = struct(-col("audience"), pmod(F.hash("item_id"), TIE_GROUPS))
    entries = with_group_aggregate(
        entries, ["listing"], "total", col("audience"), F.sum
    )
    entries = with_running_aggregate(
        entries, ["listing"], ["item_id"], slice_expr, "ahead", lit(1), F.sum
    )
    return entries.select(
        "listing",
        (zeroifnull("ahead") + 1).alias("place"),
        "item_id",
        (col("audience") / col("total")).alias("share"),
        (col("audience") / max(seen_items.count(), 1)).alias("general_share"),
    )
