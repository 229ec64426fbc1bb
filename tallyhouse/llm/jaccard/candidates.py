"""Candidate pair generation by joining prefix postings.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each computes an upper bound on the overlap of two sets, assuming the posting is their rarest shared
shingle. A similar pair therefore always passes on that shingle, even if it is pruned on later ones.

Both sides of every token join are materialized, so adaptive query execution splits skewed tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from tallyhouse.llm.jaccard.prefixes import SUFFIX_PARTS
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.scratch import ScratchSpace


def generate_candidate_pairs(
    smaller: DataFrame,
    larger: DataFrame,
    threshold_pct: int,
    pair_filter: Column | bool = True,
) -> DataFrame:
    """Return candidates ``doc_a < doc_b`` whose smaller set is in ``smaller``, with duplicates."""
    # A shorter prefix suffices when the other set is at least as large.
    in_short_prefix = _meets_jaccard_threshold(
        col("size") - col("position"), 2 * col("size"), threshold_pct
    )
    is_ordered = struct("x.size", "x.doc_id") < struct("y.size", "y.doc_id")
    return _join_and_filter_postings(
        smaller.filter(in_short_prefix), larger, is_ordered & pair_filter, threshold_pct
    )


def select_token_representatives(postings: DataFrame) -> DataFrame:
    """Select the lowest-position posting for each token with multiple postings (``holders`` > 1).

    That document has the fewest shingles rarer than the token. Among near-duplicates it has the
    fewest edits, so it is the most likely to match.
    """
    representative = F.min(struct("position", "size", "doc_id", "suffix")).alias(
        "leader"
    )
    tokens = postings.groupBy("token").agg(representative, count("*").alias("holders"))
    return tokens.filter(col("holders") > 1).select("token", "holders", "leader.*")


def generate_representative_pairs(
    postings: DataFrame, representatives: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return candidates pairing each posting with its token's representative, with duplicates."""
    return _join_and_filter_postings(
        postings, representatives, col("x.doc_id") != col("y.doc_id"), threshold_pct
    )


def generate_cross_group_pairs(
    postings: DataFrame,
    representatives: DataFrame,
    roots: DataFrame,
    threshold_pct: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return all candidates that could merge two groups in ``roots``, with duplicates.

    Members of a token's largest group are never joined with each other.
    """
    frequent_tokens = broadcast_if_small(
        representatives.filter(col("holders") > 2).select("token")
    )
    labeled_postings = scratch.save(
        postings.join(frequent_tokens, "token", "left_semi")
        .join(broadcast_if_small(roots.toDF("doc_id", "group")), "doc_id", "left")
        .withColumn("group", coalesce("group", "doc_id"))
    )
    largest_group = max_by("group", struct("count", "group")).alias("largest")
    groups_by_token = (
        labeled_postings.groupBy("token", "group").count().groupBy("token")
    )
    cross_group_tokens = groups_by_token.agg(
        largest_group, count("*").alias("groups")
    ).filter(col("groups") > 1)
    cross_group_tokens = broadcast_if_small(
        scratch.save(cross_group_tokens.drop("groups"))
    )
    cross_group_postings = scratch.save(
        labeled_postings.join(cross_group_tokens, "token")
    )

    largest_group_postings = cross_group_postings.filter(col("group") == col("largest"))
    other_postings = cross_group_postings.filter(col("group") != col("largest"))
    is_cross_group = col("x.group") != col("y.group")
    return generate_candidate_pairs(
        other_postings, cross_group_postings, threshold_pct, is_cross_group
    ).union(
        generate_candidate_pairs(
            largest_group_postings, other_postings, threshold_pct, is_cross_group
        )
    )


def _join_and_filter_postings(
    left: DataFrame, right: DataFrame, pair_filter: Column, threshold_pct: int
) -> DataFrame:
    """Join postings ``x`` and ``y`` on token and apply the length, position and suffix filters."""
    total_size = col("x.size") + col("y.size")
    length_filter = 100 * least("x.size", "y.size") >= threshold_pct * greatest(
        "x.size", "y.size"
    )
    remaining_sizes = (col(f"{side}.size") - col(f"{side}.position") for side in "xy")
    position_filter = _meets_jaccard_threshold(
        least(*remaining_sizes), total_size, threshold_pct
    )
    overlap_bounds = (
        least(col("x.suffix")[i], col("y.suffix")[i]) for i in range(SUFFIX_PARTS)
    )
    suffix_filter = _meets_jaccard_threshold(
        sum(overlap_bounds, lit(1).cast("long")), total_size, threshold_pct
    )
    return (
        left.alias("x")
        .join(right.alias("y"), "token")
        .filter(pair_filter & length_filter & position_filter & suffix_filter)
        .select(
            least("x.doc_id", "y.doc_id").alias("doc_a"),
            greatest("x.doc_id", "y.doc_id").alias("doc_b"),
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold_pct: int
) -> Column:
    return 100 * overlap >= threshold_pct * (total_size - overlap)
