"""Near-duplicate detection by shingle set similarity, as pairs or connected components.

Identical texts are first deduplicated to one *representative*, the smallest ``doc_id``. The
representatives are joined on their rarest shingles, and each candidate pair is verified once
against the original texts.

Rows with a null ``doc_id`` are excluded. Duplicate rows count once, and if a ``doc_id`` has several
texts, the one with the smallest SHA-256 is used. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    octet_length,
    sha2,
    unhex,
    when,
)

from tallyhouse.llm.jaccard import candidates
from tallyhouse.llm.jaccard.groups import find_connected_components
from tallyhouse.llm.jaccard.prefixes import build_prefix_postings
from tallyhouse.llm.jaccard.shingles import Similarity
from tallyhouse.llm.shards import Columns, select_id_and_text, map_shards
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.scratch import ScratchSpace, materialize


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and a ``doc_id`` to ``representative`` mapping.

    Each pair has ``doc_a < doc_b`` and their ``jaccard`` similarity. The pair count is quadratic in
    the size of a near-duplicate group, so prefer :func:`near_duplicate_groups` if groups suffice.
    """
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        corpus = _Corpus(docs, similarity, scratch)
        pairs = candidates.generate_candidate_pairs(
            corpus.postings, corpus.postings, similarity.percent
        )
        verified_pairs = corpus.verify(scratch.save(pairs.distinct()))
        return materialize(verified_pairs, "links"), materialize(
            corpus.members, "members"
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its group's smallest ID.

    The groups are exactly the connected components of :func:`similar_pairs`, but most edges within
    them are never generated. Each document is first compared with the representative of each of its
    prefix shingles, which connects any number of near-duplicates in linear work. Of the remaining
    candidates, only cross-group pairs can change the result, and all of those are verified.
    """
    threshold_pct = similarity.percent
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        corpus = _Corpus(docs, similarity, scratch)
        token_representatives = scratch.save(
            candidates.select_token_representatives(corpus.postings)
        )
        initial_pairs = scratch.save(
            candidates.generate_representative_pairs(
                corpus.postings, token_representatives, threshold_pct
            ).distinct()
        )
        edges = scratch.save(corpus.verify(initial_pairs))
        roots = find_connected_components(edges)

        remaining_pairs = candidates.generate_cross_group_pairs(
            corpus.postings, token_representatives, roots, threshold_pct, scratch
        )
        remaining_pairs = scratch.save(
            remaining_pairs.distinct().join(
                initial_pairs, ["doc_a", "doc_b"], "left_anti"
            )
        )
        if not remaining_pairs.isEmpty():
            roots = find_connected_components(
                edges.union(scratch.save(corpus.verify(remaining_pairs)))
            )

        shingle_counts = corpus.sizes.distinct().toDF("representative", "n_shingles")
        groups = (
            corpus.members.join(shingle_counts, "representative")
            .join(
                broadcast_if_small(roots.toDF("representative", "root")),
                "representative",
                "left",
            )
            .withColumn("component_id", coalesce("root", "representative"))
            .select("doc_id", "n_shingles", "component_id", "representative")
        )
        return materialize(groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with each group's smallest ``doc_id``, and rows with a null ID, unchanged."""
    groups = near_duplicate_groups(docs, similarity)
    duplicates = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


class _Corpus:
    """Deduplicated ``texts`` with their ``members``, shingle set ``sizes`` and prefix ``postings``."""

    def __init__(
        self, docs: DataFrame, similarity: Similarity, scratch: ScratchSpace
    ) -> None:
        self.similarity = similarity
        self.scratch = scratch

        # Texts without words never count as duplicates, so use the document ID as their digest.
        has_words = col("text").rlike(r"[^\x20\x09-\x0D]")
        fallback_digest = col("doc_id").cast("string").cast("binary")
        digest = when(has_words, unhex(sha2("text", 256))).otherwise(fallback_digest)
        texts = (
            select_id_and_text(docs)
            .dropna(subset="doc_id")
            .withColumn("digest", digest)
        )
        doc_digests = scratch.save(
            texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
        )

        max_bytes = F.max("bytes").alias("bytes")
        min_digests = doc_digests.groupBy("doc_id").agg(
            F.min("digest").alias("digest"), max_bytes
        )
        canonical_docs = scratch.save(
            min_digests.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), max_bytes
            )
        )
        duplicates = scratch.save(
            doc_digests.drop("bytes").join(
                canonical_docs, ["doc_id", "digest"], "left_anti"
            )
        )
        text_bytes = canonical_docs.agg(F.sum("bytes")).first()[0] or 0

        # Neither side is grouped by digest here, so adaptive query execution splits skewed digests.
        representatives = canonical_docs.select(
            "digest", col("doc_id").alias("representative")
        )
        self.members = min_digests.join(representatives, "digest").select(
            "doc_id", "representative"
        )
        deduplicated = texts.join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )
        self.texts = deduplicated.drop("digest")
        self.sizes, self.postings = build_prefix_postings(
            self.texts, text_bytes, similarity, scratch
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the materialized ``pairs`` that meet the threshold, shuffling only their texts."""
        candidate_ids = pairs.select(explode(array("doc_a", "doc_b")).alias("doc_id"))
        texts = self.scratch.save(
            self.texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
        )
        text_pairs = pairs.join(texts.toDF("doc_a", "text"), "doc_a")
        text_pairs = text_pairs.join(texts.toDF("doc_b", "other"), "doc_b")
        verify_batch = partial(_verify_pairs, self.similarity)
        return map_shards(
            text_pairs, verify_batch, "doc_a long, doc_b long, jaccard double"
        ).distinct()


def _verify_pairs(similarity: Similarity, pairs: pa.RecordBatch) -> Columns:
    texts = (pairs[name].cast(pa.binary()) for name in ("text", "other"))
    meets_threshold, jaccard_scores = [], []
    for text_a, text_b in zip(*texts):
        shingles_a = similarity.shingles(text_a.as_py())
        shingles_b = similarity.shingles(text_b.as_py())
        intersection_size = len(shingles_a & shingles_b)
        union_size = len(shingles_a) + len(shingles_b) - intersection_size
        meets_threshold.append(
            100 * intersection_size >= similarity.percent * union_size
        )
        jaccard_scores.append(intersection_size / union_size)
    scored_pairs = pairs.select(["doc_a", "doc_b"]).append_column(
        "jaccard", pa.array(jaccard_scores)
    )
    return scored_pairs.filter(pa.array(meets_threshold)).to_pydict()
