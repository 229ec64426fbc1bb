"""Predefined pipelines that run the operators over a directory of Parquet tables.

The directory contains ``documents``, their ``labels``, a ``benchmark`` and web ``pages``. Each plan
takes ``(spark, data_dir)``, processes its whole table and returns one row per input row, with
hashes in place of large or sensitive results. A ``*_SQL`` constant next to a plan is the equivalent
DuckDB query, which the tests use as a reference.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, length, sha2, size

from tallyhouse.llm import (
    decontamination,
    html,
    jaccard,
    mixing,
    pii,
    secrets,
    tokens,
    toxicity,
)
from tallyhouse.llm.spans import format_spans
from tallyhouse.scratch import scratch_folder
from tallyhouse.sources.dataset import table_path

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.find_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), phrases AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' ')
    )) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM split, (SELECT DISTINCT width FROM phrases) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS word
        FROM windows JOIN phrases USING (width, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents and their labels, excluding the holdout labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with the contributing terms and nearest neighbours."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("terms"),
        concat_ws(",", col("neighbours.doc_id").cast("array<string>")).alias(
            "neighbours"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: emails, IP addresses, card numbers and phone numbers."""
    model = pii.fit_span_model(pii.planted_examples(spark))
    docs = pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    base_spans = F.filter("personal_data", lambda span: span["base"])
    return _build_span_report(docs, col("personal_data"), base_spans, pii.KINDS)


def plan_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with as many words as ``docs``, using ``SOURCE_WEIGHTS`` and at most 3 epochs."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document, with its source's size and target."""
    report = plan_weighted_mix(read_corpus_table(spark, data_dir, "documents")).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    docs = secrets.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return _build_span_report(docs, col("secrets"), base_spans, kinds)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    groups = jaccard.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def tokenize_and_store(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids, then read them back and return offsets and checksums.

    If ``output_dir`` is omitted, files go to a session-scoped scratch directory. The tokenizer is
    loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoding = tokens.Encoding.from_file(path, END_OF_DOCUMENT_ID, by_word=True)
    output_dir = output_dir or scratch_folder(docs.sparkSession, "tokens")
    tokens.write_tokens(docs, output_dir, encoding)
    tokens_df = tokens.read_tokens(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and report its offset in the token sequence and its checksum."""
    return tokenize_and_store(read_corpus_table(spark, data_dir, "documents"))


def _build_span_report(
    docs: DataFrame, spans: Column, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Report base span counts per kind, a hash of the base spans, and all spans as a string."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
