"""CLI with one subcommand per operator, each reading an input directory and writing a new one."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tallyhouse.cli.arguments import CommandRegistry, option, required_option, setting
from tallyhouse.llm import (
    decontamination,
    fingerprints,
    html,
    jaccard,
    mixing,
    pii,
    secrets,
    tokens,
    toxicity,
    warc,
)
from tallyhouse.llm.spans import redact
from tallyhouse.schemas import create_literal_df
from tallyhouse.session import build_session

_IO_OPTIONS = required_option("--input", "files to read"), required_option(
    "--output", "new folder to write"
)

commands = CommandRegistry()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand in ``argv``, creating a Spark session if none is given."""
    parser = ArgumentParser(
        prog="tallyhouse.llm", description="Training-data operators."
    )
    commands.register(
        parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    )
    args = parser.parse_args(argv)
    args.run(spark or build_session(f"tallyhouse {args.name}"), args)


@commands.add(*_IO_OPTIONS)
def resolve_revisits(spark: SparkSession, args: Namespace) -> None:
    """Resolve not-modified WARC revisit records to their original pages."""
    records = warc.parse_records(warc.read_records(spark, args.input))
    warc.resolve_revisits(records).write.parquet(args.output)


@commands.add(*_IO_OPTIONS)
def extract_text(spark: SparkSession, args: Namespace) -> None:
    """Replace each page's HTML with its main article text."""
    html.extract_main_text(spark.read.parquet(args.input)).drop("html").write.parquet(
        args.output
    )


@commands.add(
    *_IO_OPTIONS,
    option("--examples", "texts with marked spans; else planted ones serve"),
)
def redact_personal_data(spark: SparkSession, args: Namespace) -> None:
    """Redact email addresses, IP addresses, card numbers and phone numbers."""
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else pii.planted_examples(spark)
    )
    docs = pii.find_personal_data(
        spark.read.parquet(args.input), pii.fit_span_model(examples)
    )
    _redact_documents(docs, "personal_data").write.parquet(args.output)


@commands.add(*_IO_OPTIONS)
def redact_secrets(spark: SparkSession, args: Namespace) -> None:
    """Redact passwords, keys and tokens."""
    docs = secrets.find_secrets(spark.read.parquet(args.input))
    _redact_documents(docs, "secrets").write.parquet(args.output)


@commands.add(
    *_IO_OPTIONS,
    required_option("--labels", "table of doc_id and toxic for some of the documents"),
    option(
        "--threshold",
        "least score of a toxic text",
        type=float,
        default=toxicity.THRESHOLD,
    ),
)
def drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Drop documents whose nearest labelled examples are toxic."""
    docs = spark.read.parquet(args.input)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(args.labels))
    toxicity.drop_toxic(docs, model, args.threshold).write.parquet(args.output)


@commands.add(
    *_IO_OPTIONS,
    option("--words", "words per shingle", type=int, default=jaccard.Similarity.words),
    option(
        "--percent", "shingles to share", type=int, default=jaccard.Similarity.percent
    ),
)
def drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    docs = spark.read.parquet(args.input)
    similarity = jaccard.Similarity(args.words, args.percent)
    jaccard.drop_near_duplicates(docs, similarity).write.parquet(args.output)


@commands.add(*_IO_OPTIONS)
def fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Compute each document's Lempel-Ziv fingerprint."""
    docs = fingerprints.with_fingerprints(spark.read.parquet(args.input))
    docs.select("doc_id", "fingerprint").write.parquet(args.output)


@commands.add(
    *_IO_OPTIONS,
    required_option("--benchmark", "table of item_id and text"),
    option(
        "--window", "words that make a quote", type=int, default=decontamination.WINDOW
    ),
    option(
        "--cut",
        "remove only the passages, and not their documents",
        action="store_true",
    ),
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Remove documents or passages that overlap with a benchmark."""
    docs = spark.read.parquet(args.input)
    passages = decontamination.find_passages(
        docs, spark.read.parquet(args.benchmark), args.window
    )
    remove = (
        decontamination.cut_passages if args.cut else decontamination.drop_contaminated
    )
    remove(docs, passages).write.parquet(args.output)


@commands.add(
    *_IO_OPTIONS,
    required_option(
        "--weights", "of the sources", type=setting, nargs="+", metavar="SOURCE=WEIGHT"
    ),
    option("--budget", "words to take; by default as many as there are", type=int),
    option(
        "--max-epochs",
        "most times to take a document",
        type=int,
        default=mixing.MAX_EPOCHS,
    ),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Interleave documents by source weight and write them in order with their positions."""
    docs = spark.read.parquet(args.input)
    weight_rows = [
        {"source": source, "weight": float(weight)} for source, weight in args.weights
    ]
    weights = create_literal_df(spark, weight_rows, "source STRING, weight DOUBLE")
    mix_plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights, args.budget, args.max_epochs
    )
    mix_plan.documents(docs, "position").orderBy("position").write.parquet(args.output)


@commands.add(
    *_IO_OPTIONS,
    required_option("--tokenizer", "JSON file of the tokenizers library"),
    required_option("--end-id", "id that follows each document", type=int),
    option(
        "--by-word",
        "the tokenizer drops white space, so cache words",
        action="store_true",
    ),
    option("--plane-bits", "bits per plane", type=int, choices=[1, 8], default=8),
)
def write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the documents' token IDs as compressed bit or byte planes with a chunk index."""
    encoding = tokens.Encoding.from_file(args.tokenizer, args.end_id, args.by_word)
    layout = tokens.Layout(plane_bits=args.plane_bits)
    tokens.write_tokens(spark.read.parquet(args.input), args.output, encoding, layout)


def _redact_documents(docs: DataFrame, spans_column: str) -> DataFrame:
    return docs.withColumn(
        "text", redact(make_valid_utf8("text"), col(spans_column))
    ).drop(spans_column)
