"""Count the words in text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lit, replace, split

# Any character other than an ASCII letter, digit or underscore is a word separator.
SEPARATOR_PATTERN = "[^A-Za-z0-9_]+"

# The two non-ASCII characters whose lowercase contains an ASCII letter: dotted I and Kelvin sign.
LOWER_CASE_TO_ASCII = {"İ": "i̇", "K": "k"}


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count the ``occurrences`` of each lowercased ``word`` in a text column.

    Text is tokenized first, so only ASCII is lowercased and the result is locale-independent.
    """
    text = col(column)
    for upper, lower in LOWER_CASE_TO_ASCII.items():
        text = replace(text, lit(upper), lit(lower))
    return (
        lines.select(explode(split(text, SEPARATOR_PATTERN)).alias("piece"))
        .filter(col("piece") != "")
        .groupBy(F.lower("piece").alias("word"))
        .agg(count("*").alias("occurrences"))
    )


def count_words(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the words in text files and write ``word count`` lines to a new directory."""
    counts = word_counts(spark.read.text(input_path))
    counts.select(concat_ws(" ", "word", "occurrences")).write.text(output_path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`count_words`."""
    return spark.read.schema("word STRING, occurrences BIGINT").csv(
        path, sep=" ", mode="FAILFAST"
    )
