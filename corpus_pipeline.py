"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last return rows of
``docs`` unmodified.

    python corpus_pipeline.py DATA_DIR TOKEN_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, jaccard, plans, toxicity
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled examples."""
    return toxicity.drop_toxic(docs, plans.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest document id in each cluster."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing benchmark passages, since nearby text may leak the answers."""
    benchmark = plans.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, decontamination.find_passages(docs, benchmark)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return plans.plan_weighted_mix(docs).documents(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write each row's token ids, then read them back and return their locations and checksums."""
    return plans.tokenize_and_store(docs, token_folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages.

    Token files are written to ``token_folder``. If it is omitted, they are temporary and are
    deleted when the session ends.
    """
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark, "pipeline") as scratch:
        previous_outputs = []
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
            scratch.free(*previous_outputs)
            previous_outputs = [docs]
        return last_stage(spark, docs, sf_dir, token_folder)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder of documents, labels and benchmark, as Parquet"
    )
    parser.add_argument("token_folder", help="new folder for the token ids")
    args = parser.parse_args()
    manifest_df = run(
        build_session("corpus pipeline"), args.data_dir, args.token_folder
    )
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
