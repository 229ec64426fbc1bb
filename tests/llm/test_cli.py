"""End-to-end tests for each CLI subcommand."""

import os
import shlex

import pytest

from tallyhouse.llm import cli, tokens
from tests.llm.test_warc import record
from tests.support import assert_rows

# The email address and password are fake.
TEXTS = ["Ask a@b.co now.", "ask A@b.co NOW.", "password=not-a-real-one", None]

COMMAND_CASES = {
    "extract-text": ("text", [*TEXTS[:3], ""]),
    "redact-personal-data": (
        "text",
        ["Ask [EMAIL] now.", "ask [EMAIL] NOW.", *TEXTS[2:]],
    ),
    "redact-secrets": ("text", [*TEXTS[:2], "[ASSIGN]", None]),
    "drop-toxic --labels {input}": ("text", TEXTS),
    "drop-near-duplicates --words 2": ("doc_id", [0, 2, 3]),
    "fingerprint": ("size(fingerprint) > 0", [True, True, True, False]),
    "decontaminate --benchmark {input} --cut": ("text", ["", "", "", None]),
    "mix --weights 2=1 --budget 5": ("position", [0, 1, 2]),
}


@pytest.fixture
def run(spark, docs, tmp_path):
    extra_columns = (
        "text AS html",
        "doc_id AS item_id",
        "0 AS toxic",
        "string(doc_id) AS source",
    )
    docs(TEXTS).selectExpr("*", *extra_columns).write.parquet(f"{tmp_path}/input")

    def run_command(line):
        command = f"{line} --input {{input}} --output {tmp_path}/output"
        cli.main(shlex.split(command.format(input=tmp_path / "input")), spark)
        return f"{tmp_path}/output"

    return run_command


@pytest.mark.parametrize("line", COMMAND_CASES, ids=lambda line: line.split()[0])
def test_command_writes_expected_output(spark, run, line):
    column, expected = COMMAND_CASES[line]
    assert_rows(spark.read.parquet(run(line)).selectExpr(column), zip(expected))


def test_write_tokens_outputs_one_row_per_document(spark, run):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    output_dir = run(f"write-tokens --tokenizer {tokenizer_path} --end-id 50256")
    assert tokens.read_tokens(spark, output_dir).count() == len(TEXTS)


def test_resolves_warc_revisits(spark, run, tmp_path):
    (tmp_path / "input/crawl.warc").write_bytes(
        record("page", "09:00") + record("r", "10:00", 304)
    )
    assert_rows(
        spark.read.parquet(run("resolve-revisits")).select("payload"), [(b"page",)]
    )
