"""Tests that token IDs round-trip through storage and match the tokenizer output exactly."""

import os
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import planes, tokens
from tallyhouse.llm.tokens import encoding as encodings


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoding():
    return tokens.Encoding.from_file(
        tokenizer_path("word_bpe_49k.json"), 2, by_word=True
    )


def get_reference_token_ids(encoding, texts):
    tokenizer = Tokenizer.from_str(encoding.definition)
    ids_by_text = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [[*ids, encoding.end_id] for ids in ids_by_text]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.sampled_from([planes.BIT, planes.BYTE]))
def test_planes_round_trip(values, bits):
    frames = planes.compress(np.array(values, np.uint32), bits)
    assert planes.decompress(frames, len(values), bits).tolist() == values


def test_byte_plane_layout_and_corruption_detection():
    low, high = planes.compress(np.array([0x0102, 0x0304, 5]))
    assert [zstandard.decompress(frame) for frame in (low, high)] == [
        b"\2\4\5",
        b"\1\3\0",
    ]
    # The frame is corrupted on purpose.
    with pytest.raises(zstandard.ZstdError):
        planes.decompress([low.replace(b"\2\4\5", b"\2\4\6"), high], 3)


def test_per_word_encoding_matches_full_text_encoding(encoding):
    rng = random.Random(6)
    fragments = [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x00",
        " ",
        "́",
        "e",
        "É",
        "Σ",
        "İ",
        "'s",
        "'",
    ]
    fragments += ["the", "12", "漢", "😀", "!?", "<|endoftext|>", "ᄀ", "ᅡ"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = encodings.CachingEncoder(encoding)
    expected = get_reference_token_ids(encoding, texts)
    with mock.patch.object(encodings, "MAX_KNOWN_WORDS", 1500):
        for start in range(0, len(texts), 500):
            ids, counts = encoder.encode(pa.array(texts[start : start + 500]))
            actual = [
                token_ids.tolist()
                for token_ids in np.split(ids, np.cumsum(counts)[:-1])
            ]
            assert actual == expected[start : start + 500]


def test_word_cache_is_shared_within_a_job_and_survives_task_failure(encoding):
    encoder = encodings.worker_encoder(encoding, "first job")
    encoder.encode(pa.array(["old words"]))
    with mock.patch.object(encoder, "_encode_words", side_effect=MemoryError):
        with pytest.raises(MemoryError):
            encoder.encode(pa.array(["old lost"]))

    with mock.patch.object(
        encoder, "_encode_words", wraps=encoder._encode_words
    ) as encode_spy:
        reused_encoder = encodings.worker_encoder(replace(encoding), "first job")
        ids, _ = reused_encoder.encode(pa.array(["lost old words"]))
    assert encode_spy.call_args.args[0].to_pylist() == ["lost"]
    assert [ids.tolist()] == get_reference_token_ids(encoding, ["lost old words"])
    assert encodings.worker_encoder(encoding, "second job") is not encoder


def test_cache_eviction_retains_recurring_words(encoding):
    encoder = encodings.CachingEncoder(encoding)
    with (
        mock.patch.object(encodings, "MAX_KNOWN_WORDS", 4),
        mock.patch.object(
            encoder, "_encode_words", wraps=encoder._encode_words
        ) as encode_spy,
    ):
        for i in range(20):
            encoder.encode(pa.array([f"rare{i} common"]))
            assert len(encoder._known.words) <= 5
    assert (
        sum("common" in call.args[0].to_pylist() for call in encode_spy.call_args_list)
        == 1
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        tokens.Encoding.from_file(path, 50256, by_word=True)
    full_text_encoding = tokens.Encoding.from_file(path, 50256)
    texts = ["two  words\n", ""]
    ids, _ = encodings.CachingEncoder(full_text_encoding).encode(pa.array(texts))
    assert ids.tolist() == sum(get_reference_token_ids(full_text_encoding, texts), [])


@pytest.mark.parametrize("bits", [planes.BIT, planes.BYTE])
def test_edge_case_rows_round_trip(
    spark, docs, clashing, encoding, small_shards, tmp_path, bits
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "long " * 9000),
    ]
    rows += [(10 * i, f"Document {i}, é. " * i) for i in range(1, 60)]
    wide_encoding = replace(encoding, end_id=2**31 + 5)
    output_dir = str(tmp_path / "token ids")
    layout = tokens.Layout(chunk_ids=100, plane_bits=bits, file_ids=1000)
    tokens.write_tokens(clashing(docs(rows[::-1])), output_dir, wide_encoding, layout)
    assert len(os.listdir(f"{output_dir}/planes")) > 3
    # Simulate an orphaned file from a failed task. It is not in the index, so reads ignore it.
    (tmp_path / "token ids/planes/00000000-000000-lost.planes").write_bytes(
        b"half a chunk"
    )

    stored_rows = tokens.read_tokens(spark, output_dir).orderBy("start").collect()
    all_ids = []
    expected = get_reference_token_ids(wide_encoding, [text for _, text in rows])
    for row, (doc_id, _), ids in zip(stored_rows, rows, expected, strict=True):
        assert row == (doc_id, len(all_ids), len(ids), np.array(ids, "<u4").tobytes())
        all_ids += ids

    chunks = (
        tokens.read_token_range(spark, output_dir, 8950, 12345)
        .orderBy("start")
        .collect()
    )
    assert chunks[0].start == 8950
    assert (
        b"".join(chunk.ids for chunk in chunks)
        == np.array(all_ids[8950:12345], "<u4").tobytes()
    )


def test_writes_empty_input_and_rejects_overwrite(spark, docs, encoding, tmp_path):
    tokens.write_tokens(docs([]), str(tmp_path), encoding)
    assert tokens.read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        tokens.write_tokens(docs(["more"]), str(tmp_path), encoding)
