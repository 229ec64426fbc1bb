"""Tests for source mixing: per-source targets, proportional interleaving and determinism."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import mixing, plans
from tests.support import assert_rows, collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(frame):
    # Of 800 words, "B" is allocated 400 but capped at 30; "a" then gets 308, capped at 300.
    sizes = {"B": 10, "a": 100, "é": 290, None: 400}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    sizes_df = mixing.compute_document_sizes(frame(rows, DOCS_SCHEMA))
    weights_df = mixing.assign_cyclic_weights(sizes_df, (5, 2, 1, 2))
    assert_rows(weights_df, zip(sizes, (5.0, 2.0, 1.0, 2.0)))
    targets_df = mixing.plan_mix(sizes_df, weights_df).targets
    assert_rows(targets_df, zip(sizes, sizes.values(), (30.0, 300.0, 470 / 3, 940 / 3)))


def test_schedule_is_deterministic_and_proportional_at_every_prefix(frame):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(1, 20), rng.choice("hhhhhhab")) for n in range(600)]
    weights = {"h": 0.25, "a": 0.25, "b": 0.5}

    def collect_schedule(num_partitions, seed):
        sizes_df = mixing.compute_document_sizes(
            frame(rows, DOCS_SCHEMA).repartition(num_partitions)
        )
        mix = mixing.plan_mix(
            sizes_df, frame(weights.items(), WEIGHTS_SCHEMA), budget=4000, seed=seed
        )
        return mix.schedule.orderBy("position").collect()

    schedule = collect_schedule(1, seed=0)
    emitted = Counter()
    for position, entry in enumerate(schedule):
        assert (entry.position, entry.start) == (position, emitted.total())
        emitted[entry.source] += entry.size
        assert all(
            abs(emitted[source] - w * emitted.total()) <= 40
            for source, w in weights.items()
        )
    assert 4000 - 20 < emitted.total() <= 4000
    repeat_counts = Counter(entry.doc_id for entry in schedule if entry.source == "b")
    assert set(repeat_counts.values()) == {2, 3}
    assert schedule == collect_schedule(5, seed=0) != collect_schedule(1, seed=1)


def test_mixes_edge_case_rows(frame, clashing):
    long_text = "w\n" * 2_000_000
    rows = [(1, None, "a"), (2, " \t", "a"), (3, "x y\x0bz", "a"), (3, "x y\x0bz", "a")]
    rows += [
        (None, long_text, None),
        (5, "", "blank"),
        (6, "w", "unweighted"),
        (7, "w", "zero"),
    ]
    docs_df = clashing(frame(rows, DOCS_SCHEMA))
    weights = [("a", 1.0), (None, 1.0), ("blank", 1.0), ("zero", 0.0), ("absent", 9.0)]
    mix = mixing.plan_mix(
        mixing.compute_document_sizes(docs_df),
        frame(weights, WEIGHTS_SCHEMA),
        budget=2_000_012,
    )
    expected_taken = [
        (1, 0),
        (2, 0),
        (3, 12),
        (None, 2_000_000),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    assert_rows(mix.report().select("doc_id", "taken"), expected_taken)
    assert mix.documents(docs_df).columns == docs_df.columns
    positions_df = mix.documents(docs_df, "position").select("doc_id", "position")
    assert_rows(positions_df, [(3, 0), (3, 1), (3, 2)] * 2 + [(None, 3)])


def test_empty_input(frame):
    assert plans.plan_weighted_mix(frame([], DOCS_SCHEMA)).report().isEmpty()


def test_plan_meets_each_source_target_within_one_document(spark, sample):
    report_df = plans.source_mix(spark, sample)
    report_pdf = report_df.toPandas()
    by_source = report_pdf.groupby("source")
    assert sorted(report_pdf.doc_id) == list(range(1000))
    assert by_source.target.first().sum() == pytest.approx(report_pdf["size"].sum())
    assert (by_source["size"].sum() == by_source.source_size.first()).all()
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        < by_source["size"].max()
    ).all()
    assert {taken / size for _, size, _, _, taken, _ in collect_rows(report_df)} <= {
        0,
        1,
        2,
        3,
    }
