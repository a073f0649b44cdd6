"""Tests that each pipeline stage processes the full output of the previous stage."""

from __future__ import annotations

import json
from collections import Counter

import pytest

import corpus_pipeline
from tastemill.llm import queries
from tastemill.llm.exact_dedup import mark_exact_duplicates
from tastemill.llm.mixing import plan_mix
from tastemill.llm.simhash import find_simhash_duplicates
from tastemill.sources.scratch import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents, make_random_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_output_matches_operator_reports(spark, medium_dir):
    def filter_by_report(docs, report):
        return materialize(docs.join(report, "doc_id", "semi"), "kept")

    docs = filter_by_report(
        queries.read_documents(spark, medium_dir),
        queries.rule_verdicts(spark, medium_dir).filter("kept"),
    )
    docs = filter_by_report(docs, mark_exact_duplicates(docs).filter("kept"))
    docs = filter_by_report(
        docs, find_simhash_duplicates(docs).filter("doc_id = component_id")
    )
    copies = Counter(
        dict(plan_mix(docs, queries.MIX_CONFIG).select("doc_id", "copies").collect())
    )
    expected = [
        row
        for row in collect_rows(queries.token_round_trip(spark, medium_dir))
        for _ in range(copies[row[0]])
    ]
    assert len(expected) > 500
    assert_same_rows(corpus_pipeline.run(spark, medium_dir).drop("token_ids"), expected)


def test_each_stage_drops_expected_documents(spark):
    text = make_random_text(1, 400)
    docs = make_documents(
        spark,
        list(
            enumerate(
                [
                    text,
                    "short",
                    text.replace(" ", "  "),
                    text.upper(),
                    make_random_text(2, 30),
                ],
                1,
            )
        ),
    )
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES,
        ([1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5], [1, 5]),
        strict=True,
    ):
        docs = materialize(stage(spark, docs, ""), "stage")
        assert_same_rows(docs.select("doc_id"), zip(expected_ids))


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def fail_stage(spark, docs, sf_dir):
        raise RuntimeError("stopped")

    text = make_random_text(1, 400)
    data_dir = str(tmp_path)
    checkpoint_dir = tmp_path / "stages"
    stages = corpus_pipeline.STAGES
    rows = list(
        enumerate([text, "short", text, text.upper(), make_random_text(2, 30)], 1)
    )
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    failing_stages = [(name, fail_stage) for name in STAGE_NAMES]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(checkpoint_dir))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert_same_rows(
        corpus_pipeline.run_with_checkpoints(
            spark, data_dir, str(checkpoint_dir)
        ).select("doc_id"),
        [(1,), (5,)],
    )

    manifests = [
        json.loads(path.read_text())
        for path in sorted(checkpoint_dir.glob("[0-9]*.json"))
    ]
    assert [(manifest["rows_in"], manifest["rows_out"]) for manifest in manifests] == [
        (5, 4),
        (4, 3),
        (3, 2),
        (2, 2),
        (2, 2),
    ]
    make_documents(spark, rows[:1]).write.parquet(f"{data_dir}/other/documents.parquet")
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(
            spark, f"{data_dir}/other", str(checkpoint_dir)
        )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = materialize(stage(spark, odd_docs, ""), "stage")
    if name == STAGE_NAMES[-1]:
        assert_same_rows(result.select("doc_id"), odd_docs.select("doc_id"))
    else:
        assert result.dtypes == odd_docs.dtypes and set() < set(
            collect_rows(result)
        ) <= set(collect_rows(odd_docs))
    assert stage(spark, no_docs, "").isEmpty()


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_near_dedup"])
def test_dedup_is_order_independent_when_rows_differ_only_in_fractional_part(
    spark, name
):
    def deduplicate(scores: str) -> list[tuple]:
        docs = spark.range(0, 1, 1, 1).selectExpr(
            "id AS doc_id", "'same' AS text", f"explode(array({scores})) score"
        )
        return collect_rows(
            dict(corpus_pipeline.STAGES)[name](
                spark, docs.selectExpr("*", "map(1, true) AS flags"), ""
            )
        )

    assert deduplicate("0.1D, 0.9D") == deduplicate("0.9D, 0.1D")
