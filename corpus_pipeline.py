"""Pipeline that converts raw documents into a tokenized training mix.

    spark-submit --py-files tastemill.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Cheap filters run first to reduce the input to the expensive stages. Each stage is materialized as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. All stages accept nulls in any column,
duplicate rows, arbitrary extra columns and empty input. All but the last preserve the input columns.

With ``--stages FOLDER``, stage outputs persist after the application exits, so an interrupted run can resume.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import queries
from tastemill.llm.exact_dedup import drop_exact_duplicates
from tastemill.llm.mixing import sample_mix
from tastemill.llm.quality_rules import Cascade
from tastemill.llm.simhash import drop_simhash_duplicates
from tastemill.operators.joins import repartition_if_small
from tastemill.session import build_session
from tastemill.sources.files import FileSystem
from tastemill.sources.scratch import IterationScratch, materialize, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are dropped as too short."""
    return Cascade.fit(docs).keep(repartition_if_small(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the lowest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per SimHash near-duplicate cluster. Texts without words form one cluster."""
    return drop_simhash_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to approximate the target source weights. Null counts as a source."""
    return sample_mix(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates, with digests of the ids and decoded text. Null yields no tokens."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. A stage's scratch tables are deleted once the next finishes."""
    docs = queries.read_documents(spark, sf_dir)
    scratch = IterationScratch(spark)
    for name, stage in STAGES:
        with scratch.next():
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``folder`` and skip stages already completed there.

    A stage is complete once it has a manifest, a JSON file with its table name and input and output row counts.
    Partial output is never read. New data or settings require a new folder; a different ``sf_dir`` raises an error.
    """
    docs = queries.read_documents(spark, sf_dir)
    fs = FileSystem(spark, folder)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        manifest_path = f"{folder}/{stage_number}-{name}.json"
        if not fs.exists(manifest_path):
            table = f"{stage_number}-{name}-{uuid.uuid4().hex[:12]}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{folder}/{table}")
            counts = {
                "rows_in": docs.count(),
                "rows_out": spark.read.parquet(f"{folder}/{table}").count(),
            }
            fs.create_json(manifest_path, {"input": sf_dir, "table": table, **counts})
        manifest = fs.read_json(manifest_path)
        if manifest["input"] != sf_dir:
            raise ValueError(
                f"{folder} holds the stages of {manifest['input']}, not of {sf_dir}"
            )
        docs = spark.read.parquet(f"{folder}/{manifest['table']}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's table, so that a stopped run can resume",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    input_dir = args.tables
    tokens = (
        run_with_checkpoints(spark, input_dir, args.stages)
        if args.stages
        else run(spark, input_dir)
    )
    tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
