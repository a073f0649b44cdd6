"""Queries that run the text operators on a directory of tables, using the corpus build settings.

Each query takes a Spark session and the data directory and reports on every document, replacing long outputs with digests.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import bpe, chat
from tastemill.llm.collocations import mine_collocations
from tastemill.llm.columns import assign_fold, collapse_whitespace
from tastemill.llm.exact_dedup import mark_exact_duplicates
from tastemill.llm.language import LanguageProfiles
from tastemill.llm.minhash import MinMaxHash, find_near_duplicates
from tastemill.llm.mixing import Recipe, cycling_weights, plan_mix
from tastemill.llm.periodic_runs import collapse_runs
from tastemill.llm.quality_model import QualityModel
from tastemill.llm.quality_rules import BASE_RULES, Cascade
from tastemill.llm.simhash import find_simhash_duplicates
from tastemill.llm.substring_dedup import remove_repeated_passages
from tastemill.llm.token_counts import count_tokens
from tastemill.llm.vocabulary import Vocabulary
from tastemill.operators.joins import repartition_if_small

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
MIX_CONFIG = Recipe(cycling_weights(5, 2, 1), share=1.0, max_repeats=3)
PASSAGE_WORDS = 50
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
QUALITY_THRESHOLD = 0.3
NEAR_DUPLICATES = MinMaxHash(shingle_words=5, percent=85)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is excluded from training and flagged as ``held_out``."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    in_test_fold = assign_fold(4) == 2
    predictions = LanguageProfiles.fit(docs.filter(~in_test_fold)).predict(docs)
    return predictions.select(
        "doc_id", in_test_fold.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and masked text parsed back from each conversation's transcript.

    Partial SHA-256 digests cannot be merged, so the few multi-segment conversations are reassembled before hashing.
    """
    parsed = _parse_transcripts(chat.format_chats(turns))
    single_segment = parsed.filter("n_segments = 1").drop("segment", "n_segments")
    multi_segment = parsed.filter("n_segments > 1")

    def concat_segments(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
        ).alias(name)

    totals = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_messages")
    )
    conversations = single_segment.unionByName(
        multi_segment.groupBy("conv_id").agg(
            concat_segments("turns"), concat_segments("loss"), *totals
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_messages",
    )


def _parse_transcripts(transcripts: DataFrame) -> DataFrame:
    turns = chat.parse_turns(
        F.col("transcript"), continued_role=F.col("continued_role")
    )
    parsed = transcripts.withColumn("parsed", turns)
    lines = F.transform(
        "parsed",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        "segment",
        "n_segments",
        "n_messages",
        F.size("parsed").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        chat.extract_masked_text(F.col("transcript"), F.col("loss_spans")).alias(
            "loss"
        ),
        F.length("transcript").alias("formatted_chars"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the model's context length."""
    counts = count_tokens(
        repartition_if_small(read_documents(spark, data_dir)),
        Vocabulary.load(TOKENIZER_FILE),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, data_dir), MIX_CONFIG)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails either base rule, and whether it passes all rules."""
    docs = repartition_if_small(read_documents(spark, data_dir))
    report = Cascade.fit(docs).report(docs)
    base_failed = reduce(or_, (rule.rejects(report) for rule in BASE_RULES)).alias(
        "base_failed"
    )
    return report.select(
        *report.drop("kept", "n_lines").columns, base_failed, "kept", "n_lines"
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize each row and return its token count, digests of the token ids and decoded text, and the token ids."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_with_digests(
        repartition_if_small(read_documents(spark, data_dir))
    ).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document, and a digest of the rest."""
    cleaned = remove_repeated_passages(
        repartition_if_small(read_documents(spark, data_dir), "doc_id"), PASSAGE_WORDS
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its connected component of near-duplicates."""
    components = find_simhash_duplicates(
        repartition_if_small(read_documents(spark, data_dir)),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training without the ``held_out`` 20% of labels.

    The only metadata feature is the log-bucketed recorded length: language and source must not bias the score.
    """
    docs = repartition_if_small(read_documents(spark, data_dir))
    in_test_fold = assign_fold(5) == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )
    model = QualityModel.fit(
        docs, labels.filter(~in_test_fold), metadata=["floor(log2(n_chars))"]
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", in_test_fold.eqNullSafe(True).alias("held_out"), "score", predicted
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    docs = repartition_if_small(read_documents(spark, data_dir), "doc_id")
    return mine_collocations(
        docs, max_words=5, min_count=100, nested_percent=100, top=2_000
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each row's periodic run count, first most-repeated run, and digests of the runs and collapsed text."""
    most_repeated_expr = """aggregate(runs, get(runs, 0), (best, run) ->
                                 if(run.length * best.period > best.length * run.period, run, best)) AS best"""
    lines = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return (
        collapse_runs(docs, min_length=24, min_repeats=3)
        .selectExpr("*", most_repeated_expr)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.*",
            F.expr("1000 * best.length div best.period AS exponent_milli"),
            F.expr(f"sha2(array_join({lines}, ''), 256) AS runs_sha256"),
            _words_digest().alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents sharing 85% of their five-word shingles into connected components and flag the ones to keep."""
    return find_near_duplicates(
        repartition_if_small(read_documents(spark, data_dir), "doc_id"), NEAR_DUPLICATES
    )


def _words_digest() -> Column:
    """Return the SHA-256 of the ``text`` column with whitespace collapsed and trimmed."""
    return F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
