"""Run a text operator with Parquet input and output. See ``python -m tastemill.llm <command> --help`` for usage."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame

from tastemill.llm import (
    bpe,
    chat,
    collocations,
    mixing,
    periodic_runs,
    queries,
    token_counts,
)
from tastemill.llm.exact_dedup import drop_exact_duplicates
from tastemill.llm.language import LanguageProfiles
from tastemill.llm.minhash import MinMaxHash, drop_near_duplicates, find_near_duplicates
from tastemill.llm.quality_model import QualityModel
from tastemill.llm.quality_rules import Cascade
from tastemill.llm.simhash import drop_simhash_duplicates
from tastemill.llm.substring_dedup import remove_repeated_passages
from tastemill.llm.vocabulary import Vocabulary
from tastemill.session import build_session


def apply_rules(rows: DataFrame, output: str) -> None:
    """Keep the documents that pass all quality rules."""
    Cascade.fit(rows).keep(rows).write.parquet(output)


def dedup_exact(rows: DataFrame, output: str) -> None:
    """Deduplicate documents that are identical apart from whitespace."""
    drop_exact_duplicates(rows).write.parquet(output)


def dedup_near(
    rows: DataFrame, output: str, shingle_words: int, max_distance: int
) -> None:
    """Deduplicate documents with similar SimHash fingerprints, keeping one per cluster."""
    drop_simhash_duplicates(rows, shingle_words, max_distance).write.parquet(output)


def dedup_passages(rows: DataFrame, output: str, window: int) -> None:
    """Remove passages that also appear in a document with a lower id."""
    remove_repeated_passages(rows, window).write.parquet(output)


def dedup_shingles(rows: DataFrame, output: str, percent: int) -> None:
    """Deduplicate documents by Jaccard similarity of five-word shingles, keeping one per cluster."""
    drop_near_duplicates(rows, MinMaxHash(percent=percent)).write.parquet(output)


def mark_near_duplicates(rows: DataFrame, output: str, percent: int) -> None:
    """Label each document with its connected component of near-duplicates, based on shared five-word shingles."""
    find_near_duplicates(rows, MinMaxHash(percent=percent)).write.parquet(output)


def collapse_runs(
    rows: DataFrame, output: str, min_length: int, min_repeats: int
) -> None:
    """Collapse each run of consecutively repeated text to a single occurrence."""
    periodic_runs.collapse_runs(
        rows, min_length, min_repeats, carry=rows.columns
    ).write.parquet(output)


def mine_collocations(
    rows: DataFrame, output: str, max_words: int, min_count: int, top: int
) -> None:
    """List each language's top collocations: phrases whose words co-occur more often than expected by chance."""
    collocations.mine_collocations(rows, max_words, min_count, top=top).write.parquet(
        output
    )


def mix(
    rows: DataFrame,
    output: str,
    weights: list[tuple[str, float]],
    share: float,
    max_repeats: int,
    seed: int,
) -> None:
    """Upsample and downsample documents to match the target source weights."""
    config = mixing.Recipe(
        mixing.named_weights(dict(weights)), share, max_repeats, seed
    )
    mixing.sample_mix(rows, config).write.parquet(output)


def fit_languages(rows: DataFrame, model: str) -> None:
    """Fit language profiles on the text and lang columns."""
    LanguageProfiles.fit(rows).save(rows.sparkSession, model)


def identify_languages(rows: DataFrame, model: str, output: str) -> None:
    """Add lang_pred and score columns using saved language profiles."""
    LanguageProfiles.load(rows.sparkSession, model).predict(
        rows, carry=rows.columns
    ).write.parquet(output)


def fit_quality(rows: DataFrame, labels: str, metadata: list[str], model: str) -> None:
    """Train a quality classifier on labelled documents."""
    labels_df = rows.sparkSession.read.parquet(labels).selectExpr(
        "doc_id", "quality AS label"
    )
    QualityModel.fit(rows, labels_df, metadata).save(rows.sparkSession, model)


def score_quality(rows: DataFrame, model: str, output: str) -> None:
    """Add a score column using a saved quality classifier."""
    QualityModel.load(rows.sparkSession, model).score(
        rows, carry=rows.columns
    ).write.parquet(output)


def format_chats(rows: DataFrame, output: str) -> None:
    """Format (conv_id, turn, role, text) rows as transcripts with a loss mask."""
    chat.format_chats(rows).write.parquet(output)


def count_tokens(rows: DataFrame, tokenizer: Vocabulary, output: str) -> None:
    """Count each document's bytes and tokens."""
    token_counts.count_tokens(rows, tokenizer).write.parquet(output)


def encode(rows: DataFrame, tokenizer: Vocabulary, output: str) -> None:
    """Encode each document as token_ids."""
    bpe.encode(rows, tokenizer).write.parquet(output)


def decode(rows: DataFrame, tokenizer: Vocabulary, output: str) -> None:
    """Add a decoded column with the text of each row's token_ids."""
    bpe.decode(rows, tokenizer).write.parquet(output)


def _source_weight(text: str) -> tuple[str, float]:
    source, separator, weight = text.rpartition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not SOURCE=WEIGHT")
    return source, float(weight)


def _vocabulary(path: str) -> Vocabulary:
    try:
        return Vocabulary.load(Path(path).name, str(Path(path).parent))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


JOBS = (
    apply_rules,
    dedup_exact,
    dedup_near,
    dedup_passages,
    dedup_shingles,
    mark_near_duplicates,
    collapse_runs,
    mine_collocations,
    mix,
    fit_languages,
    identify_languages,
    fit_quality,
    score_quality,
    format_chats,
    count_tokens,
    encode,
    decode,
)
# Each job parameter after ``rows`` becomes a command-line option.
OPTIONS = {
    "output": {"required": True, "help": "a new folder for the result"},
    "model": {"required": True, "help": "the model's JSON file"},
    "labels": {
        "required": True,
        "help": "a Parquet table of doc_id and quality (0 or 1)",
    },
    "metadata": {
        "nargs": "*",
        "default": [],
        "help": "columns or SQL expressions to use as categories",
    },
    "tokenizer": {
        "required": True,
        "type": _vocabulary,
        "help": "a local JSON file of the tokenizers library",
    },
    "shingle_words": {
        "type": int,
        "default": queries.SHINGLE_WORDS,
        "help": "words per shingle (%(default)s)",
    },
    "max_distance": {
        "type": int,
        "default": queries.MAX_BIT_DISTANCE,
        "help": "bits that may differ (%(default)s)",
    },
    "window": {
        "type": int,
        "default": queries.PASSAGE_WORDS,
        "help": "words of the shortest passage (%(default)s)",
    },
    "percent": {
        "type": int,
        "default": MinMaxHash.percent,
        "help": "the Jaccard similarity that links (%(default)s)",
    },
    "min_length": {
        "type": int,
        "default": 24,
        "help": "words of the shortest run (%(default)s)",
    },
    "min_repeats": {
        "type": int,
        "default": 3,
        "help": "periods of the shortest run (%(default)s)",
    },
    "max_words": {
        "type": int,
        "default": 5,
        "help": "words of the longest phrase (%(default)s)",
    },
    "min_count": {
        "type": int,
        "default": 100,
        "help": "occurrences of the rarest phrase (%(default)s)",
    },
    "top": {
        "type": int,
        "default": 2_000,
        "help": "phrases per language (%(default)s)",
    },
    "weights": {
        "required": True,
        "nargs": "+",
        "type": _source_weight,
        "help": "SOURCE=WEIGHT; others are left out",
    },
    "share": {
        "type": float,
        "default": mixing.Recipe.share,
        "help": "the mix's words over the input's (%(default)s)",
    },
    "max_repeats": {
        "type": int,
        "default": mixing.Recipe.max_repeats,
        "help": "copies at most (%(default)s)",
    },
    "seed": {
        "type": int,
        "default": mixing.Recipe.seed,
        "help": "decides who gets an extra copy (%(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    parser = ArgumentParser(
        prog="tastemill.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the Parquet table to read"
        )
        for name in list(signature(job).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    path = options.pop("input")
    job(build_session(f"tastemill-{job.__name__}").read.parquet(path), **options)
