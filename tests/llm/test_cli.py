"""Test each CLI command from Parquet input to Parquet output, and that saved models predict like fitted ones."""

from __future__ import annotations

import os

import pytest

from tastemill.llm import cli, queries
from tastemill.llm.language import LanguageProfiles
from tastemill.llm.quality_model import QualityModel
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, make_random_text

TEXT = make_random_text(1, 60)
ROWS = [
    (1, TEXT, "xx", "web", 1),
    (2, TEXT, "xx", "web", 1),
    (3, TEXT.upper(), "xx", "books", 0),
    (4, "αβγ δε", "el", "spam", 0),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("commands") / "documents")
    make_documents(spark, ROWS).coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def result_of(spark, corpus, tmp_path):
    def run_command(command: str, *options: str, table: str = corpus):
        cli.main(
            [command, "--input", table, "--output", str(tmp_path / command), *options]
        )
        return spark.read.parquet(str(tmp_path / command))

    return run_command


@pytest.mark.parametrize(
    ("command", "ids"),
    [
        ("apply-rules", [1, 2, 3]),
        ("dedup-exact", [1, 3, 4]),
        ("dedup-near --max-distance 0", [1, 4]),
        ("mix --weights books=1 --max-repeats 2", [3, 3]),
    ],
)
def test_row_selection_commands_write_rows_unchanged(result_of, command, ids):
    assert_same_rows(result_of(*command.split()), [ROWS[doc_id - 1] for doc_id in ids])


def test_removes_duplicate_passages(result_of):
    assert_same_rows(
        result_of("dedup-passages", "--window", "60")
        .filter("text = ''")
        .select("doc_id"),
        [(2,)],
    )


def test_encoding_matches_token_counts_and_round_trips(result_of, tmp_path):
    tokenizer_args = "--tokenizer", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    token_counts = result_of("encode", *tokenizer_args).selectExpr(
        "doc_id", "size(token_ids)"
    )
    assert_same_rows(
        result_of("count-tokens", *tokenizer_args).select("doc_id", "n_tokens"),
        token_counts,
    )
    decoded = result_of("decode", *tokenizer_args, table=str(tmp_path / "encode"))
    assert_same_rows(decoded.select("doc_id", "decoded"), [row[:2] for row in ROWS])


def test_formats_chats(spark, result_of, tmp_path):
    # Synthetic chat turn.
    spark.sql("SELECT 1L conv_id, 0 turn, 'user' role, 'hi' text").write.parquet(
        str(tmp_path / "turns")
    )
    formatted = result_of("format-chats", table=str(tmp_path / "turns"))
    assert_same_rows(
        formatted.select("transcript"), [("<|im_start|>user<|im_sep|>hi<|im_end|>",)]
    )


def test_saved_language_profiles_match_fitted_predictions(
    spark, corpus, result_of, tmp_path
):
    docs = spark.read.parquet(corpus)
    model_path = str(tmp_path / "languages.json")
    cli.main(["fit-languages", "--input", corpus, "--model", model_path])
    expected = LanguageProfiles.fit(docs).predict(docs, carry=docs.columns)
    assert_same_rows(result_of("identify-languages", "--model", model_path), expected)


def test_saved_quality_model_matches_fitted_scores(spark, corpus, result_of, tmp_path):
    docs = spark.read.parquet(corpus)
    labels_path = str(tmp_path / "labels")
    model_path = str(tmp_path / "quality.json")
    docs.selectExpr("doc_id", "n_chars AS quality").write.parquet(labels_path)
    cli.main(
        [
            "fit-quality",
            "--input",
            corpus,
            "--labels",
            labels_path,
            "--metadata",
            "upper(source)",
            "--model",
            model_path,
        ]
    )
    fitted = QualityModel.fit(
        docs, docs.selectExpr("doc_id", "n_chars AS label"), ["upper(source)"]
    )
    assert_same_rows(
        result_of("score-quality", "--model", model_path),
        fitted.score(docs, carry=docs.columns),
    )


@pytest.mark.parametrize(
    "options",
    ["mix --weights books", f"encode --tokenizer missing/{queries.TOKENIZER_FILE}"],
)
def test_invalid_option_fails_fast(options, capsys):
    with pytest.raises(SystemExit):
        cli.main([*options.split(), "--input", "in", "--output", "out"])
    assert options.split()[-1] in capsys.readouterr().err


def test_marks_near_duplicates_and_mines_collocations(result_of):
    marked = result_of("mark-near-duplicates", "--percent", "90")
    deduplicated = result_of("dedup-shingles", "--percent", "90")
    assert_same_rows(
        deduplicated.select("doc_id"), marked.filter("kept").select("doc_id")
    )
    assert_same_rows(
        marked.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 1), (4, 4)]
    )
    collocations = result_of(
        "mine-collocations", "--max-words", "2", "--min-count", "1", "--top", "1"
    )
    assert_same_rows(
        collocations.filter("lang = 'el'").select("phrase", "score"),
        [("αβγ δε", 2_000)],
    )


def test_collapses_runs_and_preserves_other_columns(spark, result_of, tmp_path):
    make_documents(spark, [(1, "la " * 9 + "end", "xx")]).write.parquet(
        f"{tmp_path}/looping"
    )
    collapsed = result_of(
        "collapse-runs", "--min-length", "9", table=f"{tmp_path}/looping"
    )
    assert_same_rows(collapsed.select("doc_id", "text", "lang"), [(1, "la end", "xx")])
