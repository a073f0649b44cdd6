"""Collocation extraction: find phrases whose words co-occur far more often than expected by chance.

A phrase's score is the minimum over all of its two-way splits. Counts come from a de Bruijn graph (see ``de_bruijn``).
Every subphrase of a frequent phrase is also frequent, so scoring only needs self-joins on the frequent phrases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.de_bruijn import PhraseGraph
from tastemill.operators.joins import lookup, lookup_expanded
from tastemill.operators.ranking import top_n_per_group
from tastemill.sources.scratch import materialize


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    top: int = 2_000,
) -> DataFrame:
    """Return the ``top`` collocations of 2 to ``max_words`` words for each language.

    A phrase must occur at least ``min_count`` times, including overlapping occurrences. ASCII letters are lowercased,
    and phrases never span a line break or any of ``.,;:!?``. See :func:`rank_collocations` for the output columns.

    Null text is treated as empty and a null ``lang`` as ``und``. Duplicate rows are each counted; ids and other
    columns are ignored. Empty input, or a language with no frequent phrases, produces no rows. A task needs roughly
    60 times a text's size in memory.
    """
    if min_count < 1 or top < 1:
        raise ValueError("min_count and top must be at least 1")
    return rank_collocations(
        PhraseGraph.of(docs, max_words).phrase_counts(min_count), nested_percent, top
    )


def rank_collocations(counts: DataFrame, nested_percent: int, top: int) -> DataFrame:
    """Score and rank the phrases returned by :meth:`PhraseGraph.phrase_counts`.

    The output columns are ``lang, rank, phrase, a, l, r, n, score, cut``, where ``a`` is the phrase count and ``n`` is
    the language's total word count. Splitting the phrase after ``cut`` words gives a prefix with count ``l`` and a
    suffix with count ``r``. The split's score is ``1000 * a * n / (l * r)``, computed exactly and rounded down. Each
    phrase uses its lowest-scoring split, with ties going to the earliest split.

    A phrase is excluded if a longer frequent phrase containing it has at least ``nested_percent`` percent of its
    count. Phrases are ranked by score descending, then count descending, then byte order.
    """
    splits = materialize(_split_phrases(counts), "cuts")
    # Checking one-word extensions is enough: if any longer phrase meets the threshold, one of them does too.
    subphrases = splits.selectExpr(
        "lang",
        "a",
        "stack(2, cut = n_words - 1, head, l, cut = 1, tail, r) (is_most, phrase, f)",
    )
    nested = (
        subphrases.filter(f"is_most AND 100 * a >= {nested_percent} * f")
        .select("lang", "phrase")
        .distinct()
    )

    score_expr = (
        "1000 * CAST(a AS DECIMAL(19)) * n div (CAST(l AS DECIMAL(19)) * r) AS score"
    )
    min_scores = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.expr(f"min(struct({score_expr}, cut, l, r)) AS weakest")
    )
    scored = min_scores.join(nested, ["lang", "phrase"], "anti").select(
        "lang", "phrase", "a", "n", "weakest.*"
    )
    ranked = top_n_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top, "rank"
    )
    return ranked.selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "bigint(cut) AS cut",
    )


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Return every ``head``/``tail`` split of each phrase, with the phrase, head, tail and total word counts."""
    splits = counts.filter("n_words > 1").selectExpr(
        "lang",
        "phrase",
        "n_words",
        "count AS a",
        "explode(sequence(1, n_words - 1)) AS cut",
    )
    splits = splits.selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    with_counts = lookup_expanded(
        splits,
        counts.selectExpr("lang", "phrase AS head", "count AS l"),
        ["lang", "head"],
    )
    with_counts = lookup_expanded(
        with_counts,
        counts.selectExpr("lang", "phrase AS tail", "count AS r"),
        ["lang", "tail"],
    )
    word_totals = materialize(
        counts.filter("n_words = 0").selectExpr("lang", "count AS n"), "word_totals"
    )
    return lookup(with_counts, word_totals, "lang", "inner", skewed_like=splits)
