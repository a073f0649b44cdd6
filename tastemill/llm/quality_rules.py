"""Heuristic quality rules applied as a short-circuit cascade, using only Spark expressions.

Each rule's run time and rejection rate are measured on a sample. The rules then run in descending order of rejections
per nanosecond, and evaluation stops at the first rule that rejects a document. The order affects only the cost:
a document is kept if no rule rejects it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import WORD_REGEX, let, text_or_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
# Sliding window size, in words, for detecting repetition within a document.
WINDOW = 8

TextMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over text metrics. Only the metrics that ``rejects`` references are computed."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


BASE_RULES = (
    Rule("too_short", lambda text: text["n_words"] < 20),
    Rule(
        "repeated_passages",
        lambda text: 100 * text["n_repeat_words"] > 30 * text["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda text: 100 * text["n_symbols"] > 25 * text["n_words"]),
    Rule(
        "repeated_lines", lambda text: 100 * text["n_dup_lines"] > 50 * text["n_lines"]
    ),
    Rule("overlong_words", lambda text: text["word_chars"] > 25 * text["n_words"]),
    Rule(
        "keyword_stuffing", lambda text: 100 * text["n_top_pair"] > 20 * text["n_words"]
    ),
)
# Metrics included in the report. Other metrics are computed only for documents that reach a rule that uses them.
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


def compute_text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Build the metric expressions available to rules from ``text`` and its ``words``. Blank lines are ignored."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_top_pair": _n_top_pair(words),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[RuleProfile]:
    """Profile every rule on a uniform sample of about ``sample_rows`` documents, timed with the JVM clock."""
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rules(text: TextMetrics) -> Column:
        return F.array(
            *(
                F.array(nano_time, rule.rejects(text).cast("long"), nano_time)
                for rule in rules
            )
        )

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    timings = sample.select(_apply_to_metrics(time_rules).alias("trials")).selectExpr(
        "posexplode(trials) AS (place, trial)"
    )
    means = timings.groupBy("place").agg(
        F.expr("avg(trial[1])"), F.expr("avg(trial[2] - trial[0])")
    )
    stats = {
        index: (rate or 0.0, max(nanoseconds, 1.0))
        for index, rate, nanoseconds in means.collect()
    }
    return [
        RuleProfile(rule, *stats.get(index, (0.0, 1.0)))
        for index, rule in enumerate(rules)
    ]


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and ids may be null.
    Null text is treated as empty, a rule that evaluates to null does not reject, and empty input returns no rows.
    """

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
    ) -> Cascade:
        """Sort ``rules`` by sampled rejections per unit cost. Ties (e.g. on an empty sample) keep the input order."""
        ranked = sorted(
            profile_rules(docs, rules, sample_rows),
            key=lambda profile: -profile.rejection_rate / profile.nanoseconds,
        )
        return cls(tuple(profile.rule for profile in ranked))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with all columns unchanged."""
        return docs.filter(_apply_to_metrics(self._passes))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``REPORTED_METRICS`` and a ``kept`` flag for each row. Other columns are ignored."""

        def build_report_row(text: TextMetrics) -> Column:
            def add_kept_flag(metrics_struct: Column) -> Column:
                reported = {name: metrics_struct[name] for name in REPORTED_METRICS}
                is_kept = self._passes({**text, **reported}).alias("kept")
                return F.struct(
                    *(value.alias(name) for name, value in reported.items()), is_kept
                )

            return F.array(
                let(
                    F.struct(*(text[name].alias(name) for name in REPORTED_METRICS)),
                    add_kept_flag,
                )
            )

        return docs.select("doc_id", F.inline(_apply_to_metrics(build_report_row)))

    def _passes(self, text: TextMetrics) -> Column:
        return reduce(
            lambda acc, rule: F.when(rule.rejects(text), False).otherwise(acc),
            reversed(self.rules),
            F.lit(True),
        )


def _apply_to_metrics(func: Callable[[TextMetrics], Column]) -> Column:
    """Apply ``func`` to the metrics of the ``text`` column, splitting the text into words only once."""
    text = text_or_empty()
    return let(
        split_words(text),
        lambda words: let(
            text, lambda bound_text: func(compute_text_metrics(bound_text, words))
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _n_top_pair(words: Column) -> Column:
    """Count the most frequent bigram. The count is exact if it exceeds 20% of all bigrams, otherwise a lower bound.

    A bigram that frequent must span one of the four quintile boundaries of the sorted hashes, so only those are checked.
    """

    def max_count_at_quintiles(bigrams: Column) -> Column:
        candidates = (
            F.get(bigrams, (F.size(bigrams).cast("long") * quintile / 5).cast("int"))
            for quintile in range(1, 5)
        )
        return F.greatest(
            F.lit(0),
            *(
                F.size(bigrams) - F.array_size(F.array_remove(bigrams, bigram))
                for bigram in candidates
            ),
        )

    hashes = F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, index: F.xxhash64(words[index], word),
    )
    return let(F.sort_array(hashes), max_count_at_quintiles)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    If all window hashes are distinct, there are no repeats. Otherwise the windows themselves are sorted so that
    duplicates are adjacent.
    """

    def map_windows(func: Callable[[Column, Column], Column]) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
        return F.transform(
            starts, lambda start: func(F.slice(words, start, WINDOW), start)
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = map_windows(lambda window, _: F.xxhash64(window))
    entries = map_windows(
        lambda window, start: F.struct(
            F.concat_ws(" ", window).alias("window"), start.alias("start")
        )
    )
    return (
        F.when(F.size(words) <= WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )
    )
