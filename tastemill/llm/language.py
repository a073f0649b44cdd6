"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length 1 to 3, extracted from lowercased words padded with a
space on each side. Each document is assigned the language whose profile has the smallest out-of-place distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.batches import map_rows, slices
from tastemill.llm.columns import decodable_text
from tastemill.operators.ranking import top_n_per_group
from tastemill.sources.files import FileSystem

UNDETERMINED = "und"

# Each n-gram is packed into a single integer using this many bits per code point.
_CODE_POINT_BITS = 21
_BLANK = ord(" ")
_LETTER = regex.compile(r"\p{L}")


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that preserves letters and combining marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _BLANK, np.int32)
    characters = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
        table[match.start() : match.end()] = np.arange(*match.span())
    return table


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, along with their counts.

    Only trigrams are sorted. Shorter n-grams are trigram prefixes, so their counts are sums over consecutive runs.
    """
    chars = _build_letter_lookup()[
        np.frombuffer(f" {text.lower()}  ".encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    trigrams, counts = np.unique(
        (chars[:-2] << _CODE_POINT_BITS | chars[1:-1]) << _CODE_POINT_BITS | chars[2:],
        return_counts=True,
    )
    grams = np.concatenate(
        [trigrams >> 2 * _CODE_POINT_BITS, trigrams >> _CODE_POINT_BITS, trigrams]
    )
    run_starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    grams = grams[run_starts]
    counts = np.add.reduceat(np.concatenate([counts] * 3), run_starts)
    spans_word_boundary = (grams >> 2 * _CODE_POINT_BITS > 0) & (
        grams >> _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1 == _BLANK
    )
    is_within_word = (
        ~spans_word_boundary
        & (grams != _BLANK)
        & (grams != _BLANK << _CODE_POINT_BITS | _BLANK)
    )
    return grams[is_within_word], counts[is_within_word]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for lang in batch["lang"].unique():
            grams, counts = count_ngrams(
                " ".join(
                    batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                )
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-gram profiles for a set of languages.

    ``ranks[i, j]`` is the zero-based rank of ``grams[i]`` in the profile of ``languages[j]``, or -1 if it is absent.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, size: int = 1_000, max_languages: int = 1_000
    ) -> LanguageProfiles:
        """Fit a profile of the ``size`` most frequent n-grams per ``lang``, using the full text of all labeled rows.

        Ties go to the shorter n-gram, then to code point order. Only the profiles are collected to the driver. Raises
        ``ValueError`` if the result exceeds ``max_languages`` full profiles, which suggests the wrong label column.
        """
        texts = (
            labeled_docs.select(decodable_text(), F.col("lang").cast("string"))
            .dropna()
            .toDF("text", "lang")
        )
        partial_counts = texts.mapInArrow(
            _count_by_language, "lang STRING, gram BIGINT, n BIGINT"
        )
        totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ranked = top_n_per_group(totals, ["lang"], [F.desc("n"), "gram"], size, "place")
        entries = ranked.limit(size * max_languages + 1).toArrow()
        if len(entries) > size * max_languages:
            raise ValueError(
                f"the column lang names more than {max_languages} languages"
            )
        languages, lang_indices = np.unique(
            entries["lang"].to_numpy(), return_inverse=True
        )
        grams, gram_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
        ranks = np.full((len(grams), len(languages)), -1, np.min_scalar_type(-size))
        ranks[gram_indices, lang_indices] = entries["place"].to_numpy() - 1
        return cls(tuple(languages), grams, ranks, size)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a single JSON file, replacing any existing file only after the write completes."""
        arrays = {"grams": self.grams.tolist(), "ranks": self.ranks.tolist()}
        FileSystem(spark, path).replace_json(
            path, {"languages": self.languages, "size": self.size, **arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageProfiles:
        """Load profiles written by :meth:`save`."""
        saved = FileSystem(spark, path).read_json(path)
        ranks = np.array(saved["ranks"], np.min_scalar_type(-saved["size"]))
        return cls(
            tuple(saved["languages"]),
            np.array(saved["grams"], np.int64),
            ranks,
            saved["size"],
        )

    def closest(self, text: str, n_grams: int) -> tuple[str, float]:
        """Return the closest language and its score, based on the text's ``n_grams`` most frequent n-grams."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        grams, counts = count_ngrams(text)
        profile = grams[np.argsort(-counts, kind="stable")[: min(n_grams, self.size)]]
        gram_indices = np.searchsorted(self.grams, profile) % len(self.grams)
        ranks = self.ranks[gram_indices]
        has_rank = (self.grams[gram_indices] == profile)[:, None] & (ranks >= 0)
        distances = np.where(
            has_rank, np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            len(profile) * self.size
        )

    def predict(
        self, docs: DataFrame, n_grams: int = 300, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's language, returning the ``carry`` columns plus ``lang_pred`` and ``score``.

        Predictions use the full text and no other columns. The score is ``1 - distance / max_distance``, and ties are
        broken by language name. Text that is null or has no letters gets ``und`` with a score of 0, as does every row
        if there are no profiles. Duplicate rows get the same score, and empty input produces no rows.
        """

        def predict_batch(texts: pa.Array) -> list[pa.Array]:
            languages, scores = zip(
                *(self.closest(text, n_grams) for text in texts.to_pylist())
            )
            return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

        return map_rows(
            docs,
            [decodable_text()],
            predict_batch,
            "lang_pred STRING, score DOUBLE",
            carry,
        )
