"""Token counting with a fast path for pre-tokens that encode to a single token.

Most pre-tokens in ordinary text are a single token. Vocabulary membership does not guarantee this, since applying BPE
merges in rank order may not produce that string. So each vocabulary entry is encoded once before the job. Verified
single-token pre-tokens count as one and skip merging; every other distinct pre-token is merged once per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemill.llm.batches import map_rows
from tastemill.llm.columns import decodable_text
from tastemill.llm.vocabulary import Vocabulary


@lru_cache(maxsize=2)
def whole_tokens(vocabulary: Vocabulary) -> pa.Array:
    """Return the pre-tokens that encode to exactly one token."""
    candidates = enumerate(f"{token} " for token in vocabulary.spellings)
    return pa.array(
        [
            pre_token
            for token_id, pre_token in candidates
            if vocabulary.merge(pre_token) == [token_id]
        ],
        pa.string(),
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns`` and the full text's ``n_bytes`` and ``n_tokens`` per row, without a shuffle.

    No BOS or EOS token is added, and a special token in the text counts as one. Null and empty texts count as 0.
    Duplicate rows get the same counts, and empty input returns no rows.
    """
    single_tokens = whole_tokens(vocabulary)

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        pre_tokens, index_lists = vocabulary.pre_tokenize(texts)
        merge_indices = np.flatnonzero(pc.invert(pc.is_in(pre_tokens, single_tokens)))
        token_counts = np.ones(len(pre_tokens), np.int64)
        token_counts[merge_indices] = [
            len(vocabulary.merge(pre_token))
            for pre_token in np.asarray(pre_tokens.take(merge_indices))
        ]
        prefix_sums = np.append(0, np.cumsum(token_counts[index_lists.values]))
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(np.diff(prefix_sums[index_lists.offsets])),
        ]

    return map_rows(
        docs,
        [decodable_text()],
        count_batch,
        "n_bytes BIGINT, n_tokens BIGINT",
        passthrough_columns,
    )
