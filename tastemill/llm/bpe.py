"""BPE encoding by tree reduction, and decoding.

A long text is split recursively at its midpoint, even if that falls inside a word. The leaves are encoded in
parallel on different tasks and then merged pairwise, level by level. At each boundary, a window of tokens from both
sides is re-encoded, and the window is doubled until re-encoding leaves its first and last tokens unchanged.

The result is exact: a token sequence is the BPE encoding of its text if every adjacent pair is unchanged when encoded
alone, and after a merge every adjacent pair is also adjacent in a correct encoding of one side or of the window.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import gather_and_concat, map_rows
from tastemill.llm.columns import decodable_text
from tastemill.llm.vocabulary import Vocabulary
from tastemill.operators.joins import union_all
from tastemill.session import shuffle_partitions
from tastemill.sources.scratch import materialize

# Tokens from each side in the first window around a merge boundary.
INITIAL_WINDOW = 4

_PRE_TOKEN_PATTERN = re.compile("[^ ]+ ?")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = 32_768
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text, without adding BOS or EOS tokens.

    Texts of up to ``leaf_bytes`` are encoded as a single leaf and never shuffled. The ids do not depend on that size.
    Null and empty texts produce no token ids. Rows with null or duplicate ids are encoded independently. Extra columns
    are ignored, and empty input produces no rows.
    """

    def encode_short_texts(texts: pa.Array) -> list[pa.Array]:
        pre_tokens, index_lists = vocabulary.pre_tokenize(texts)
        id_lists = pa.array(
            [vocabulary.merge(pre_token) for pre_token in np.asarray(pre_tokens)],
            pa.list_(pa.int32()),
        )
        return [gather_and_concat(index_lists, id_lists)]

    is_long = F.octet_length(decodable_text()) > leaf_bytes
    short = map_rows(
        docs.filter(~is_long),
        [decodable_text()],
        encode_short_texts,
        "token_ids ARRAY<INT>",
        ["doc_id"],
    )
    return short.union(
        _reduce_trees(
            _encode_leaves(docs.filter(is_long), vocabulary, leaf_bytes), vocabulary
        )
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``token_ids``, including special tokens.

    A byte-level decoder concatenates the token bytes and replaces invalid UTF-8 with U+FFFD. Without a decoder, the
    token strings are joined with spaces. Null or empty id lists decode to an empty string. No Python worker is needed.
    """
    is_byte_level = vocabulary.has_decoder
    entries = (
        [token.hex() for token in vocabulary.token_bytes()]
        if is_byte_level
        else vocabulary.tokens()
    )
    id_to_token = F.from_json(F.lit(json.dumps(entries)), "ARRAY<STRING>")
    joined = F.concat_ws(
        "" if is_byte_level else " ",
        F.transform("token_ids", lambda token_id: id_to_token[token_id]),
    )
    text = (
        F.make_valid_utf8(F.unhex(joined).cast("string")) if is_byte_level else joined
    )
    return encoded.drop("decoded").withColumn("decoded", text)


def halve(spelled: str, height: int) -> list[str]:
    """Split pre-tokenised text into ``2 ** height`` leaves. A trailing space stays with the preceding symbol."""
    if height == 0:
        return [spelled]
    middle = len(spelled) // 2
    middle += spelled.startswith(" ", middle)
    return halve(spelled[:middle], height - 1) + halve(spelled[middle:], height - 1)


def encode_leaf(spelled: str, vocabulary: Vocabulary) -> np.ndarray:
    """Encode a leaf or window as *codes*: twice the token id, plus 1 if the token ends a pre-token."""
    codes = []
    for pre_token in _PRE_TOKEN_PATTERN.findall(spelled):
        codes += [2 * token_id for token_id in vocabulary.merge(pre_token)]
        codes[-1] += pre_token.endswith(" ")
    return np.array(codes, np.int32)


def merge_encodings(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the codes for the concatenated text of ``left`` and ``right``, re-encoding around the boundary."""
    window = INITIAL_WINDOW
    while True:
        old = np.concatenate([left[-window:], right[:window]]).tolist()
        new = encode_leaf(
            "".join(vocabulary.spellings[code // 2] + " " * (code % 2) for code in old),
            vocabulary,
        )
        if (window >= len(left) or new[0] == old[0]) and (
            window >= len(right) or new[-1] == old[-1]
        ):
            return np.concatenate([left[:-window], new, right[window:]])
        window *= 2


def _encode_leaves(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int
) -> DataFrame:
    """Split texts into encoded leaves, each with ``tree``, ``doc_id``, ``height``, ``node`` index and ``codes``."""

    def split_texts(texts: pa.Array) -> list[pa.Array]:
        pre_tokens, index_lists = vocabulary.pre_tokenize(texts)
        pre_token_lists = pa.ListArray.from_arrays(
            index_lists.offsets, pre_tokens.take(index_lists.values)
        )
        pre_tokenized = pc.binary_join(pre_token_lists, "").to_pylist()
        heights = [
            (max(len(text) - 1, 0) // leaf_bytes).bit_length() for text in pre_tokenized
        ]
        return [
            pa.array(heights, pa.int32()),
            pa.array(map(halve, pre_tokenized, heights), pa.list_(pa.string())),
        ]

    def encode_batch(leaves: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [encode_leaf(leaf, vocabulary) for leaf in leaves.to_pylist()],
                pa.list_(pa.int32()),
            )
        ]

    trees = map_rows(
        docs,
        [decodable_text()],
        split_texts,
        "height INT, leaves ARRAY<STRING>",
        ["doc_id"],
    )
    with_ids = trees.withColumn("tree", F.monotonically_increasing_id())
    # Materialise before the shuffle so that a task retry cannot assign different tree ids.
    leaves = materialize(
        with_ids.selectExpr("* EXCEPT (leaves)", "posexplode(leaves) AS (node, leaf)"),
        "leaves",
    )
    shuffled = leaves.repartition(shuffle_partitions(docs.sparkSession), "tree", "node")
    return map_rows(
        shuffled,
        [F.col("leaf")],
        encode_batch,
        "codes ARRAY<INT>",
        ["tree", "doc_id", "height", "node"],
    )


def _reduce_trees(nodes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reduce each tree to ``doc_id`` and ``token_ids``. Each iteration saves finished roots and merges siblings."""

    def merge_siblings(lefts: pa.Array, rights: pa.Array) -> list[pa.Array]:
        pairs = (
            (left.values.to_numpy(), right.values.to_numpy())
            for left, right in zip(lefts, rights)
        )
        return [
            pa.array(
                [merge_encodings(*pair, vocabulary) for pair in pairs],
                pa.list_(pa.int32()),
            )
        ]

    keys = ["tree", "doc_id", "height", "node"]
    roots = []
    while True:
        nodes = materialize(nodes, "nodes")
        roots.append(nodes.filter("height = 0"))
        children = nodes.filter("height > 0").selectExpr(
            "tree",
            "doc_id",
            "height - 1 AS height",
            "node div 2 AS node",
            "node % 2 AS side",
            "codes",
        )
        if children.isEmpty():
            return union_all(roots).selectExpr(
                "doc_id", "transform(codes, code -> shiftright(code, 1)) AS token_ids"
            )
        siblings = children.groupBy(*keys).agg(
            F.min_by("codes", "side").alias("left"),
            F.max_by("codes", "side").alias("right"),
        )
        nodes = map_rows(
            siblings,
            [F.col("left"), F.col("right")],
            merge_siblings,
            "codes ARRAY<INT>",
            keys,
        )
