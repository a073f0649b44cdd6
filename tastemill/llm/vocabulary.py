"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file.

Text is first normalised and split into *pre-tokens*; merges never cross a pre-token boundary. Here a pre-token is
encoded in the vocabulary's byte-level alphabet (one symbol per byte) and terminated by a space, which is not in that
alphabet. A special token is a pre-token consisting of a single private-use symbol.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tastemill.llm.batches import gather_and_concat

# The normaliser and pre-tokenizer of vocabularies with an end-of-word suffix. They process each word independently,
# so each distinct word is pre-tokenized only once.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Cyrillic, punctuation, kana, Han and Hangul characters that NFC leaves unchanged, and that Arrow lower-cases
# and classifies the same way as ``tokenizers``. Words with any other character fall back to ``tokenizers``.
PLAIN_CHARACTERS = "!-~\u00a1-\u012f\u0131-\u024f\u0400-\u0482\u2010-\u2027\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"


def _byte_symbols() -> list[str]:
    """Return the symbol for each byte: visible characters map to themselves, the rest to code points from 256 up."""
    fallback_symbols = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_symbols)
        for char in map(chr, range(256))
    ]


class Vocabulary:
    """Splits texts into pre-tokens and encodes each pre-token as token ids. Loaded once per worker."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")
        if any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ):
            raise ValueError(
                "dropout, subword prefixes and ignore_merges are not supported"
            )
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must match literally")
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level or absent")

        self.has_decoder = bool(config["decoder"])
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._suffix = model.get("end_of_word_suffix") or ""
        self._special_symbols = {
            token["content"]: chr(0xF0000 + index)
            for index, token in enumerate(added_tokens)
        }
        self._special_ids = {
            self._special_symbols[token["content"]]: token["id"]
            for token in added_tokens
        }
        longest_first = sorted(self._special_symbols, key=len, reverse=True)
        self._special_strings = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._special_symbols))
        )

    @staticmethod
    def load(file_name: str, directory: str | None = None) -> Vocabulary:
        """Load a local vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``; executors need neither."""
        return _parse_vocabulary(
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            )
        )

    def __reduce__(self):
        return _parse_vocabulary, (self._definition,)

    def tokens(self) -> list[str]:
        """Return the token string for each id."""
        return list(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes for each id."""
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        return [
            (
                token.encode()
                if token in self._special_symbols
                else bytes(map(symbol_to_byte.get, token))
            )
            for token in self.tokens()
        ]

    @cached_property
    def spellings(self) -> list[str]:
        """The symbol string for each id, without the end-of-word suffix."""
        token_symbols = [token.removesuffix(self._suffix) for token in self.tokens()]
        for symbol, token_id in self._special_ids.items():
            token_symbols[token_id] = symbol
        return token_symbols

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct pre-tokens of ``texts``, and each text as a list of indices into them."""
        if not self._word_by_word:
            return _dictionary_encode_pre_tokens(self._spell_any(texts))
        words, word_indices = _dictionary_encode_words(texts)
        is_plain = pc.match_substring_regex(words, f"^[{PLAIN_CHARACTERS}]*$")
        for special_token in self._special_symbols:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        fallback = pc.invert(is_plain)
        encoded = pc.replace_with_mask(
            _to_byte_symbols(words), fallback, self._spell_any(words.filter(fallback))
        )
        pre_tokens, pre_token_indices = _dictionary_encode_pre_tokens(encoded)
        return pre_tokens, gather_and_concat(word_indices, pre_token_indices)

    def merge(self, piece: str) -> list[int]:
        """Apply BPE merges to all or part of a pre-token and return the ids. Only a trailing space ends a word."""
        symbols = piece.removesuffix(" ")
        if symbols in self._special_ids:
            return [self._special_ids[symbols]]
        model = self._model if len(symbols) < len(piece) else self._open_ended_model
        return [token.id for token in model.tokenize(symbols)]

    @cached_property
    def _open_ended_model(self):
        model = Tokenizer.from_str(self._definition).model
        model.end_of_word_suffix = None
        return model

    def _spell_any(self, texts: pa.Array) -> pa.Array:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def encode_part(part: str) -> str:
            if part in self._special_symbols:
                return f"{self._special_symbols[part]} "
            normalized = normalizer.normalize_str(part) if normalizer else part
            return "".join(
                f"{symbols} "
                for symbols, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        parts = map(self._special_strings.split, texts.to_pylist())
        return pa.array(
            [
                "".join(map(encode_part, filter(None, text_parts)))
                for text_parts in parts
            ],
            pa.string(),
        )


@lru_cache(maxsize=2)
def _parse_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _to_byte_symbols(words: pa.Array) -> pa.Array:
    pre_tokenized = pc.replace_substring_regex(
        pc.utf8_lower(words), WORD_PATTERN, r"\0 "
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(pre_tokenized))).astype(np.int32)
    content = np.frombuffer(pre_tokenized.buffers()[2] or b"", np.uint8, offsets[-1])
    symbols = pa.array(
        " " if byte == ord(" ") else symbol
        for byte, symbol in enumerate(_byte_symbols())
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, symbols.take(content)), "")


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words of ``texts``, and each text as a list of indices into them."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split.values, "")
    words = split.values.filter(is_word).dictionary_encode()
    offsets = np.append(0, np.cumsum(is_word))[split.offsets].astype(np.int32)
    return words.dictionary, pa.ListArray.from_arrays(offsets, words.indices)


def _dictionary_encode_pre_tokens(
    encoded_texts: pa.Array,
) -> tuple[pa.Array, pa.ListArray]:
    dictionary, index_lists = _dictionary_encode_words(encoded_texts)
    return pc.binary_join_element_wise(dictionary, "", " "), index_lists
