"""A byte-level BPE vocabulary, read from the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daymark.llm.batches import to_ragged_bytes
from daymark.llm.merges import MergeRules
from daymark.llm.words import DictionaryEncodedWords, lower_and_split

# The vocabulary is sent to every task, so its size is capped.
MAX_FILE_BYTES = 64 << 20

# Prefix that marks a pre-token as a special token. This byte never occurs in valid UTF-8.
_SPECIAL = b"\xff"

# Tokenizer config for lowercase word vocabularies. It drops whitespace, so words can be processed independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

# Padding these pre-tokens with spaces isolates the letter runs between them and leaves most words unchanged.
_NON_LETTER_PATTERN = _WORD_PATTERN.replace(r"[\p{L}]+|", "")

# Matches characters outside these ranges, which are NFC-stable and classified the same in all Unicode versions:
# printable ASCII, Latin except the dotted capital I, basic Cyrillic, dashes and quotes, and the original CJK ideographs.
_UNCOMMON_CHAR_PATTERN = r"[^!-~\x{a1}-\x{12f}\x{131}-\x{24f}\x{400}-\x{45f}\x{2010}-\x{2027}\x{4e00}-\x{9fa5}]"


class Vocabulary:
    """Pre-tokenizes, encodes and decodes text, matching the behavior of ``tokenizers``.

    Special tokens are recognized in the input but never added. Only byte-level BPE with an optional end-of-word
    suffix is supported; files that use other features are rejected.
    """

    def __init__(self, path: str) -> None:
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes.")
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        model = config["model"]
        tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        token_to_id = model["vocab"]
        byte_chars = _bytes_to_unicode()
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in rules
        )
        self._byte_ids = np.array([token_to_id[char] for char in byte_chars])
        self._last_byte_ids = np.array(
            [
                token_to_id[char + (model["end_of_word_suffix"] or "")]
                for char in byte_chars
            ]
        )
        self._byte_of_letter = {ord(char): byte for byte, char in enumerate(byte_chars)}

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._special_pre_tokens = pa.array(
            [_SPECIAL + content.encode() for content in special_tokens], pa.binary()
        )
        self._special_ids = np.array(list(special_tokens.values()), np.int64)
        self._word_by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not any(re.search(r"\s", content) for content in special_tokens)
        )

        # Without a decoder, tokens are emitted as they appear in the file, separated by spaces.
        to_bytes, self._separator = (
            (self._raw_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        self._strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

    def pre_tokenize(self, texts: pa.Array) -> DictionaryEncodedWords:
        """Split each text into pre-tokens, as bytes. BPE merges never cross pre-token boundaries."""
        if not self._word_by_word:
            return DictionaryEncodedWords.of(self._pre_tokenize_each(texts))
        words = DictionaryEncodedWords.split(texts)
        needs_fallback = pc.match_substring_regex(
            words.distinct, f"{_UNCOMMON_CHAR_PATTERN}|{self._special_pattern}"
        )
        fast_path_tokens = lower_and_split(
            words.distinct.filter(pc.invert(needs_fallback)),
            _NON_LETTER_PATTERN,
            r" \0 ",
        )
        fallback_tokens = self._pre_tokenize_each(words.distinct.filter(needs_fallback))
        pre_tokens = pa.concat_arrays(
            [fast_path_tokens.cast(fallback_tokens.type), fallback_tokens]
        )
        if len(fallback_tokens):
            pre_tokens = pre_tokens.take(
                pc.sort_indices(pc.sort_indices(needs_fallback))
            )
        return words.refine(DictionaryEncodedWords.of(pre_tokens))

    def pieces(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each pre-token as a ragged array."""
        special_idx = (
            pc.index_in(pre_tokens, self._special_pre_tokens).fill_null(-1).to_numpy()
        )
        data, offsets = to_ragged_bytes(
            pc.if_else(special_idx < 0, pre_tokens, _SPECIAL)
        )
        symbols = self._byte_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_byte_ids[data[last_idx]]
        symbols[last_idx[special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        return self._merges.apply(symbols, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array of little-endian unsigned 32-bit integers."""
        pre_tokens = self.pre_tokenize(texts)
        return pre_tokens.spell(*self.pieces(pre_tokens.distinct))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to bytes by concatenating its vocabulary strings."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self._strings.take(ids)),
            self._separator,
        )

    def _pre_tokenize_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._pre_tokenize_one, texts.to_pylist()), pa.list_(pa.binary())
        )

    def _pre_tokenize_one(self, text: str) -> list[bytes]:
        """Split one text with the file's own normalizer and pre-tokenizer, whose Unicode tables differ from Python's."""
        pre_tokens = []
        for i, part in enumerate(re.split(f"({self._special_pattern})", text)):
            if i % 2:
                pre_tokens.append(_SPECIAL + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens.extend(
                    self._raw_bytes(token)
                    for token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return pre_tokens

    def _raw_bytes(self, token: str) -> bytes:
        return token.translate(self._byte_of_letter).encode("latin-1")


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        unsupported.append("a model that is not byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"The vocabulary uses what is not supported: {', '.join(unsupported)}."
        )
