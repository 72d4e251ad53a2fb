"""Pre-tokenization: split text into the words that a tokenizer's model encodes separately."""

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets

# Latin letters, dashes and curly quotes. These are unchanged by NFC and have the same category in
# all Unicode versions, so text limited to them can use a Python regex instead of the slower library.
_PLAIN = "".join(map(chr, chain(range(0x180), range(0x2010, 0x2028))))
_NOT_PLAIN = re.compile(f"[^{re.escape(_PLAIN)}]")
_LETTERS = "".join(c for c in _PLAIN if unicodedata.category(c)[0] == "L")
_NUMBERS = "".join(c for c in _PLAIN if unicodedata.category(c)[0] == "N")
_SPACES = "\t-\r \x85\xa0"

# The two common split patterns, as written in tokenizer files and as applied to plain text.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_OTHER = f"[^{_SPACES}{_LETTERS}{_NUMBERS}]"
_PLAIN_WORDS = re.compile(f"{_CONTRACTIONS}|[{_LETTERS}]+|[{_NUMBERS}]|{_OTHER}+")
_PLAIN_SPACED_WORDS = re.compile(
    f"{_CONTRACTIONS}| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?{_OTHER}+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_TO_SYMBOL = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}
_FROM_SYMBOL = {symbol: byte for byte, symbol in _TO_SYMBOL.items()}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def to_symbols(data: bytes) -> str:
    """Encode bytes as byte-level vocabulary symbols."""
    return data.decode("latin-1").translate(_TO_SYMBOL)


def from_symbols(symbols: str) -> bytes:
    """Decode byte-level vocabulary symbols back to bytes."""
    return symbols.translate(_FROM_SYMBOL).encode("latin-1")


class PreTokenizer:
    """Applies a byte-level tokenizer's special token matching, normalization and splitting."""

    def __init__(self, tokenizer: Tokenizer):
        spec = json.loads(tokenizer.to_str())
        pre_tokenizer_spec = spec["pre_tokenizer"] or {}
        steps = pre_tokenizer_spec.get("pretokenizers", [pre_tokenizer_spec])
        if steps[-1].get("type") != "ByteLevel":
            raise ValueError("only byte-level tokenizers are supported")
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in spec["added_tokens"] for option in options):
            raise ValueError(f"added tokens may set none of {options}")

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._plain_pattern = _plain_pattern(spec["normalizer"], steps)

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens, keeping special tokens intact."""
        pre_tokens = []
        for i, part in enumerate(self._special.split(text)):
            pre_tokens += [part] if i % 2 else self._split_ordinary(part)
        return pre_tokens

    def split_all(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return dictionary-encoded pre-tokens as (dictionary, indices, per-text offsets)."""
        arrays = [pa.array(self.split(text), pa.string()) for text in texts]
        encoded = pa.concat_arrays(arrays).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets([*map(len, arrays)]),
        )

    def _split_ordinary(self, text: str) -> list[str]:
        if self._plain_pattern and not _NOT_PLAIN.search(text):
            return self._plain_pattern.findall(
                text if self._normalizer is None else text.lower()
            )
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            from_symbols(word).decode()
            for word, _ in self._splitter.pre_tokenize_str(text)
        ]


def _plain_pattern(normalizer: dict | None, steps: list[dict]) -> re.Pattern | None:
    *splits, byte_level = steps
    if byte_level["add_prefix_space"]:
        return None
    if byte_level["use_regex"]:
        return None if normalizer or splits else _PLAIN_SPACED_WORDS
    word_split_spec = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    has_word_normalizers = normalizer == {
        "type": "Sequence",
        "normalizers": _WORD_NORMALIZERS,
    }
    return (
        _PLAIN_WORDS if has_word_normalizers and splits == [word_split_spec] else None
    )
