"""Tokenizer loading and pre-tokenization, the step that splits text before BPE merges are applied.

Pre-tokens use the tokenizer's byte-level alphabet. It contains no space character, so a leading space can safely
mark a special token.
"""

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache, partial
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelwise.llm import batches
from reelwise.llm.batches import TokenizedTexts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPECIAL_TOKEN_MARKER = " "

# Byte-level alphabet: printable Latin-1 bytes map to themselves, and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
ALPHABET = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(0x100)
]

# Latin, Greek and Cyrillic letters (one or two UTF-8 bytes each), and characters that commonly follow a word.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_CLOSING_PUNCTUATION = '\n!"),.:;?'

_PROBE_TEXT = (
    "It's a  probe,\n\n of 1234 \t words\u00a0 : café 'til ΟΔΟΣ \nEnd.\nÉté"
    + "so".join(_CLOSING_PUNCTUATION)
)


class _FastPathRules(NamedTuple):
    """Which words a tokenizer keeps as a single pre-token, and how it handles their case and leading space."""

    pattern: str
    lowers: bool
    keeps_space: bool
    is_letter: np.ndarray  # indexed by (previous byte, last byte of the character)
    is_mark: (
        np.ndarray
    )  # indexed by byte: closing punctuation that appears in no special token


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def load(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer from JSON, raising ``ValueError`` if ``split`` would mishandle it."""
    raw_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(raw_json)
    tokenizer = Tokenizer.from_str(raw_json)
    if (
        spec["model"]["type"] != "BPE"
        or spec["model"].get("dropout")
        or "ByteLevel" not in str(spec["pre_tokenizer"])
    ):
        raise ValueError(f"{path} is no deterministic byte-level BPE tokenizer")
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(f"{path} matches {token['content']!r} by its surroundings")
    probe_text = " ".join(
        [_PROBE_TEXT, *re.findall("[a-z]+", " ".join(spec["model"]["vocab"]))]
    )
    actual = split(tokenizer, pa.array([probe_text]))
    if (
        actual.distinct.take(actual.codes).to_pylist()
        != _pre_tokenize_each(tokenizer, [probe_text])[0]
    ):
        raise ValueError(
            f"{path} has pre-tokens that alter plain words or run on past the end of a word"
        )
    return tokenizer


def split(tokenizer: Tokenizer, texts: pa.Array) -> TokenizedTexts:
    """Split texts into pre-tokens without truncation. A null text produces none.

    The tokenizer's own normalizer and pre-tokenizer run once per distinct segment in the batch. Plain words bypass
    them: each is exactly one pre-token, so they are converted on a vectorized fast path.
    """
    rules = _infer_fast_path_rules(tokenizer)
    segments = _split_at_safe_boundaries(texts, rules)
    is_fast_path = pc.match_substring_regex(segments.distinct, rules.pattern).to_numpy(
        False
    )
    fast_tokens = _to_pre_tokens(
        segments.distinct.filter(is_fast_path), rules.lowers, rules.keeps_space
    )
    slow_tokens, counts = _pre_tokenize_each(
        tokenizer, segments.distinct.filter(~is_fast_path).to_numpy(False)
    )
    encoded = pa.concat_arrays(
        [fast_tokens, pa.array(slow_tokens, pa.string())]
    ).dictionary_encode()

    new_codes = (
        np.where(
            is_fast_path,
            np.cumsum(is_fast_path),
            len(fast_tokens) + np.cumsum(~is_fast_path),
        )
        - 1
    )
    remapped = segments._replace(codes=new_codes[segments.codes])
    counts = np.r_[np.ones(len(fast_tokens), np.int64), counts]
    return TokenizedTexts(
        encoded.dictionary,
        *batches.expand_tokens(remapped, encoded.indices.to_numpy(), counts),
    )


@lru_cache(maxsize=2)
def _infer_fast_path_rules(tokenizer: Tokenizer) -> _FastPathRules:
    """Probe the tokenizer with each letter, keeping those for which it agrees with ``_to_pre_tokens``."""
    sample = "".join(_pre_tokenize_each(tokenizer, [" A"])[0])
    lowercase = sample.endswith("a")
    keep_space = len(sample) > 1
    probes = [
        word
        for letter in _LETTERS
        for word in (f"{letter}a{letter}", f" {letter}a{letter}")
    ]
    expected = _to_pre_tokens(pa.array(probes), lowercase, keep_space).to_pylist()
    failed = {
        word[-1]
        for word, token in zip(probes, expected)
        if _pre_tokenize_each(tokenizer, [word])[0] != [token]
    }
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    letters = sorted({*_LETTERS} - failed - {token[0] for token in special_tokens})

    is_letter = np.zeros((0x100, 0x100), bool)
    is_punctuation = np.zeros(0x100, bool)
    for letter in letters:
        *lead_bytes, last_byte = letter.encode()
        is_letter[lead_bytes or slice(None), last_byte] = True
    is_punctuation[
        [
            ord(char)
            for char in _CLOSING_PUNCTUATION
            if char not in "".join(special_tokens)
        ]
    ] = True
    pattern = rf"\A ?[{''.join(letters)}]+\z" if letters else r"\A\z"
    return _FastPathRules(pattern, lowercase, keep_space, is_letter, is_punctuation)


def _to_pre_tokens(words: pa.Array, lowercase: bool, keep_space: bool) -> pa.Array:
    words = pc.utf8_lower(words) if lowercase else words
    raw_bytes, offsets = batches.to_raw_bytes(
        words if keep_space else pc.ascii_ltrim(words, " ")
    )
    encoded_bytes, encoded_offsets = batches.to_raw_bytes(
        pa.array(ALPHABET).take(raw_bytes)
    )
    return batches.from_raw_bytes(encoded_bytes, encoded_offsets[offsets]).cast(
        pa.string()
    )


def _split_at_safe_boundaries(texts: pa.Array, rules: _FastPathRules) -> TokenizedTexts:
    """Split texts into segments at guaranteed pre-token boundaries.

    These fall between a visible character and a space, between a letter and closing punctuation, and between a single
    newline and a letter.
    """
    raw_bytes, offsets = batches.to_raw_bytes(texts)
    byte_at = partial(raw_bytes.take, mode="clip")

    def filter_after_visible_char(positions: np.ndarray) -> np.ndarray:
        prev1, prev2, prev3 = (byte_at(positions - lag) for lag in (1, 2, 3))
        # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
        return positions[
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        ]

    def is_letter_end(positions: np.ndarray) -> np.ndarray:
        return rules.is_letter[byte_at(positions - 1), byte_at(positions)]

    punct_positions = np.flatnonzero(rules.is_mark[raw_bytes])
    line_starts = (
        filter_after_visible_char(punct_positions[raw_bytes[punct_positions] == 0x0A])
        + 1
    )
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[offsets] = is_boundary[
        filter_after_visible_char(np.flatnonzero(raw_bytes == 0x20))
    ] = True
    is_boundary[punct_positions[is_letter_end(punct_positions - 1)]] = True
    is_boundary[
        line_starts[is_letter_end(line_starts + (byte_at(line_starts) >= 0x80))]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = batches.from_raw_bytes(raw_bytes, boundaries).dictionary_encode()
    lengths = np.diff(np.searchsorted(boundaries, offsets))
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), lengths
    )


def _pre_tokenize_each(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[list[str], np.ndarray]:
    """Return a flat list of all pre-tokens and the pre-token count of each text."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    specials = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    find_special = re.compile("|".join(map(re.escape, specials)) or "(?!)").search
    tokens = []
    offsets = [0]
    get_token = itemgetter(0)
    for text in texts:
        start = 0
        while match := find_special(text, start):
            tokens += map(
                get_token, pre_tokenize(normalize(text[start : match.start()]))
            )
            tokens.append(SPECIAL_TOKEN_MARKER + match[0])
            start = match.end()
        tokens += map(get_token, pre_tokenize(normalize(text[start:])))
        offsets.append(len(tokens))
    return tokens, np.diff(offsets)
