"""Byte-pair token ids for whole batches of texts, with each distinct word encoded once.

Byte-pair encoding never joins a word to the white space after it, so a text
can be cut there. Most parts occur again and again: of each batch only the
distinct ones are encoded, in one run, and their ids are then dealt out.
"""

from __future__ import annotations

import base64
import json
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken

from thermograph.llm.word_hashes import mix, slice_hashes

#: How the vocabulary's encoder splits a text into words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = np.isin(np.arange(256), (0x20, *range(0x09, 0x0E)))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text begins, or white space follows a character that surely is none."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    ends_word = ~_SPACES[data] & (data > 0x20) & (data < 0x7F)
    # Two-byte characters that begin with C3 are letters, as in most words that end with an accent.
    ends_word[1:] |= data[:-1] == 0xC3
    starts[1:-1] = _SPACES[data[1:]] & ends_word[:-1]
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class BatchTokenizer:
    """Encodes batches with a vocabulary given as a file of ranks (a token in base64 and its id per line).

    Tokens added to the vocabulary, such as an end-of-text mark, stand in the JSON file of the same name if it has one.
    Where a text holds one of them, it becomes that token's id.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        vocabulary = Path(ranks_path).with_suffix(".json")
        added = json.loads(vocabulary.read_text("utf-8"))["added_tokens"] if vocabulary.exists() else []
        special = {token["content"]: token["id"] for token in added}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        ranks |= {token.encode(): rank for token, rank in special.items()}
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._token_bytes[rank] = len(token)

    def _encode(self, data: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(data.decode("utf-8", "replace"), allowed_special="all")

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (UTF-8 bytes with offsets) in a row, and where each text's begin."""
        starts = _part_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        borders = np.zeros(len(data) + 1, dtype=bool)
        borders[offsets] = True
        # The first and last part of a text may begin with a letter or end with white space: those stand alone.
        alone = np.flatnonzero(borders[starts] | borders[ends])
        inner = np.flatnonzero(~(borders[starts] | borders[ends]))
        _, first, part = np.unique(
            slice_hashes(_BYTE_VALUES[data], starts[inner], ends[inner]), return_index=True, return_inverse=True)
        distinct = inner[first]
        sizes = ends[distinct] - starts[distinct]
        begins = np.cumsum(sizes) - sizes
        joined = data[np.repeat(starts[distinct] - begins, sizes) + np.arange(sizes.sum())]
        encoded = [self._encode(joined.tobytes())]
        token_ends = np.cumsum(self._token_bytes[encoded[0]])
        first_ids = np.searchsorted(token_ends, begins, side="right")
        encoded += [self._encode(data[a:b].tobytes()) for a, b in zip(starts[alone], ends[alone])]
        lengths_alone = np.array([len(ids) for ids in encoded], dtype=np.int64)

        ids = np.concatenate(encoded)
        begin = np.empty(len(starts), dtype=np.int64)
        count = np.empty(len(starts), dtype=np.int64)
        begin[inner] = first_ids[part]
        count[inner] = np.diff(np.append(first_ids, len(encoded[0])))[part]
        begin[alone] = np.cumsum(lengths_alone)[:-1]
        count[alone] = lengths_alone[1:]
        until = np.concatenate(([0], np.cumsum(count)))
        return ids[np.repeat(begin - until[:-1], count) + np.arange(until[-1])], until[np.searchsorted(starts, offsets)]


@cache
def tokenizer(ranks_path: str) -> BatchTokenizer:
    """One tokenizer per Python worker and vocabulary."""
    return BatchTokenizer(ranks_path)
