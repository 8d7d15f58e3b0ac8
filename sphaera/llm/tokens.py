"""Token ids of whole texts from a byte-level BPE vocabulary in tiktoken's rank format.

Tokens that the vocabulary adds to its ranks, such as ``<|endoftext|>``, are listed in the tokenizer file beside
the rank file. Where a text holds one literally, it becomes that one id, as the tokenizer file has it.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_PATTERN = _WORDS + r"|\s+(?!\S)|\s+"
#: Splits alike where no two white-space characters are adjacent, and needs no look-ahead, which is slow.
_SINGLE_SPACE_PATTERN = _WORDS + r"|\s+"
_TWO_SPACES = re.compile(r"\s\s")


@lru_cache(maxsize=2)
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    name = os.path.basename(path)
    return (
        tiktoken.Encoding(name, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=added),
        tiktoken.Encoding(f"{name}-single", pat_str=_SINGLE_SPACE_PATTERN, mergeable_ranks=ranks, special_tokens=added),
    )


def encode(path: str, text: str) -> np.ndarray:
    """Ids of ``text`` under the rank file at ``path``, added tokens included."""
    general, single = _encodings(path)
    encoding = general if _TWO_SPACES.search(text) else single
    special = any(token in text for token in encoding.special_tokens_set)
    ids = encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
    return np.array(ids, dtype="<u4")
