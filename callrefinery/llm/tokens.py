"""Token ids of the public byte-level vocabulary, as numpy arrays.

The ids equal those of the vocabulary's ``tokenizers`` file, but are computed from its
rank file with tiktoken, which is several times faster on one core.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The vocabulary's split pattern and its only special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: an argument, or else the variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> np.ndarray:
    """Ids of one text as little-endian unsigned 32-bit numbers."""
    try:
        return _encoding(folder).encode_to_numpy(text, allowed_special={END_OF_TEXT}, disallowed_special=()).astype("<u4", copy=False)
    except ValueError:
        # tiktoken cannot split a run of about a million white-space characters; tokenizers can.
        return np.array(_tokenizer(folder).encode(text, add_special_tokens=False).ids, "<u4")
