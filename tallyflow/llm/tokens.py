"""Encoding whole texts with the public vocabularies of a folder (default: ``$TOKENIZER_DIR``)."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
#: The fast encoder gives up on runs of a million white-space characters; from here on the other one is used.
LONG_BLANK = 500_000


def vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def byte_pair_encoder(folder: str | None, specials: bool) -> Callable[[str], list[int]]:
    """The function from a text to its byte-level ids, kept for the life of a Python worker.

    With ``specials`` the end-of-text mark inside a text is one id, otherwise plain text. Both
    libraries read the same vocabulary and give the same ids; the one used first is five times faster.
    """
    import tiktoken

    with open(vocabulary_path(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: END_OF_TEXT_ID})

    @lru_cache(maxsize=1)
    def patient():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(vocabulary_path(folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = not specials
        return tokenizer

    def encode(text: str) -> list[int]:
        if len(text) > LONG_BLANK and max(map(len, re.findall(r"\s{1000,}", text)), default=0) > LONG_BLANK:
            return patient().encode(text, add_special_tokens=False).ids
        if specials and END_OF_TEXT in text:
            return fast.encode(text, allowed_special="all")
        return fast.encode_ordinary(text)

    return encode
