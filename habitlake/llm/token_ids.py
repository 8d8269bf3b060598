"""Token ids of texts, by a byte-level BPE vocabulary.

The ids are those that the ``tokenizers`` library gives for ``byte_bpe_50k.json`` without special tokens. They are
computed from the same vocabulary's rank file with ``tiktoken``, which takes a fifth of the time; the tests compare the
two. The vocabulary's added token counts as one id wherever its string stands in a text.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts split before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The token that the vocabulary file adds to the ranks.
ADDED = {"<|endoftext|>": 50256}
#: Stands after each document.
END = 0


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(2)
def encoder(path: str) -> Callable[[str | None], array]:
    """A function from a text to its ids and ``END``, as unsigned 32-bit integers. A null text counts as empty."""
    from tiktoken import Encoding

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=ADDED).encode

    def ids(text: str | None) -> array:
        out = array("I", encode(text, allowed_special="all") if text else ())
        out.append(END)
        return out

    return ids
