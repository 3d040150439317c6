"""Byte-pair encoding of whole texts, word by word through caches.

A byte-level vocabulary's pre-tokens never reach across a single space between two characters
that are not white space, so a text can be cut there and each word encoded on its own, with its
leading space. Most words of a corpus are frequent, and a cached word costs one lookup. The others
are merged by tiktoken, which gives the ids of the vocabulary file several times faster than the
tokenizers library that reads it.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "byte_bpe_50k.json"
# How a byte-level vocabulary splits a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE_RUN = re.compile(r"\s\s")
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: most Latin-1 ones stand for
    themselves, the rest for the code points from 256 on, in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder for a byte-level vocabulary file whose ids follow the order of its merges, and
    the bytes of text that each id stands for. A file that splits or changes texts in another way is refused."""
    tokenizer = Tokenizer.from_file(path)
    split = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(split, ByteLevel) or split.add_prefix_space or not split.use_regex:
        raise ValueError(f"{path} does not split texts as PRE_TOKENS does")
    byte = _byte_of_character()
    added = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(map(byte.__getitem__, t)): n for t, n in tokenizer.get_vocab(with_added_tokens=False).items() if t not in added}
    lengths = np.zeros(max(*ranks.values(), *added.values()) + 1, np.int64)
    for token, number in [*ranks.items(), *((t.encode(), n) for t, n in added.items())]:
        lengths[number] = len(token)
    return tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=added), lengths


def encode(path: str, text: str) -> np.ndarray:
    """Token ids of a text; a special token's string in it counts as that token."""
    return load_encoder(path)[0].encode_to_numpy(text, allowed_special="all") if text else np.zeros(0, np.uint32)


def split_words(text: str) -> list[str]:
    """The text cut at every space between two other characters; the first part may be empty.

    Every part but the first stands for itself after a space.
    """
    return WORD_BREAK.split(text) if WHITE_SPACE_RUN.search(text) else text.split(" ")


def encode_words(path: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``ids, ends``: the token ids of all words, each after a space, and where each word's end."""
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    ids = encode(path, " " + " ".join(words))
    text_ends = np.cumsum([len(w.encode()) + 1 for w in words])
    return ids, np.searchsorted(np.cumsum(load_encoder(path)[1][ids]), text_ends) + 1
