"""Byte-level BPE over whole texts, with a bounded memory of words already encoded."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Text that is one token of its own, wherever it stands.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by one Python worker; at this number the memory starts anew.
REMEMBERED_WORDS = 400_000


class ByteBpe:
    """Encodes texts to token ids. No token spans the gap before a space that a
    non-space character follows, so each such word is encoded once and then looked up."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: END_OF_TEXT_ID}
        self._bpe = tiktoken.Encoding(RANKS_FILE, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._words: dict[str, bytes] = {}
        #: Bytes of text that each token id stands for.
        self.widths = np.zeros(max(END_OF_TEXT_ID, *ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.widths[END_OF_TEXT_ID] = len(END_OF_TEXT)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of every text, as unsigned 32-bit integers."""
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        # White space before the end of a text splits in its own way, so such texts are encoded in one go.
        split = [[text] if END_OF_TEXT in text else text.split(" ") for text in texts]
        self._learn(set().union(*(words[1:] for words in split)).difference(self._words))
        out = []
        for text, (first, *words) in zip(texts, split, strict=True):
            try:
                ids = b"".join([self._ids(first), *map(self._words.__getitem__, words)])
            except KeyError:  # several white-space characters in a row
                ids = self._ids(text)
            out.append(np.frombuffer(ids, np.uint32))
        return out

    def _ids(self, text: str) -> bytes:
        return np.asarray(self._bpe.encode_to_numpy(text, allowed_special="all"), np.uint32).tobytes()

    def _learn(self, words: set[str]) -> None:
        new = [word for word in words if word and not word[0].isspace()]
        if not new:
            return
        ids = np.asarray(self._bpe.encode_to_numpy(" " + " ".join(new)), np.uint32)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in new])
        ends = np.searchsorted(np.cumsum(self.widths[ids]), word_ends) + 1
        start = 0
        for word, end in zip(new, ends.tolist(), strict=True):
            self._words[word] = ids[start:end].tobytes()
            start = end


@lru_cache(maxsize=2)
def byte_bpe(folder: str | None = None) -> ByteBpe:
    """The encoder of this Python process. ``folder`` holds the vocabulary files and
    defaults to the environment variable ``TOKENIZER_DIR``, read where the task runs."""
    return ByteBpe(folder or os.environ["TOKENIZER_DIR"])


def slices(texts: Sequence[str], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) runs of ``texts`` of about ``chars`` characters, or one text if it is longer."""
    start = size = 0
    for k, text in enumerate(texts):
        if k > start and size + len(text) > chars:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
