"""Token ids of a public byte-level BPE vocabulary, fast enough for large corpora."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

#: The vocabulary's own pattern for splitting text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: A space beside other white space: there the pattern looks beyond a single word.
_WIDE_SPACE = re.compile(r" \s|\s ")


class Tokens(dict):
    """Encodes texts with the files ``byte_bpe_50k.json`` and ``byte_bpe_50k.tiktoken`` of a folder.

    As a dictionary it remembers the ids of words that follow a space: no token reaches
    across a single space, so a text is the sum of its words. It stops growing at
    ``remembered`` words.
    """

    def __init__(self, folder: str, remembered: int = 300_000):
        import tiktoken

        super().__init__()
        self.folder, self.remembered, self.whole = folder, remembered, None
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.plain = self.encoding.encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.plain(" " + word), "<u4").tobytes()
        if len(self) < self.remembered and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers."""
        if SPECIAL in text:
            return np.array(self._tokenizer().encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if _WIDE_SPACE.search(text):
            return np.array(self.plain(text), "<u4").tobytes()
        first, *words = text.split(" ")
        return np.array(self.plain(first), "<u4").tobytes() + b"".join(map(self.__getitem__, words))

    def _tokenizer(self):
        if self.whole is None:
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return self.whole
