"""Token ids of a byte-level BPE vocabulary, fast on texts that repeat their words."""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

import tiktoken

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"
KNOWN_CHUNKS = 500_000
KNOWN_LENGTH = 64

# A token never reaches over a space that a visible character follows.
_CUT = re.compile(r"(?= [!-~À-ɏ])")
_UNCLEAR = re.compile(r" [^!-~À-ɏ]|\0| $")


def _chunks(text: str) -> list[str]:
    return _CUT.split(text) if _UNCLEAR.search(text) else text.replace(" ", "\0 ").split("\0")


class ByteTokens(dict):
    """Maps a chunk of text, a word with its leading space, to its ids as 16-bit integers.

    Holds up to ``KNOWN_CHUNKS`` chunks of up to ``KNOWN_LENGTH`` characters and starts anew when full.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        special = END_OF_TEXT in chunk
        ids = self.bpe.encode(chunk, allowed_special="all") if special else self.bpe.encode_ordinary(chunk)
        found = array("H", ids).tobytes()
        if len(chunk) <= KNOWN_LENGTH:
            self[chunk] = found
        return found

    def ids(self, text: str) -> bytes:
        """The text's ids as 16-bit integers in the machine's byte order."""
        return b"".join(map(self.__getitem__, _chunks(text)))


@functools.cache
def byte_tokens(tokenizer_dir: str | None = None) -> ByteTokens:
    """The vocabulary ``byte_bpe_50k`` of ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR)."""
    return ByteTokens(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
