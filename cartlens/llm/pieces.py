"""Token ids and token counts of texts for byte-level BPE tokenizers.

A byte-level BPE tokenizer first cuts a text into pieces (words with their
leading space, numbers, punctuation) and then tokenizes each piece by itself.
Ranks taken from the tokenizer's own vocabulary give the same ids several times
faster.  Texts with special tokens, or with characters whose class differs
between regex engines, go to the tokenizer itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The piece pattern of byte-level BPE tokenizers.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for Python, for the characters below.
_PIECE = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: Any character outside blocks in which Python and the tokenizer agree on letters, digits and spaces.
_UNSURE = re.compile("[^\t-\r -\xb1\xbf-৳‐-⁯₊-⅏←-⏿─-❵ぁ-㆏㐀-ꀀ가-힣]")
#: Between these two letters a piece always ends, so a long text can be cut there.
_CUT = re.compile(r"(?<=[a-zA-Z]) (?=[a-zA-Z])")
_LONG = 1 << 20
_MOST_PIECES = 200_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(0x100) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as the tokenizer of a file does, without special tokens added."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text in parts that are tokenized by themselves, and whether ranks serve for a part."""
        start = 0
        while start < len(text):
            cut = _CUT.search(text, start + _LONG) if len(text) - start > _LONG else None
            part = text[start : cut.start()] if cut else text[start:]
            yield part, not (_UNSURE.search(part) or any(token in part for token in self.special))
            start += len(part)

    def slowly(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        found = [self.fast.encode_to_numpy(part, disallowed_special=()) if sure else np.array(self.slowly(part), np.uint32) for part, sure in self.parts(text)]
        return np.concatenate([np.zeros(0, np.uint32), *found])


class PieceCounts(dict):
    """Numbers distinct pieces of text and counts the tokens of each once."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.encoder = TextEncoder(tokenizer_file)
        self.counts = np.zeros(2 * _MOST_PIECES, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        if number == len(self.counts):
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
        self.counts[number] = len(self.encoder.fast.encode_ordinary(piece))
        return number

    def count(self, text: str) -> int:
        """Tokens of the text: those of each piece times its frequency."""
        total = 0
        for part, sure in self.encoder.parts(text):
            if not sure:
                total += len(self.encoder.slowly(part))
                continue
            if len(self) > _MOST_PIECES:
                self.clear()
            pieces = _PIECE.findall(part)
            numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
            total += int(self.counts[numbers].sum())
        return total
