"""Token ids of texts under a byte-level BPE vocabulary file.

The ``tokenizers`` library defines the ids. ``tiktoken`` runs the same
vocabulary about six times as fast, but the two libraries carry different
releases of the Unicode character tables, and so may split words differently
around characters that are new to one of them. Texts made of long-established
characters take the fast library, all others the defining one.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Latin, Greek, Cyrillic, general punctuation, kana, common Han, Hangul.
NOT_ESTABLISHED = re.compile(
    r"[^\0-\u0377\u0400-\u0527\u2000-\u2064\u3041-\u3096\u30a0-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)
#: Runs of white space this long make the fast library's pattern matcher give up.
LONG_GAP = re.compile(r"\s{500}")


class Vocabulary:
    """A ``tokenizers`` JSON file, used without adding special tokens."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = tuple(added)
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        self.ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
            if token not in added
        }
        self.fast = tiktoken.Encoding(
            os.path.basename(path),
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, unsigned 32-bit."""
        if (
            NOT_ESTABLISHED.search(text)
            or LONG_GAP.search(text)
            or any(token in text for token in self.added)
        ):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())

    @property
    def token_bytes(self) -> list[bytes]:
        """The UTF-8 bytes that each id stands for."""
        table = [b""] * self.tokenizer.get_vocab_size(with_added_tokens=True)
        for token, i in self.ranks.items():
            table[i] = token
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            table[i] = token.content.encode()
        return table


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the rest take the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary, loaded once in each Python process."""
    return Vocabulary(path)


def default_vocabulary_path() -> str:
    """``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
