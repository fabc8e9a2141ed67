"""Byte-level BPE encoding of whole texts with a bounded cache of encoded words."""

from __future__ import annotations

import os
import sys
from functools import lru_cache

import numpy as np
import regex

TOKENIZER = "byte_bpe_50k.json"
#: Where the byte-level pre-tokeniser cuts a text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ENDINGS = ".,;:!?"


class WordCachedEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word only once.

    A byte-level BPE never joins a space to the character before it, so a text
    may be cut before every single space.  The ids of " word" are then looked
    up.  Texts in which white space precedes a space are encoded whole, and so
    are texts that contain an added token such as <|endoftext|>.  Ids are
    little-endian unsigned 32-bit integers, ready for hashing or storing.
    """

    def __init__(self, path: str, cached_chars: int = 4_000_000, cached_pieces: int = 500_000, long_text: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added]
        if any(t.rstrip or " " in t.content for t in added):
            long_text = sys.maxsize                       # a cut before a space could split such a token
        self.model = self.tokenizer.model
        self.raw = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size() + 1)]
        # Byte-level vocabularies show printable Latin-1 bytes as themselves and the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.symbols = {b: 256 + n for n, b in enumerate(hidden)}
        self.cached_chars, self.cached_pieces, self.long_text = cached_chars, cached_pieces, long_text
        self.endings = {mark: self._piece(mark) for mark in ENDINGS}
        self.cache: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.seen = bytearray(1 << 22)                    # marks words met once, most of which never return
        self.chars = 0

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if text else b""

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the pre-tokeniser leaves whole."""
        if piece[0] == " " and piece.isascii() and piece[1:].isalpha():
            symbols = "Ġ" + piece[1:]
        else:
            symbols = piece.encode().decode("latin-1").translate(self.symbols)
        return b"".join([self.raw[t.id] for t in self.model.tokenize(symbols)])

    def _learn(self, word: str) -> bytes | None:
        """Ids of " word", cached when it is met again; None if white space stands before the next space."""
        if not word or word[-1].isspace():
            return None
        if word.isalpha():
            ids = self._piece(" " + word)
        elif word[-1] in ENDINGS and word[:-1].isalpha():
            stem = word[:-1]                               # most words that are not letters only end a clause
            ids = (self.cache.get(stem) or self._piece(" " + stem)) + self.endings[word[-1]]
        else:
            ids = b""
            for piece in PIECES.findall(" " + word):
                found = self.pieces.get(piece)
                if found is None:
                    found = self.cache.get(piece[1:]) if piece[0] == " " else None
                    found = found or self._piece(piece)
                    if len(piece) < 5 and len(self.pieces) < self.cached_pieces:
                        self.pieces[piece] = found
                ids += found
        place = hash(word) & (len(self.seen) - 1)
        if self.seen[place] and self.chars < self.cached_chars:
            self.cache[word] = ids
            self.chars += len(word)
        self.seen[place] = 1
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        return [self._text(t or "") for t in texts]

    def _text(self, text: str) -> bytes:
        if len(text) >= self.long_text:
            return self._long(text)
        if any(t in text for t in self.added):
            return self.whole(text)
        first, *words = text.split(" ")
        if not words or first[-1:].isspace():
            return self.whole(text)
        ids = list(map(self.cache.get, words))
        at = -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            ids[at] = self.cache.get(words[at]) or self._learn(words[at])
            if ids[at] is None:
                return self.whole(text)
        return self.whole(first) + b"".join(ids)

    def _long(self, text: str) -> bytes:
        """A very long text, cut before spaces that follow a character."""
        out, start = [], 0
        while start < len(text):
            end = text.find(" ", start + self.long_text // 2)
            while end > 0 and text[end - 1].isspace():
                end = text.find(" ", end + 1)
            end = end if end > 0 else len(text)
            part = text[start:end]
            out.append(self._text(part) if len(part) < self.long_text else self.whole(part))
            start = end
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> WordCachedEncoder:
    """This process's encoder for ``path`` (default: the 50k byte-level file in ``TOKENIZER_DIR``)."""
    return WordCachedEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
