"""Token ids of whole texts, fast enough for a corpus scan.

A byte-pair tokenizer never merges across the start of a run of white space, so
a text can be cut there and each distinct piece encoded once per worker. The ids
equal those of encoding the text as a whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Characters with Unicode's White_Space property, without the space and the line feed.
OTHER_WHITE = ("\t\v\f\r\x85             "
               "    　")
_WHITE = f" \n{OTHER_WHITE}"
_PIECE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Distinct pieces remembered per Python worker, about 200 bytes each. Longer ones, such as whole paragraphs of
#: languages written without spaces, rarely come again and are encoded anew.
CACHE_PIECES = 1_200_000
CACHE_CHARS = 64


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def pieces(text: str) -> list[str]:
    """Cut a text before each run of white space. A piece led by one space is given without it,
    a piece led by one line feed as it is, and any other is marked with a leading space."""
    plain = text.replace("\n", " \n").split(" ")
    if "" in plain or "\n" in plain or any(c in text for c in OTHER_WHITE):
        found = _PIECE.findall(text)
        return [p[1:] if p[0] == " " and p[1:] and p[1] not in _WHITE else " " + p for p in found]
    plain[0] = " " + plain[0]
    return plain


class Encoder(dict):
    """Packed ids (little-endian, unsigned 32 bits) by piece, made when first asked for.

    Plain words go straight to the tokenizer's merges; every other piece takes
    the tokenizer's whole path. No special tokens are added.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.normal = self.tokenizer.model.tokenize, self.tokenizer.normalizer
        self.space = _LETTERS[32] if self._whole(" a") != self._whole("a") else ""
        self.ends = {end: self._whole(end) for end in (".", ",", "")}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        end = piece[-1:] if piece[-1:] in (".", ",") else ""
        word = piece[:-1] if end else piece
        if self.normal:
            word = self.normal.normalize_str(word)
        if word.isalpha():
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_LETTERS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(self.space + word)]) + self.ends[end]
        else:
            ids = self._whole(piece[1:] if piece[0] == " " else piece if piece[0] == "\n" else " " + piece)
        if len(piece) <= CACHE_CHARS:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The packed ids of one text; a null text has none."""
        if len(self) > CACHE_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, pieces(text))) if text else b""


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per worker and tokenizer file."""
    return Encoder(path)
