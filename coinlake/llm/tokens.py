"""Token ids of whole texts with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Pieces kept per Python worker; beyond it the store starts anew.
MAX_PIECES = 1_500_000

# How a byte-level BPE cuts texts: an English contraction, or letters, digits
# or other signs with the space before them, or white space.
_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters that Python's classes and the tokenizer's may see differently.
_OTHER = re.compile("[^\t\n\r -~¡-±´-¸º»¿-ʯЀ-ҁҊ-ԯ‐-‧]")

_encoders: dict[str, Encoder] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Definition (JSON text) of tokenizer ``name`` in ``folder``, by default the
    folder that TOKENIZER_DIR names. Read once, on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoder(definition: str) -> Encoder:
    """The encoder of this Python worker for a tokenizer definition."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


class Encoder:
    """Encodes texts to ids, as little-endian unsigned 32-bit bytes.

    A byte-level BPE never merges over piece boundaries, so each different
    piece goes through the tokenizer's model once per worker and texts are
    joined from stored pieces. Texts with special tokens or with characters
    outside a checked set are encoded whole, as are all texts of other kinds
    of tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        kind = json.loads(definition)
        cut = kind.get("pre_tokenizer") or {}
        self.by_piece = (
            kind["model"].get("type", "BPE") == "BPE"
            and not kind.get("normalizer")
            and not kind["model"].get("dropout")
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
        )
        self.special = [t["content"] for t in kind.get("added_tokens", [])]
        self.pieces = _Pieces(self.tokenizer.model)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_piece or _OTHER.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self.pieces) > MAX_PIECES:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))


class _Pieces(dict):
    """Ids of each piece met so far."""

    def __init__(self, model):
        super().__init__()
        self.model = model
        # Byte-level models spell bytes as characters: printable ones as
        # themselves, the others, in order, from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        self.spelling = {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.spelling)
        ids = np.array([t.id for t in self.model.tokenize(spelled)], dtype="<u4").tobytes()
        self[piece] = ids
        return ids
