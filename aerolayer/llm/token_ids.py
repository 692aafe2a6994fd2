"""Token ids of whole texts, with each word encoded only once.

Byte-level BPE first parts a text into words, numbers, punctuation and white
space, and no token reaches over such a border.  So a text's ids are the joined
ids of these parts, and most of them come from a cache.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: Parts in each of the two halves of a Python worker's cache.
CACHE_PARTS = 160_000
#: White space, and the numbers outside decimal digits, among the characters below.
_SPACE, _FRACTIONS = r"\t-\r \x85\xa0", "²³¹¼½¾"
#: Latin, Greek and Cyrillic with common punctuation; texts with other characters are encoded whole.
_OTHER_SCRIPT = re.compile("[^\0-\u0523\u2010-\u2027\u20ac]")


def _parts(letter: str, digit: str, other: str) -> re.Pattern[str]:
    """Finds the parts of a text, given what matches a character of each kind."""
    return re.compile(
        rf" ?{letter}++|'(?:[stmd]|re|ve|ll)| ?{digit}++| ?(?:{other})++"
        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
    )


_PARTS = _parts(rf"[^\W\d_{_FRACTIONS}]", rf"[\d{_FRACTIONS}]", rf"[^\w{_SPACE}]|_")
#: The same for ASCII texts, where plain ranges are matched faster than Unicode's kinds.
_ASCII_PARTS = _parts("[A-Za-z]", "[0-9]", r"[\0-\x08\x0e-\x1f!-/:-@\[-`{-\x7f]")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer
        self.by_part = (
            self.tokenizer.normalizer is None
            and type(split).__name__ == "ByteLevel"
            and not split.add_prefix_space
            and split.use_regex
        )
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.letters = _byte_letters()
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            shown = part.replace(" ", self.letters[32])
        else:
            shown = part.encode().decode("latin-1").translate(self.letters)
        return _packed([t.id for t in self.model.tokenize(shown)])

    def encode(self, text: str) -> bytes:
        if not self.by_part or self.special and self.special.search(text) or not text.isascii() and _OTHER_SCRIPT.search(text):
            return self._whole(text)
        parts = (_ASCII_PARTS if text.isascii() else _PARTS).findall(text)
        if len(self.known) > CACHE_PARTS:
            # Parts that are met again move back from the older half; the others go with it.
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        ids = list(map(known.get, parts))
        for k in [k for k, found in enumerate(ids) if found is None]:
            part = parts[k]
            ids[k] = known[part] = known.get(part) or older.get(part) or self._part(part)
        return b"".join(ids)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary file."""
    return TextEncoder(path)
