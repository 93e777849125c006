"""Token ids of whole texts, with a cache of what each word encodes to."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# Pieces of lower-case Latin-1 text that the word vocabulary encodes one by one.
_LETTER, _NUMBER = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_PIECES = re.compile(rf"[{_LETTER}]+|'(?:[stmd]|re|ve|ll)|[{_NUMBER}]|[^\s\x1c-\x1f{_LETTER}{_NUMBER}]+")
# Texts with these are encoded whole: special tokens, and controls that count as
# white space in only one of the two.
_UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
CACHED_WORDS = 150_000

# Byte-level vocabularies write a byte as its character where that is printable,
# and the others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class _WordIds(dict):
    """Little-endian 32-bit ids by word, filled on demand.

    Once full, the words seen since the last time it was are enough to go on
    with, so it never holds more than twice its limit.
    """

    def __init__(self, model, limit: int) -> None:
        self.model, self.limit, self.older = model, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            written = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_BYTES)
            found = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        self[word] = found
        return found


@lru_cache(maxsize=2)
def word_vocabulary(path: str, cached_words: int = CACHED_WORDS):
    """Encoder for a lower-casing word vocabulary: text to 32-bit ids as bytes.

    Equal to encoding the whole text without special tokens. Words repeat, so
    most are looked up; texts beyond Latin-1 are encoded whole. The cache takes
    up to about 300 bytes for each of ``cached_words``.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    cache = _WordIds(tokenizer.model, cached_words)

    def encode(text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            plain = False
        else:
            plain = not any(part in text for part in _UNUSUAL)
        if plain:
            return b"".join(map(cache.__getitem__, _PIECES.findall(text.lower())))
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    return encode


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
