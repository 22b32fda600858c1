"""Token ids of whole texts with the tokenizers library, with words encoded once per worker.

Byte-pair vocabularies never merge across the borders that their pre-tokenizer sets, so a text's ids
are the ids of its parts in order.  The encoders below cut texts only at such borders, keep the ids of
parts already seen in a cache of bounded size and pass only new parts to the library.  A text that holds
a special token of the vocabulary is passed to the library as a whole, which gives that token's id.
"""

from __future__ import annotations

import os
import sys
from array import array
from functools import lru_cache
from itertools import islice
from unicodedata import normalize

import regex
from tokenizers import Tokenizer

#: Entries of a worker's cache of encoded parts, and the longest part that stays in it, in characters.  A full
#: cache loses the half that came last: frequent words come early.
CACHE_PARTS, CACHED_CHARS = 600_000, 40


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Encoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special) or r"(?!)", regex.IGNORECASE)
        self.cache: dict[str, bytes] = {}
        self.long: list[str] = []

    def whole(self, texts: list[str]) -> list[bytes]:
        return [id_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, parts: set[str]) -> None:
        """Cache the ids of new parts; a comma or full stop after a letter is always a part of its own."""
        cache = self.cache
        for part in self.long:
            cache.pop(part, None)
        if len(cache) > CACHE_PARTS:
            cache = self.cache = dict(islice(cache.items(), CACHE_PARTS // 2))
        new = [p for p in parts if p not in cache]
        ended = [p for p in new if p[-1:] in (",", ".") and self.ends_in_letter(p[:-1])]
        missing = {p[:-1] for p in ended if p[:-1] not in cache} | (set(new) - set(ended)) | {",", "."}
        ordered = list(missing)
        cache.update(zip(ordered, self.whole([self.as_text(p) for p in ordered])))
        marks = dict(zip(",.", self.whole([",", "."])))
        cache.update((p, cache[p[:-1]] + marks[p[-1]]) for p in ended)
        self.long = [p for p in (*ordered, *ended) if len(p) > CACHED_CHARS]

    def ends_in_letter(self, part: str) -> bool:
        """Whether a letter comes last, also after a vocabulary has turned the part into lower case and composed it."""
        last = part[-1:]
        return last.isalpha() and (last.isascii() or normalize("NFC", last.lower())[-1].isalpha())

    def as_text(self, part: str) -> str:
        return part


class ByteBpe(_Encoder):
    """Byte-level vocabularies whose words carry the space before them."""

    #: White space at either end or next to other white space, where a space is not part of a word.
    LOOSE = regex.compile(r"\s\s|\A\s|\s\Z")

    def as_text(self, part: str) -> str:
        return part if part[:1] == "\n" else f" {part}"

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for a null or empty text."""
        cut = [None if not t or self.LOOSE.search(t) or self.special.search(t) else f"\n{t}".replace("\n", " \n")[1:].split(" ") for t in texts]
        self.learn(set().union(*(c for c in cut if c)))
        get, newline = self.cache.__getitem__, len(self.whole(["\n"])[0])
        return [b"".join(map(get, c))[newline:] if c else self.whole([t])[0] if t else b"" for t, c in zip(texts, cut)]


class WordBpe(_Encoder):
    """Lower-case vocabularies with word ends, which drop all white space."""
    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for a null or empty text."""
        whole = [bool(t and self.special.search(t)) for t in texts]
        plain = ["" if w or not t else t.lower() if t.isascii() else t for t, w in zip(texts, whole)]  # as the vocabulary itself does
        cut = [t.replace("\n", " ").split(" ") for t in plain]
        self.learn(set().union(*cut))
        get = self.cache.__getitem__
        return [self.whole([t])[0] if w else b"".join(map(get, c)) for t, w, c in zip(texts, whole, cut)]


@lru_cache(maxsize=4)
def encoder(path: str, kind: type[_Encoder]) -> _Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return kind(path)
