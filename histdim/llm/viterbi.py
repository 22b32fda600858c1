"""Token counts of a unigram vocabulary without producing the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word, and dynamic programming keeps, for each
end, the best score and the number of pieces that reach it.  Ties go to the piece that begins first, a
character without a piece of its own costs ten more than the worst piece, and neighbouring unknown
characters are one piece, as in the tokenizers library.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SPACE, UNKNOWN_COST = "▁", 10.0

#: Words kept with their counts, and the longest word that is kept.
CACHE_WORDS, CACHE_CHARS = 500_000, 64


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log probabilities by Zipf's law, for files that only rank them."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(name, -math.log(rank)) for rank, name in enumerate(names, 2)]


class UnigramCounter:
    """Counts pieces of words; words already seen are kept in a cache of bounded size."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max((len(piece) for piece, _ in pieces), default=1)
        self.unknown = min(score for _, score in pieces) - UNKNOWN_COST
        self.cache: dict[str, tuple[int, float]] = {}

    def count(self, word: str) -> tuple[int, float]:
        """Number of pieces of the best segmentation of a string, and its score.

        Only the ends that a piece can still reach back to are kept, so a string of any length needs little memory.
        """
        matches = groupby(self.automaton.iter(word), itemgetter(0))
        upcoming, group = next(matches, (None, ()))
        scores, counts, loose = [0.0], [0], [False]
        for end in range(len(word)):
            found: list[tuple[int, float]] = []
            if end == upcoming:
                found = [match for _, match in group]
                upcoming, group = next(matches, (None, ()))
            if len(scores) > 1000 + self.longest:
                del scores[: -self.longest], counts[: -self.longest], loose[: -self.longest]
            best, count, unknown = None, 0, False
            for length, score in sorted(found, reverse=True):
                total = scores[-length] + score
                if best is None or total > best:
                    best, count = total, counts[-length] + 1
            if not found or min(found)[0] > 1:
                total = scores[-1] + self.unknown
                if best is None or total > best:
                    best, count, unknown = total, counts[-1] + (not loose[-1]), True
            scores.append(best)
            counts.append(count)
            loose.append(unknown)
        return counts[-1], scores[-1]

    def count_text(self, text: str | None) -> tuple[int, float]:
        """Sums over the words of a text, each with a space mark before it; zeros for a null text."""
        pieces, score, cache = 0, 0.0, self.cache
        for word in (text or "").split():
            found = cache.get(word)
            if found is None:
                found = self.count(SPACE + word)
                if len(word) <= CACHE_CHARS:
                    if len(cache) >= CACHE_WORDS:
                        cache.clear()
                    cache[word] = found
            pieces += found[0]
            score += found[1]
        return pieces, score


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(ranked_pieces(path))


_COUNTS = StructType([StructField("n_tokens", LongType()), StructField("score", DoubleType())])


def token_counts(text: Column, vocabulary: str) -> Column:
    """``n_tokens`` and ``score`` of a text column under the pieces of a sentencepiece file."""

    @F.arrow_udf(_COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        rows = [_counter(vocabulary).count_text(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.float64())], names=_COUNTS.names)

    return count(text)
