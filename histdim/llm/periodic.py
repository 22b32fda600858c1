"""Periodic runs: stretches of a text that repeat the same words over and over.

Runs are found with a dictionary of basic factors.  For each power of two every factor (word sequence)
of that length gets a name, equal names for equal factors of one text, made from the names of its two
halves.  The distance from a factor to its next occurrence proposes a period.  While a run lasts, each
factor at least as long as its period, and less than twice as long, comes again after exactly one
period; so neighbouring positions with the same distance form one progression, and its ends are the
ends of the run.  Each period is looked for at one length only, which is why no run is found twice.

Factors that occur once are dropped before the next length, so ordinary prose costs little more than
naming its words.  A text needs about 150 bytes of memory a word while it is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts searched together.
TEXTS = 256
COLLAPSED = "struct<n_words:bigint, runs:array<struct<start:bigint, length:bigint, period:bigint>>, text:string>"


def runs_in(words: np.ndarray, text: np.ndarray, ends: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows (position of the first word, length, period) of all runs, by position and period.

    ``words`` numbers the words of several texts in a row, ``text`` tells which text each belongs to and
    ``ends`` where each text ends.
    """
    found = [np.zeros((0, 3), np.int64)]
    name = np.zeros(len(words), np.int64)
    where, size = np.arange(len(words)), 1
    key = text * (words.max(initial=0) + 1) + words
    while len(where):
        order = np.argsort(key, kind="stable")
        place, key = where[order], key[order]
        again = key[1:] == key[:-1]
        start, period = place[:-1][again], np.diff(place)[again]
        fits = (2 * period > size) & (period <= size)
        start, period = start[fits], period[fits]
        order = np.argsort(start)
        start, period = start[order], period[order]
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(start) != 1) | (np.diff(period) != 0)
        first = np.flatnonzero(first)
        length = np.diff(first, append=len(start)) + period[first] + size - 1
        enough = length >= np.maximum(least_words, least_repeats * period[first])
        found.append(np.stack([start[first], length, period[first]], axis=1)[enough])

        name[where] = 0
        repeated = np.zeros(len(place), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        name[place] = np.where(repeated, np.cumsum(np.concatenate([[True], ~again])), 0)
        where = np.sort(place[repeated])
        where = where[where + 2 * size <= ends[text[where]]]
        where = where[name[where + size] > 0]
        key = name[where] * (len(place) + 1) + name[where + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str | None], least_words: int, least_repeats: int) -> pa.Array:
    split = [(t or "").encode().split() for t in texts]
    counts = np.array([len(s) for s in split])
    ends, text = np.cumsum(counts), np.repeat(np.arange(len(split)), counts)
    begins = ends - counts
    numbers = pa.array([w for s in split for w in s], pa.binary()).dictionary_encode().indices
    runs = runs_in(numbers.to_numpy().astype(np.int64), text, ends, least_words, least_repeats)
    owner = text[runs[:, 0]]
    depth = np.zeros(len(text) + 1, np.int64)  # how many runs repeat each word
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(depth) == 0
    cut = set(owner.tolist())
    out = [b" ".join([w for w, k in zip(s, keep[b : b + len(s)]) if k] if i in cut else s).decode() for i, (s, b) in enumerate(zip(split, begins))]
    columns = [pa.array(c) for c in (runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2])]
    rows = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(split) + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists, pa.array(out, pa.string())], names=["n_words", "runs", "text"])


def collapse_runs(text: Column, least_words: int = 6, least_repeats: int = 4) -> Column:
    """The periodic runs of a text, and its words without their repetitions.

    Words are separated by ASCII white space and compared exactly.  A run is a stretch of at least
    ``least_words`` words and ``least_repeats`` (3 or more) times its smallest period in which words one
    period apart are equal, and which no neighbouring word continues.  Gives a struct of ``n_words``,
    ``runs`` (``start``, counted from 0, ``length`` and ``period`` in words, by start and period) and
    ``text``: the words that no run holds after its first period, joined by single spaces.  A null text,
    or one without words, has no runs and an empty ``text``.
    """
    if least_repeats < 3:
        raise ValueError("runs are found from three repetitions on")

    @F.arrow_udf(COLLAPSED)
    def collapsed(texts: pa.Array) -> pa.Array:
        parts = [_collapse(texts.slice(i, TEXTS).to_pylist(), least_words, least_repeats) for i in range(0, len(texts), TEXTS)]
        return pa.concat_arrays(parts)

    return collapsed(text)
