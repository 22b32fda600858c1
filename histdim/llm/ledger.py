"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per failed
rule, so a policy (a set of rules under a version name) is a single mask test, and the effect of
leaving one rule out is a count over masks that needs no text.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_dup_chars")

#: Rule names in bit order, each with the condition that fails a document.  New rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "upper_case": "100 * n_upper_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_text": "100 * n_dup_chars > 30 * word_chars",
}

#: Rules of each policy version; published versions are never edited.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "web-1": ("few_words", "repeated_phrases", "symbols", "upper_case", "repeated_lines", "word_length"),
    # Weighs repeated lines by their characters, so one short repeated line does not fail a long text of few lines.
    "web-2": ("few_words", "repeated_phrases", "symbols", "upper_case", "repeated_text", "word_length"),
}

_SPACES = " \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a run of ``size`` words found at least twice, the first one included."""
    runs = list(zip(*(words[k:] for k in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered = bytearray(len(words))
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered[i : i + size] = b"\1" * size
    return sum(covered)


def visible_chars(text: str) -> int:
    """Characters that are no white space."""
    return len(text) - sum(map(text.count, _SPACES))


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; zeros for a null text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    distinct, chars = set(lines), visible_chars(text)
    return (
        len(words),
        chars,
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(distinct),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
        chars - visible_chars("".join(distinct)) if len(distinct) < len(lines) else 0,
    )


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _failures(measures: str = "") -> Column:
    """The bits of all failed rules, from columns or from the fields of the struct column ``measures``."""
    conditions = [re.sub(r"\b(n_\w+|word_chars)\b", rf"{measures}.\1", c) if measures else c for c in RULES.values()]
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(conditions)]
    return sum(bits[1:], bits[0]).cast("long")


def quality_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, all measurements and ``failures``, the bits of the rules it fails.

    Null and empty texts have no words and fail ``few_words``.  Repeated rows stay repeated, and other
    columns of the input are dropped, so none can clash.
    """
    measured = documents.select(F.col(key), _measures(F.col(text)).alias("m")).select(key, "m.*")
    return measured.withColumn("failures", _failures())


def passes(failures: Column, policy: str) -> Column:
    """Whether a document passes all rules of a policy."""
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def keep_documents(documents: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The rows that pass a policy, with their columns as they were."""
    measures, columns = f"measures_{uuid.uuid4().hex}", documents.columns
    measured = documents.withColumn(measures, _measures(F.col(text)))
    return keep_measured(measured, measures, policy).select(*[F.col(f"`{c}`") for c in columns])


def keep_measured(documents: DataFrame, measures: str, policy: str) -> DataFrame:
    """The rows whose measurements, in the struct column ``measures``, pass a policy, and those without any."""
    return documents.where(F.col(measures).isNull() | passes(_failures(measures), policy))


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail no other rule of the policy.

    The second figure is what leaving the rule out would bring back.  An empty ledger gives zeros.
    """
    names, within = list(RULES), F.col("failures").bitwiseAND(F.lit(mask(policy)))
    patterns = ledger.groupBy(within.alias("pattern")).agg(F.count("*").alias("n"))
    rows = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("pattern").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("pattern") == bit, F.col("n"))), F.lit(0)).alias("failed_alone"),
        )
        for rule in POLICIES[policy]
        for bit in [1 << names.index(rule)]
    ]
    return patterns.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))
