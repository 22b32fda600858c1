import os

import pytest

from histdim.llm.workers import ship_library

COMMON = "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree by the river"
SHARED = "This Line stands in many documents."
LONG = " ".join(f"w{i}x{i * i % 97}" for i in range(6000))


@pytest.fixture(scope="session")
def docs(spark):
    """Invented documents: copies, near copies, shared lines, odd white space, null and empty texts."""
    ship_library(spark)
    texts = [
        COMMON,
        COMMON,
        COMMON.replace("lazy", "tired"),
        f"{COMMON}\n{SHARED}",
        f"first\n {SHARED.upper()} \nlast\n{SHARED}",
        f"{SHARED}\nsomething else  entirely\n\nend ",
        None,
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "naïve café über\x1c日本語 text | a|b # $ <|endoftext|>",
        LONG,
        LONG + " tail",
        "same words same words same words same words",
    ]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}", 0, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_lines int, registers string").repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    return {row["doc_id"]: row["text"] for row in docs.collect()}


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]
