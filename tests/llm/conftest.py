"""Small made-up documents that hold the odd cases every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string, bin string"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    story = "the heron stood in the shallow water and waited for the fish to come closer before it moved "
    return [
        None,
        "",
        "   \n\t ",
        "word",
        "two words",
        "The Heron stood still.",
        "a b c a b c a b c",
        story * 6,
        story.upper() * 6,
        story * 5 + "and then it flew away over the dark hills to the north",
        "line one\nline two\nline one\n\nline one\n" + story,
        "naïve café \U0001f600 日本語 text # with $ymbols | and <tags> & more 100%",
        " ".join(f"w{i}" for i in range(30_000)),
        "same " * 3_000,
        "<|endoftext|> in the text<|endoftext|>",
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, texts):
    """The texts under ids in descending order, with repeated rows, NULLs and clashing extra columns."""
    rows = [
        (len(texts) - i, t, None, None if i % 4 == 0 else f"s{i % 3}", None, "x", None, "y") for i, t in enumerate(texts)
    ]
    rows += [rows[7], (None, texts[7], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
