from __future__ import annotations

import pytest
from invented_text import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, key string, words string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: NULLs in every column, blank and long texts, copies, and columns named like results."""
    rows = [(i, prose(i, 40 + i), "en", f"s{i % 3}", 1, 99, "k", "w") for i in range(30)]
    rows += [(30, prose(3, 43), None, "s1", None, None, None, None),            # copy of 3
             (31, prose(4, 44) + " more", "en", "s1", 1, 1, "k", "w"),           # near copy of 4
             (32, None, "en", "s1", 1, 1, "k", "w"), (33, "", "en", None, 1, 1, "k", "w"),
             (34, " \n\t ", "en", None, 1, 1, "k", "w"), (35, "two words", "en", "", 1, 1, "k", "w"),
             (36, "TWO words", "en", "", 1, 1, "k", "w"), (None, prose(50, 60), "en", "s2", 1, 1, "k", "w"),
             (37, prose(51, 20_000), "en", "s2", 1, 1, "k", "w"), (5, prose(5, 45), "en", "s2", 1, 99, "k", "w"),
             (38, "é\u2003naïve 😀 " * 30 + "\\ ' \" <turn>", "fr", "ü", 1, 1, "k", "w")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
