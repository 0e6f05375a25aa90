import random

import pytest
from pyspark.sql import functions as F


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: ordinary, null, empty, blank, repeated, changed a little, short, long, and in odd characters."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(30, 200)) for _ in range(40)]
    out = [*base, None, "", " \n\t ", "one", "ONE", "two words", "a b c d e", base[0], base[0].upper(), base[1] + " ", base[1].replace(" ", "\n")]
    for text in base[2:8]:
        parts = text.split(" ")
        parts[len(parts) // 2] = "changed"
        out += [" ".join(parts), " ".join(parts[: len(parts) // 2])]
    out += [words(rng, 9000), "x" * 20_000, "é́ Straße   漢字 😀 <|endoftext|> don't 12,5 ### \x1c z", "end. of, line\r\n\r\n"]
    return dict(enumerate(out))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with extra columns whose names the jobs use themselves."""
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    return rows.repartition(4).withColumns({n: F.lit("x") for n in ("label", "name", "row", "cell", "score", "key", "size", "n")})


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
