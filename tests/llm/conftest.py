import pytest

#: Made-up documents with the odd cases every operator has to take: null and
#: empty texts, repeated rows, ties, letters beyond ASCII and a very long text.
LONG = " ".join(f"w{i * i % 9973}" for i in range(20_000))
ODD = [
    (1, "the cat sat on the mat"), (2, "The cat  sat on\nthe mat"), (3, None), (4, ""), (5, " \t\n"),
    (6, "the cat sat on the mat"), (6, "the cat sat on the mat"), (None, "the cat sat on the mat"), (7, LONG),
    (8, "naïve Ωmega 東京都 🙂🙂 don't  stop now"), (9, "a"), (10, LONG + " end"), (11, "\x1f\x00 x \u0085 y"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """The odd documents, with further columns whose names operators use."""
    rows = [(i, t, "en", f"s{k % 3}" if k % 4 else None, 1, "x") for k, (i, t) in enumerate(ODD)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, row int, batch string"
    ).repartition(3)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
