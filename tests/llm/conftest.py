import pytest

PASSAGE = " ".join(f"shared{i}" for i in range(30))
LONG = "\n".join(" ".join(f"w{(i * j) % 977}" for j in range(40)) for i in range(300))

#: Made-up documents with nulls, blanks, repeated rows, repeated ids, near copies and a very long text.
ROWS = [
    (1, "Alpha beta  gamma\tdelta.\nSecond line here.", "en", "a"), (2, "Alpha beta gamma delta. Second line here.", "en", "a"),
    (2, "Alpha beta gamma delta. Second line here.", "en", "a"), (3, None, None, None), (4, "", "de", "b"),
    (None, "no id at all", "en", "b"), (5, " \n\t ", "xx", "b"), (6, LONG, "en", "a"), (7, LONG + " end", "en", "c"),
    (8, f"first own line\n{PASSAGE}\n{PASSAGE[::-1]}\nlast", "en", "a"),
    (9, f"other\n{PASSAGE}\n{PASSAGE[::-1]}", "en", "a"), (9, "same id, other text", "fr", None),
    (10, "a b c a b c a b c", "fr", "a"), (11, "Été 12 <|endoftext|> 日本語 'll don't", "fr", "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 7, "y") for r in ROWS],
                                 "doc_id bigint, text string, lang string, source string, _key string, n_words int, kept string"
                                 ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
