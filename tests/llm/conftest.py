import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(number: int, words: int = 60) -> str:
    """Made-up text, different for each number."""
    return " ".join(WORDS[(number * 7 + at * at * (number % 11 + 1)) % len(WORDS)] + str((number * at) % 97) for at in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, empty and long texts, repeated rows and columns
    whose names an operator might want itself; all made up for the tests."""
    long = "\n".join(prose(n, 40) for n in range(400))
    texts = [None, "", "  \n\t ", "word", long, prose(1), prose(1), prose(1) + " end", "äöü 日本 🎉\n\n" + prose(2), "a\0b"]
    rows = [(i, text, "s" + str(i % 3) if i % 4 else None) for i, text in enumerate(texts)]
    rows += [rows[5], (None, prose(3), "s1"), (None, None, None)]
    rows = [(*row, "en", "mine", 1, None) for row in rows]
    schema = "doc_id long, text string, source string, lang string, key string, size int, repeated string"
    return spark.createDataFrame(rows, schema)
