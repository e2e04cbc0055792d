import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, fp long"


def prose(seed: int, n: int) -> str:
    """Made-up words, a new line now and then."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + ("\n" if i % 17 == 16 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, empty, very long and repeated rows, and columns of clashing names."""
    texts = [prose(i, 80) for i in range(12)]
    rows = [(i, t, "en", "a", len(t), 0.5, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (20, texts[0], None, None, None, None, None, None), (None, texts[1], None, None, 5, None, None, None)]
    rows += [(21, None, "en", "a", 0, 0.0, "", 0), (22, "", "en", "a", 0, 0.0, "", 0), (23, " \n\t ", "en", "a", 4, 0.0, "", 0)]
    rows += [(24, prose(99, 60_000), "en", "a", 1, 0.0, "", 0), (25, "a" * 200_000 + " " * 200_000 + "é!", "en", "a", 1, 0.0, "", 0)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(12)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture
def store_tables(tmp_path):
    """Write tables as a folder of Parquet tables and return its path."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
