import os
import random

import pytest

SCHEMA = "doc_id long, text string, id long, component string, n int, score double"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with further columns whose names the operators use inside."""
    return lambda texts: spark.createDataFrame([(k, t, 7, "x", 1, 0.5) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def corpus() -> list[str | None]:
    """Made-up texts: plain ones, copies, changed copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeiklnorst", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(30, 160))) for _ in range(60)]
    for k in range(12):
        own = texts[k].split()
        for _ in range(rng.randint(0, 8)):
            own[rng.randrange(len(own))] = "Changed"
        texts.append("\n".join(own))
    texts += [texts[0]] * 5 + [None, "", "  \t\n", "one", "ONE", "two words", "é ß 日本", "it " * 90, "x" * 70_000]
    texts.append(" ".join(texts[:40]))
    return texts
