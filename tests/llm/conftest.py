import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up documents: (doc_id, text, source), with copies, edits, shared lines and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    line = prose(30)
    rows = [prose(rng.randint(25, 160)) for _ in range(60)]
    rows += rows[:6] + [rows[0]] * 5
    for i in range(10, 22):
        w = rows[i].split()
        w[rng.randrange(len(w))] = "edited"
        rows.append(" ".join(w))
    rows += [f"{prose(12)}\n{line}\t {prose(15)}" for _ in range(12)]
    rows += [None, "", " \n\t", "one", "ONE", "one two three", "w" * 70 + " x", (line + " ") * 9, "é ü ß " * 20]
    return [(i, t, [None, "b", "a", "c", "c", "c"][i % 6]) for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, source string")
