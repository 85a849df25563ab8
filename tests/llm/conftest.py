from random import Random

import pytest


@pytest.fixture
def texts(spark):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda *rows: spark.createDataFrame(
        list(enumerate(rows)), "doc_id long, text string"
    )


@pytest.fixture
def prose():
    """Return a function that generates new random text of the given word count on each call."""
    rng = Random(1)
    vocabulary = [
        "".join(rng.choices("abcdefghié", k=rng.randint(2, 11))) for _ in range(900)
    ]
    return lambda word_count: " ".join(rng.choices(vocabulary, k=word_count))
