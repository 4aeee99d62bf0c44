import random

import pytest


@pytest.fixture(scope="session")
def stage_for(spark):
    from lumenstat.llm.common import Stage
    return lambda: Stage(spark, "test")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with columns named like those that operators use themselves."""
    def make(texts, first=1):
        rows = [(first + i, t, "x", "y", 7, 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, start long"
        ).withColumnRenamed("start", "key")
    return make


def sentence(seed, n):
    """Made-up text of n words drawn from a small vocabulary."""
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgh") + draw.choice("aeiou") + draw.choice("klmnrst") + str(draw.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="session")
def text():
    return sentence


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, repeats, other scripts, white space that is no word break, and a long text."""
    long = sentence(1, 12_000)
    return [None, "", " \t\n", "one", "one", "One two\x0bthree  four", "a b c ▁ ▁d e\u0085f", "\U0001f600 你好 <|endoftext|> <s>",
            "same " * 300, "same " * 300, long, long + " end", sentence(2, 49), sentence(3, 50), sentence(3, 50), "x" * 70_000, "\x1f\x00 z"]
