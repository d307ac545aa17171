"""Small made-up documents, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_texts() -> dict[int, str | None]:
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]

    def line(n):
        return " ".join(draw.choices(vocabulary, k=n))

    texts = {i: "\n".join(line(draw.randint(8, 40)) for _ in range(draw.randint(1, 5))) for i in range(1, 41)}
    texts[41], texts[42], texts[43] = texts[3], texts[5].upper(), texts[7] + " one more word"
    texts[44] = texts[9].replace(texts[9].split()[30 % len(texts[9].split())], "changed", 1)
    texts[45] = line(30) + "\n" + texts[11].split("\n")[0]
    texts[46], texts[47], texts[48], texts[49] = None, "", " \n\t ", "two words"
    texts[50] = "two words"
    texts[51] = line(30_000)
    texts[52] = "again and " * 200
    texts[53] = "Ünï ΣΑΣ 日本 it's 42 <|endoftext|> \x1c\xa0x  y\r\n▁z"
    return texts


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, None if i % 9 == 0 else "xx", None if i % 10 == 0 else f"s{i % 4}", None)
            for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
