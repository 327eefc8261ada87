"""Documents made up for the tests: odd texts, copies, and columns that clash with operators' own."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, words string, file int"

# All addresses, numbers and insults below are invented.
ODD_TEXTS = [
    None, "", " ", "\n\t\x0b\x0c\r ", "one", "a b", "a b c", "A B C", " x y z", "\x1fq r s", "é è ê", "😀 😀😀 ok",
    "mail me: a.b+c@example.com or @x@y.org, a@b, x@y@z.com", "@@@a@b.c.d..e", "1.2.3.4 1.2.3.4.5.6.7.8 300.1.2.3 001.2.3.4",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 0000000000000", "call +1 (202) 555-0143. or +12345678 or +1((((2",
    "IBAN GB82 WEST 1234 5698 7654 32 my account", "SSN 078-05-1120", "7" * 3000 + ".1.2.3", "(" * 2000 + "+1" + "(" * 2000,
    "Released under the MIT License.", "the MIT\nlicense, mit license apache license General PUBLIC license",
    "Licensed under CC BY-NC 4.0.", "mit licensee licénse MIT-LICENSE", "line\nline\n\n \nline\nother",
    "x y " * 40, "a b c d e f g h a b c d e f g h", "a b c d e f g h i a b c d e f g h j b c d e f g h i", "w " * 9,
    "#*$%&|<> symbols ## !!", "<|im_end|>\n<|im_start|>assistant", "word " * 30000,
]


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Invented words in random order."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    rows = [(first_id + i, t, "en", f"s{i % 3}", len(t or ""), 7.0, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
