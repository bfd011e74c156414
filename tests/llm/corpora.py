"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_COMMON_WORDS = "the of and to a in is that it for on with".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é".split()

# Null, empty and blank texts, every kind of whitespace, multibyte characters (2-4 bytes), and duplicate ids and rows.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "\n\nÄrger 日本語 🙂\x00x\x1fy z\r\nÄrger 日本語 🙂\x00x\x1fy z\r\n"),
    (9006, "said twice " * 40),
    (9006, "said twice " * 40),
    (
        9007,
        "one of two texts under the same id, and long enough to hold a window or two of any kind "
        * 2,
    ),
    (
        9007,
        "the other of them, which is long enough to hold a window or two of any kind as well "
        * 3,
    ),
    (-5, "a" * 300),
    (None, "said twice " * 40),
    (None, None),
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate lines of random words, about a third of which are common stop words."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0]
        for _ in range(n_words)
    ).rstrip()


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def generate_texts_with_duplicates(
    seed: int, count: int = 120
) -> list[tuple[int, str]]:
    """Generate unique, duplicate, near-duplicate and spliced texts with random ids; about a third share a passage."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 55)
    texts = [generate_text(rng, 150)]
    while len(texts) < count:
        source_text = rng.choice(texts)
        start = rng.randrange(len(source_text))
        text = rng.choice(
            [
                generate_text(rng, rng.randint(5, 150)),
                source_text,
                mutate_text(rng, source_text, 2),
                f"{generate_text(rng, 10)} {source_text[start : start + rng.randint(40, 200)]} {generate_text(rng, 10)}",
                f"{generate_text(rng, rng.randint(3, 9))} {shared_passage}\n{generate_text(rng, 3)}",
                f"{generate_text(rng, 30)}\t{shared_passage}",
            ]
        )
        texts.append(text)
    return list(zip(rng.sample(range(5000), count), texts))


def documents(
    spark: SparkSession,
    texts: list[tuple],
    lang: str | None = "xx",
    source: str | None = "web",
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs."""
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
