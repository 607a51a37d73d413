"""Small made-up documents with the odd rows that every operator must take."""

import random

LONG = " ".join(f"w{i % 977}" for i in range(30_000))
SCHEMA = "doc_id long, text string, id long, label string, row long, lang string, source string"


def prose(seed, n=120):
    random.seed(seed)
    return " ".join(random.choice(["the", "and", "river", "stone", "light", "over", "green", "hill", f"n{seed}", f"x{random.randrange(99)}"])
                    for _ in range(n))


def rows():
    """NULL, empty and blank texts, a very long one, exact and near copies, a repeated row, a NULL id."""
    base = prose(1)
    near = base.replace(" ", " changed ", 1)
    texts = [None, "", " \n\t ", "one", "one two", LONG, base, base, near, base.upper(), prose(2), prose(3) + "\n" + prose(3)]
    out = [(i, t, 7, "clash", 3, "en" if i % 2 else None, None) for i, t in enumerate(texts)]
    return [*out, out[10], (None, prose(4), None, None, None, None, "s")]


def frame(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
