"""Made-up documents for the tests: families of copies and odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, mix string, quality string, other_id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def corpus(n_families: int = 12, seed: int = 5) -> list[tuple]:
    """Texts with edited copies (one family is large), ties, nulls, repeated
    rows, a long text, and columns whose names operators might add."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    texts = []
    for family in range(n_families):
        base = rng.choices(vocabulary, k=rng.randint(3, 90))
        for _ in range(60 if family == 0 else rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    texts += [None, None, "", " \t\n", "one", "ONE", "one two", "a b c", "A b\x0bC", " ", "😀 ok 😀", " ".join(rng.choices(vocabulary, k=30_000))]
    rows = [(i, text, rng.choice(["x", "y", None]), rng.choice(["hot", "hot", "b", None]), "m", "q", 7) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (5, "another text for a used id", "x", "b", "m", "q", 7), (None, "no id at all here", "x", "b", "m", "q", 7)]
