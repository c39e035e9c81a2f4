"""Made-up documents with copies, shared passages, repetition and odd texts."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + [".\n", "  ", "\t"]) for _ in range(n))
    passages = [prose(60) for _ in range(4)]
    lines = ["A line that Many documents share", "  a line that many documents SHARE\t", "Été: une ligne PARTAGÉE ici", "short"]
    found: dict[int, str | None] = {}
    for i in range(120):
        text = prose(rng.randint(1, 160))
        if i % 4 == 0:
            text += rng.choice(passages) + prose(20)
        if i % 3 == 0:
            text += "\n" + rng.choice(lines) + "\n" + prose(5)
        found[i] = text
    for i in range(120, 150):  # copies, some with a word more
        found[i] = found[rng.randint(0, 3)] + ("" if i % 2 else " " + rng.choice(words))
    odd = [None, "", " ", "\n\n", "x", "a" * 700, "ab " * 300, "\x0b\x0c y \r\n", "😀" * 60, passages[0] * 3, "\x00" * 150]
    return found | dict(enumerate(odd, 150))
