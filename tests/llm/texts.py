"""Small documents made up for the tests, odd rows among them."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents() -> list[tuple]:
    rng = random.Random(5)
    base = [prose(rng, rng.randrange(20, 300)) for _ in range(25)]
    texts = base + base[:6] + [b.replace(" ", "  ", 3) + "\n" for b in base[:3]] + [
        None, "", " \t\n", "one", "Two Words", "ÉCOLE école x", prose(rng, 12000), "\n".join([base[3][:80]] * 40)]
    return [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
