import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinlake.llm import collocations as C


def _by_hand(rows, least, longest=5, top=2000):
    """The same result from plain counts of all phrases."""
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        found = []
        for p, a in often.items():
            inside = (q for q, b in often.items() if len(q) > len(p) and b == a)
            if any(q[i : i + len(p)] == p for q in inside for i in range(len(q) - len(p) + 1)):
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, a repeated passage, and odd rows."""
    pick = random.Random(3)
    words = ["the", "The", "of", "and", "river", "Ä", "new", "york", "city", "a" * 300, "x=1", " ", "\x1c"]
    texts = [" ".join(pick.choices(words, k=pick.randrange(40))) for _ in range(80)]
    texts = [t.replace(" of ", pick.choice([" of ", ", of ", "\tof  ", "\nof "])) for t in texts]
    rows = [(pick.choice(["en", "de", None, "und"]), t) for t in texts]
    rows += [("en", "new york city hall. New York!")] * 6 + [("en", "a a a a a a")] * 3
    return rows + [("en", None), ("en", ""), (None, None), ("fr", " \n.,"), ("en", "new york " * 2000)]


@pytest.mark.parametrize("ranked", [C.RANKED, 6, 0])
def test_equals_plain_counts(spark, rows, ranked):
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = C.collocations(docs, least=4, ranked=ranked).collect()
    assert sorted(map(tuple, got)) == _by_hand(rows, 4)


def test_top_is_cut_per_language_and_empty_tables_work(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, C.collocations(docs, least=4, longest=3, top=2).collect())) == _by_hand(rows, 4, 3, 2)
    assert C.collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("dense", [1, 10**9])
def test_tiles_and_sorting_count_alike(dense):
    ids = np.random.default_rng(1).geometric(0.001, 20_000).astype(np.uint64) - np.uint64(1)
    ids[::97] = C._TOP + np.uint64(5)
    left, right, n = C.count_pairs(ids, dense)
    pairs = zip(ids[:-1].tolist(), ids[1:].tolist())
    assert dict(zip(zip(left.tolist(), right.tolist()), n.tolist())) == Counter(p for p in pairs if 0 not in p)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(C, "SLICE", 7)
    parts = list(C.words_and_breaks(b"One two three four, five. Six"))
    assert len(parts) > 1
    assert [w for part in parts for w in part if w != b"\xff"] == b"one two three four five six".split()
