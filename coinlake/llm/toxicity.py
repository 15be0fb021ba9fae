"""Toxicity of documents from a learned lexicon, misspellings and context.

Terms are word stems that mark toxic documents among labelled ones. A word
matches if it starts with a term or is one edit away from it. Whether the term
is used or quoted follows from the words around it, and a small logistic model
weighs what a document has of each.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000  # labelled documents that the model is fitted on, at most
STEM = range(4, 13)  # lengths of the stems tried
FUZZY = 5  # shortest term that may be misspelled
WINDOW = 60  # characters before and after a term that are its context
MAX_WORDS = 1 << 19  # words a worker remembers
SLICE = 1 << 20  # bytes of a text split at a time

# ASCII letters in lower case, digits and non-ASCII bytes make words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_OPENING, _CLOSING = "\"“„«‹‘", "\"”“»›’"
#: Words before a term that report someone else's words, in four languages.
REPORTING = re.compile(
    r"\b(?:said|says|wrote|writes|called|calls|quot\w+|word|term|sagte|schrieb|nannte|zitat\w*|wort|dit|écrit|appelé|citation|mot|dijo|escribió|llamó|cita|palabra)\b", re.I
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def word_sets(text: str | None) -> Iterator[set[bytes]]:
    """The different words of a text, part by part if it is long."""
    plain, at = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS), 0
    while at < len(plain):
        end = plain.find(b" ", at + SLICE)
        end = len(plain) if end < 0 else end
        yield set(plain[at:end].split())
        at = end


class FuzzyLexicon:
    """A trie of terms that runs as one automaton accepting up to one edit.

    A state is a set of (trie node, edits so far), so it stands for the
    Levenshtein automata of all terms that still fit. States and moves are
    made when first met and kept; most words leave the trie after a few bytes.
    """

    def __init__(self, terms: Iterable[bytes]):
        self.nodes: list[dict[int, int]] = [{}]
        self.ends: dict[int, bytes] = {}
        for term in sorted(terms):
            node = 0
            for c in term:
                if c not in self.nodes[node]:
                    self.nodes[node][c] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][c]
            self.ends[node] = term
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[int, int]] = []
        self.sets: list[frozenset] = []
        self.exact: list[bytes | None] = []
        self.close: list[bytes | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node, edits in list(nodes.items()):
            if edits == 0:  # a letter of the term may be missing
                for child in self.nodes[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = sorted((e, self.ends[n]) for n, e in nodes.items() if n in self.ends)
            self.exact.append(next((t for e, t in ends if e == 0), None))
            self.close.append(next((t for e, t in ends if e == 1 and len(t) >= FUZZY), None))
        return self.states[key]

    def _move(self, state: int, c: int) -> int:
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= 1 and nodes.get(node, 2) > edits:
                nodes[node] = edits

        for node, edits in self.sets[state]:
            for letter, child in self.nodes[node].items():
                reach(child, edits + (letter != c))
            reach(node, edits + 1)  # a letter too many
        self.moves[state][c] = self._state(nodes)
        return self.moves[state][c]

    def match(self, word: bytes) -> tuple[bytes, int] | None:
        """The term that ``word`` starts with (0) or is one edit away from (1)."""
        state, moves = self.start, self.moves
        for c in word:
            state = moves[state].get(c, -1) if c in moves[state] else self._move(state, c)
            if self.exact[state]:
                return self.exact[state], 0
            if not self.sets[state]:
                return None
        return (self.close[state], 1) if self.close[state] else None


@dataclass
class ToxicityModel:
    terms: list[bytes]
    clean: frozenset = frozenset()  # near-terms that clean documents use
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: terms used, terms misspelled, terms quoted (logarithms).

        Holds the words of one part of one text at a time."""
        if not hasattr(self, "_lexicon"):
            self._lexicon, self._seen, self._hits = FuzzyLexicon(self.terms), set(), {}
        out = []
        for text in texts:
            found: set[bytes] = set()
            for words in word_sets(text):
                if len(self._seen) > MAX_WORDS:
                    self._seen.clear()
                new = words - self._seen
                self._seen |= new
                for word in new:
                    if (hit := self._lexicon.match(word)) and word not in self.clean:
                        self._hits[word] = hit[1]
                found |= self._hits.keys() & words
            out.append(self._in_context(text, found) if found else [0, 0, 0])
        return np.log1p(np.array(out, dtype=float).reshape(-1, 3))

    def _in_context(self, text: str, found: set[bytes]) -> list[int]:
        used = misspelled = quoted = 0
        spellings = "|".join(re.escape(w.decode("utf-8", "replace")) for w in sorted(found, key=len, reverse=True))
        for m in re.finditer(rf"(?<![^\W_])(?:{spellings})(?![^\W_])", text, re.I):
            before, after = text[max(0, m.start() - WINDOW) : m.start()], text[m.end() : m.end() + WINDOW]
            if _is_quoted(before, after):
                quoted += 1
            elif self._hits.get(m[0].encode("utf-8", "replace").translate(_WORDS).strip(), 0):
                misspelled += 1
            else:
                used += 1
        return [used, misspelled, quoted]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        x = self.features(texts)
        return 1 / (1 + np.exp(-(x @ self.weights[1:] + self.weights[0])))


def _is_quoted(before: str, after: str) -> bool:
    """Between quotation marks, or told as someone else's word."""
    for opening, closing in zip(_OPENING, _CLOSING):
        inside = before.count(opening) % 2 == 1 if opening == closing else before.rfind(opening) > before.rfind(closing)
        if inside and closing in after:
            return True
    return bool(REPORTING.search(before[-WINDOW // 2 :]))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a task that have each stem, toxic and clean."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update({w[:k] for w in set(words_of(text.as_py())) for k in STEM if len(w) >= k})
    stems = list(counts[1])  # a stem without toxic documents is no term
    yield pa.RecordBatch.from_arrays([pa.array(stems, pa.binary()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts[::-1])], ["stem", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn terms and weights from ``labels`` (``doc_id, toxic``).

    At most ``rows`` labelled documents are used, chosen by a hash of their id.
    Without toxic or without clean ones the model scores every text alike.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)  # small enough to broadcast
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    known = known.where("text is not null")
    counted = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counted.get(1, 0), counted.get(0, 0)
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    if not n_toxic or not n_clean:
        return ToxicityModel([], weights=np.array([math.log(base / (1 - base)), 0, 0, 0]))

    stems = known.mapInArrow(_stem_counts, "stem binary, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = stems.where((F.col("toxic") >= 3) & (F.col("clean") <= 0.05 * F.col("toxic"))).toPandas()
    strong = _closed({bytes(s): t for s, t in zip(stems["stem"], stems["toxic"])})

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(strong & {w[:k] for w in set(words_of(t.as_py())) for k in STEM}) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary()))], ["terms"])

    held = known.where("toxic = 1").select("text").mapInArrow(toxic_terms, "terms array<binary>").toPandas()["terms"]
    terms = _cover([set(map(bytes, x)) for x in held], base)

    # Words that look like misspelled terms but that clean documents use.
    draft = ToxicityModel(terms)

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            words = set().union(*(words_of(t.as_py()) for t in batch.column(0)), set())
            near = [w for w in words if (hit := lexicon.match(w)) and hit[1]]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.binary())], ["word"])

    near = known.where("toxic = 0").select("text").mapInArrow(near_terms, "word binary").distinct().toPandas()["word"]
    draft.clean = frozenset(map(bytes, near))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = draft.features(t.as_py() for t in batch.column(0))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch.column(1)], ["a", "b", "c", "toxic"])

    table = known.mapInArrow(features, "a double, b double, c double, toxic int").toPandas()
    draft.weights = _logistic(table[["a", "b", "c"]].to_numpy(), table["toxic"].to_numpy())
    return ToxicityModel(draft.terms, draft.clean, draft.weights)


def _closed(counts: dict[bytes, int]) -> set[bytes]:
    """Stems that no longer one nearly stands for."""
    longer: dict[bytes, int] = defaultdict(int)
    for stem, n in counts.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    return {s for s, n in counts.items() if longer[s] < 0.8 * n}


def _cover(documents: list[set[bytes]], base: float) -> list[bytes]:
    """Terms that explain the toxic documents, the most telling first.

    Each term counts by the documents that those before it leave, so words of
    a toxic text with many copies don't all become terms. One must explain
    more documents than chance gives the best of all stems.
    """
    where = defaultdict(set)
    for i, found in enumerate(documents):
        for stem in found:
            where[stem].add(i)
    least = max(2, math.log(max(2, len(where))) / -math.log(base) / 2)
    terms = []
    while where:
        stem = max(where, key=lambda s: (len(where[s]), s))
        if len(where[stem]) < least:
            break
        terms.append(stem)
        gone = where.pop(stem)
        where = {s: left for s, d in where.items() if (left := d - gone)}
    return terms


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Newton's method for a logistic regression with a small penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[penalty] * (len(w) - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + np.clip(step, -4, 4)
    return w


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every row; null and empty texts have no
    terms and get the score of such texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(t.as_py() for t in part.column(1)))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``most`` or more; all columns stay."""

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        return pd.Series(model.scores(text), dtype=float)

    return docs.where(score("text") < most)
