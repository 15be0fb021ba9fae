"""The corpus pipeline stage by stage, on documents and labels that are made up
here: insults, copies, repeated lines, null, empty and very long texts."""

import os
import random

import pytest

import corpus_pipeline as pipeline

SYLLABLES = [a + b for a in "kmnprst" for b in ("a", "e", "io", "u")]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(SYLLABLES) + rng.choice(SYLLABLES) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    texts = {i: prose(40, i) for i in range(200)}
    toxic = set(range(0, 200, 5))
    for i in toxic:
        texts[i] += " you " + random.Random(i).choice(["blorgish", "fnarkle"])
    shared = prose(12, 900)
    texts |= {300: prose(30, 901) + "\n" + shared, 301: shared + "\n" + prose(30, 902)}
    texts |= {310: prose(60, 903), 312: None, 313: "", 314: " \n", 315: prose(20_000, 904)}
    texts[311] = texts[310] + " more"
    return texts, toxic


def _store(spark, folder, texts, toxic):
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 11 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def _stages(spark, folder):
    """What each stage returns, as ``run`` chains them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, out = docs.columns, {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, folder), "stage")
        assert name == "pack" or docs.columns == columns
        out[name] = docs
    return out


def test_each_stage_drops_what_it_should_and_nothing_else(spark, scratch, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    texts, toxic = documents
    _store(spark, scratch, texts, toxic)
    got = _stages(spark, scratch)
    rows = {name: [r.asDict() for r in df.collect()] for name, df in got.items()}
    clean = set(texts) - toxic
    assert sorted(r["doc_id"] for r in rows["toxicity"]) == sorted(clean)

    lines = {r["doc_id"]: r["text"] for r in rows["line dedup"]}
    shared = texts[301].split("\n")[0]
    assert sum(shared in (t or "") for t in lines.values()) == 1
    # Of 310 and 311 one may lose its only line; all other texts stay as they are.
    assert all(lines[i] == texts[i] for i in clean if i < 200 or i == 315)

    kept = {r["doc_id"] for r in rows["near duplicates"]}
    assert kept <= set(lines) and {i for i in clean if i < 200} | {300, 301, 315} <= kept
    assert sum("more" in (r["text"] or "") or r["text"] == texts[310] for r in rows["near duplicates"]) == 1

    mixed = [r["doc_id"] for r in rows["mix sources"]]
    assert set(mixed) <= kept and max(map(mixed.count, set(mixed))) <= 2
    # Every mixed document with a token is packed whole.
    packed = {}
    for r in rows["pack"]:
        packed[r["doc_id"]] = packed.get(r["doc_id"], 0) + r["length"]
    assert set(packed) == set(mixed)
    tokens = {r["doc_id"]: r["doc_tokens"] for r in rows["pack"]}
    assert all(n == tokens[i] * mixed.count(i) for i, n in packed.items())


def test_an_empty_table_gives_an_empty_result(spark, scratch, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    _store(spark, scratch, {}, set())
    assert pipeline.run(spark, scratch).count() == 0
