"""Document operators against brute force on small, partly odd rows that are
made up here: null and empty texts, repeated rows, null ids, clashing columns."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinlake.llm import common, fuzzy_lines, mixing, ngram_join, packing, pseudonyms, quality_ledger, token_files, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    return " ".join(random.Random(seed).choices([a + b for a in "kmnprst" for b in ("a", "e", "io", "u")], k=n))


def near(text, at, word="CHANGED"):
    parts = text.split(" ")
    parts[at] = word
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    base = words(120, 1)
    return {
        0: base, 1: base, 2: near(base, 60), 3: near(near(base, 60), 20), 4: base.upper(), 5: None, 6: "", 7: " \n\t", 8: "one two", 9: "ONE  two",
        10: words(3000, 2), 11: "tab\tand\x1fodd space", 12: words(40, 3) + "\n" + base, 13: "a b a b a b a b", 14: "don't  stop <|endoftext|> 12½ — ünï 東京 ",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names operators could use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR isn't set")
    return tokens.tokenizer_file()


def test_encoder_gives_the_tokenizers_ids(definition, texts):
    encoder = tokens.Encoder(definition)
    plain = "".join(map(chr, [*range(32, 127), *range(0xA1, 0x250), *range(0x400, 0x530), *range(0x2010, 0x2028)]))
    samples = [*texts.values(), plain, " ".join(plain), "a  b", "a \n b", "  ", " x\n\n  y ", "it's 'll we've\r\n"]
    for text in samples:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_loses_no_token_and_little_space(spark, docs, empty, texts, definition):
    encoder = tokens.Encoder(definition)
    twice = docs.union(docs.where("doc_id = 10"))
    rows = packing.pack_documents(twice.coalesce(1), definition, length=256).collect()
    whole = {i: encoder.encode(t) + bytes(4) for i, t in texts.items()}
    for r in rows:
        assert r.ids == whole[r.doc_id][4 * r.start : 4 * (r.start + r.length)] and r.doc_tokens == len(whole[r.doc_id]) // 4
    assert sum(r.length for r in rows) == (sum(map(len, whole.values())) + len(whole[10])) // 4
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) == 256 and sum(f < 256 for f in fill.values()) <= 1
    assert packing.pack_documents(empty, definition).count() == 0


def test_packing_level_has_the_least_sum_of_squares():
    windows = packing.Windows(16, 0)
    rng = np.random.default_rng(0)
    for _ in range(300):
        windows.counts[1:16] = rng.integers(0, 4, 15)
        size = int(rng.integers(1, 16))

        def squares(level):
            after = windows.counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return (after[1:16] ** 2).sum()

        allowed = [h for h in range(17 - size) if h == 0 or windows.counts[h]]
        assert squares(windows.level(size)) == min(map(squares, allowed))


def test_elias_fano_selects_every_number():
    rng = np.random.default_rng(1)
    for values in ([5], [0, 0, 0], [-(2**62), 0, 2**62], np.sort(rng.integers(-(10**12), 10**12, 1000)), np.arange(500) // 7):
        values = np.array(values, dtype=np.int64)
        code = token_files.EliasFano.encode(values)
        assert code.all().tolist() == values.tolist() == [code[i] for i in range(len(values))]
    gaps = np.cumsum(rng.integers(1, 1000, 10_000))
    code = token_files.EliasFano.encode(gaps)
    assert len(code.low) + len(code.high) + len(code.select) < 12 * len(gaps) / 8 + 64
    assert token_files.EliasFano.encode(gaps[:0]).all().tolist() == []


def test_token_files_round_trip(spark, docs, empty, texts, definition, scratch):
    rows = docs.union(docs.where("doc_id = 0")).union(docs.where("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    token_files.write_token_files(rows, f"{scratch}/tokens", definition)
    got = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 0, *range(15)]
    encoder, start = tokens.Encoder(definition), 0
    for r in got:
        ids = encoder.encode(texts[8 if r.doc_id is None else r.doc_id]) + bytes(4)
        assert (bytes(r.ids), r.start, r.n_tokens) == (ids, start, len(ids) // 4)
        start += r.n_tokens
    token_files.write_token_files(empty, f"{scratch}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def brute_groups(texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_match_brute_force(spark, docs, empty, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == brute_groups(texts)
    assert ngram_join.similar_documents(empty).count() == 0
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_groups(texts).items() if i == c}


def test_chains_and_large_groups_link_fully(spark):
    """Copies drift apart word by word, so the ends of a chain aren't similar;
    and a crowd of variants of one text has pairs on both sides of the limit."""
    rng = random.Random(5)
    chain, crowd = [words(60, 10)], words(60, 11)
    for k in range(12):
        chain.append(near(chain[-1], 4 * k + 3, f"new{k}"))
    texts = dict(enumerate(chain + [near(near(crowd, rng.randrange(60), f"x{k}"), rng.randrange(60), f"y{k}") for k in range(60)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == brute_groups(texts)


def test_components_of_a_long_path(spark):
    path = spark.range(1, 40).selectExpr("id as a", "id + 1 as b")
    got = {r.id: r.component for r in common.connected_components(path).collect()}
    assert got == {i: 1 for i in range(2, 41)}
    assert common.connected_components(path.where("a < 0")).count() == 0


def test_repeated_lines_leave_once(spark):
    line = words(20, 20)
    texts = {
        1: f"{line}\nshort line\n{words(12, 21)}", 2: f"Short line\n--\n{line}\nPage 1", 8: "short line\nPage 2\n--\nshort line", 3: f"{near(line, 10)}\n{words(15, 22)}",
        4: line.upper() + "!", 5: None, 6: "", 7: f"{words(9, 23)}\n{line}\n{line}",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, lines int").withColumn("_lines", F.lit(1)).withColumn("row", F.lit(2))
    result = fuzzy_lines.remove_repeated_lines(docs)
    got = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == docs.columns
    assert got == {1: texts[1], 2: "Short line\n--\nPage 1", 8: "Page 2\n--", 3: words(15, 22), 4: "", 5: None, 6: "", 7: words(9, 23)}
    assert fuzzy_lines.remove_repeated_lines(docs.where("doc_id < 0")).count() == 0


def edit_similarity(a, b):
    """1 - edit distance / longer length, by the textbook."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
        row = new
    return 1 - row[-1] / max(len(a), len(b))


def test_quality_measurements_and_ablation(spark, docs, empty, texts):
    rows = quality_ledger.ledger(docs)
    for r in rows.collect():
        text = texts[r.doc_id] or ""
        w = WORD.findall(text)
        grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)} if len(w) < 500 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_lines, r.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
        assert covered is None or r.n_repeat_words == len(covered)
    effect = {r.rule: r for r in quality_ledger.ablation(rows, "base").collect()}
    assert effect["few_words"]["fails"] == 8 and effect["repeated_words"]["fails_only_this"] == 0
    assert quality_ledger.ledger(empty).count() == 0


def test_pseudonyms_keep_format_and_links_and_come_back(spark):
    # Made-up personal data: a mail address, phone, card, IP address, date and key.
    card, key = "4532015112830366", "AKIA" + "ABCDEFGH12345678"
    text = f"Write to jo.doe7@mail.example.com or +1 (456) 555-2186, card {card}, from 10.20.30.40 on 1984-02-29, {key}."
    plain = "Version 1.2.3.4444 of 2021-13-45 costs 1234567890123456, or 12 34."
    docs = spark.createDataFrame([(1, text), (2, f"again {card}"), (3, plain), (4, None), (5, "")], "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "secret")
    got = {r.doc_id: r.text for r in hidden.collect()}
    for value in ("jo.doe7", "555-2186", card, "10.20.30.40", "1984-02-29", key):
        assert value not in got[1]
    form = r"Write to [a-z]{2}\.[a-z]{3}\d@mail\.example\.com or \+1 \(\d{3}\) \d{3}-\d{4}, card (\d{16}), from [\d.]+ on \d{4}-\d\d-\d\d, AKIA[A-Z]{8}\d{8}\."
    assert got[2] == "again " + re.fullmatch(form, got[1])[1]
    assert (got[3], got[4], got[5]) == (plain, None, "")
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymize(hidden, "secret", back=True).collect()} == {1: text, 2: f"again {card}", 3: plain, 4: None, 5: ""}


def test_a_value_has_one_pseudonym_however_it_is_written(spark):
    # Made-up numbers with valid check digits.
    same = [
        ["4532015112830366", "4532 0151 1283 0366", "4532-0151-1283-0366"],
        ["+1 (456) 555-2186", "456-555-2186", "(456) 555-2186", "456.555.2186", "+14565552186"],
        ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    ]
    texts = [f"see {value} PAID" for values in same for value in values] + ["see GB83 WEST 1234 5698 7654 32 PAID"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    hidden = pseudonyms.pseudonymize(docs, "secret").orderBy("doc_id")
    got = [r.text for r in hidden.collect()]
    assert got[-1] == texts[-1]  # its check digits are wrong
    at = 0
    for values in same:
        found = got[at : at + len(values)]
        bare = {re.sub(r"[^0-9A-Z]", "", t.removesuffix(" PAID"))[-10:] for t in found}
        assert len(bare) == 1 and not set(found) & set(texts)
        assert [re.sub(r"[0-9A-Z]", "0", t) for t in found] == [re.sub(r"[0-9A-Z]", "0", t) for t in texts[at : at + len(values)]]
        at += len(values)
    account = re.sub("[^0-9A-Z]", "", got[8][4:-5])
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "secret", back=True).orderBy("doc_id").collect()] == texts


def test_mix_meets_targets(spark, docs, empty, texts):
    rows = mixing.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert rows == mixing.mix_sources(docs.repartition(5)).collect()
    assert mixing.mix_sources(empty).count() == 0
    whole = mixing.mixed_documents(docs)
    assert whole.columns == docs.columns and 0 < whole.count() <= 2 * len(texts)


@pytest.fixture(scope="module")
def edited_lines():
    """Lines of 9 to 80 words, each with a copy of up to a tenth and one more edits."""
    rng, lines = random.Random(8), []
    for k in range(150):
        line = words(rng.choice((9, 10, 11, 19, 20, 29, 30, 50, 80)), 100 + k).split()
        copy = list(line)
        for _ in range(rng.randint(1, len(line) // 10 + 1)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = [f"x{rng.choice('abcdefgh')}"] * rng.randint(0, 1)
        lines += [" ".join(line), " ".join(copy)]
    return lines


def similar_pairs(lines):
    codes = [x.split() for x in lines]
    return [(i, j) for j in range(len(lines)) for i in range(j) if abs(len(codes[i]) - len(codes[j])) < 9 and edit_similarity(codes[i], codes[j]) >= fuzzy_lines.SIMILAR - 1e-9]


def test_all_similar_lines_leave(spark, edited_lines):
    group = list(range(len(edited_lines)))
    pairs = similar_pairs(edited_lines)
    for i, j in pairs:
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert len(pairs) > 50
    docs = spark.createDataFrame(list(enumerate(edited_lines)), "doc_id long, text string").repartition(3)
    got = {r.doc_id for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert got == {i for i, g in enumerate(group) if g != i}


def test_close_parities_miss_no_similar_line(spark, edited_lines, monkeypatch):
    docs = pa.record_batch({"doc_id": range(len(edited_lines)), "text": edited_lines})
    table = pa.Table.from_batches(fuzzy_lines._lines(iter([docs])))
    lines = spark.createDataFrame(table.to_pandas()).repartition(3)
    common = fuzzy_lines.commonness(lines)
    got = {r.parity for r in fuzzy_lines.close_parities(lines, common).collect()}
    parity = table["parity"].to_pylist()
    assert {parity[i] for pair in similar_pairs(edited_lines) for i in pair} <= got
    assert len(got) < len(set(parity))
    assert fuzzy_lines.close_parities(lines.where("parity is null"), common).count() == 0
    monkeypatch.setattr(fuzzy_lines, "CROWD", 8)
    crowd = np.array([(20, 1, 2**k - 1) for k in range(0, 60, 6)] + [(20, 2, 0), (20, 2, 2**60 - 1)], fuzzy_lines._PAIR)
    assert fuzzy_lines.close_to_another(crowd).tolist() == [True] * 10 + [False] * 2


def test_similar_lines_are_those_of_few_edits():
    rng, left, right = np.random.default_rng(6), [], []
    for k in range(2000):
        a = rng.integers(0, 3, rng.integers(9, 45)).tolist() * (1 + 4 * (k % 200 == 0))
        b = list(a)
        for _ in range(rng.integers(0, 6)):
            at = int(rng.integers(0, len(b)))
            b[at : at + int(rng.integers(0, 2))] = rng.integers(0, 3, rng.integers(0, 2)).tolist()
        left.append(a)
        right.append(b)
    expected = [edit_similarity(a, b) >= fuzzy_lines.SIMILAR - 1e-9 for a, b in zip(left, right)]
    got = fuzzy_lines.similar_lines(*([np.array(x, "<u4").tobytes() for x in side] for side in (left, right)))
    assert got.tolist() == expected and 300 < sum(expected) < 1700
    assert fuzzy_lines.similar_lines([], []).tolist() == []


def test_lines_whose_words_share_16_bits_of_their_codes_stay(spark):
    """Two of ten words are replaced, one by a word whose short code is the same."""
    codes = {}
    for k in range(100_000):
        word = f"w{k}"
        other = codes.setdefault(int(common.word_hashes([word.encode()])[0]) & 0xFFFF, word)
        if other != word:
            break
    line = words(8, 31)
    docs = spark.createDataFrame([(1, f"{line} {word} last"), (2, f"{line} {other} end")], "doc_id long, text string")
    assert fuzzy_lines.repeated_lines(docs).count() == 0


def test_commonness_counts_every_line(spark):
    codes = [np.array([word] * times, "<u4").tobytes() for word, times in ((7, 1), (8, 3), (7, 2))]
    lines = spark.createDataFrame([(key, bytearray(words)) for key, words in enumerate(codes, 1)], "key long, words binary")
    common = fuzzy_lines.commonness(lines)
    assert common[7] == common[8] == 1024 and common.sum() == 2048


def test_long_lines_meet_only_if_they_are_similar():
    rng, common_words = np.random.default_rng(5), np.zeros(1 << 16, np.uint64)
    for n in (*range(176, 226, 3), 400, 1500):
        line = rng.integers(0, 60, n).tolist()
        copy, edits = list(line), int(fuzzy_lines.allowed_edits(n))
        for at in np.linspace(0, n - 1, edits).astype(int)[::-1].tolist():
            copy[at : at + int(rng.integers(0, 2))] = [99] * int(rng.integers(0, 2))
        other = rng.integers(0, 60, n).tolist() if n >= 230 else rng.permutation(n).tolist()
        codes = [np.array(x, "<u4").tobytes() for x in (line, copy, other)]
        found, pairs = fuzzy_lines.rare_pairs(codes, common_words)
        own = [set(pairs[found == k].tolist()) for k in range(3)]
        assert own[0] & own[1]
        assert n < 230 or not own[0] & own[2]
        sketch = fuzzy_lines.sketches(codes).view(np.uint64)
        assert np.bitwise_count(sketch[0] ^ sketch[1]).sum() <= 2 * edits


def test_repeated_words_show_in_sketches():
    twice = [np.array(2 * list(range(k, k + 40)), "<u4").tobytes() for k in (0, 100)]
    sketch = fuzzy_lines.sketches(twice).view(np.uint64)
    assert np.bitwise_count(sketch[0] ^ sketch[1]).sum() > 40


def test_the_pattern_of_many_versions_ranks_first(spark):
    """Made-up versions of one line; changed places hold words that are common elsewhere."""
    rng = np.random.default_rng(9)
    pattern, versions = np.arange(60), []
    for _ in range(200):
        line = pattern.copy()
        line[rng.choice(60, rng.integers(1, 5), replace=False)] = rng.integers(0, 60)
        versions.append(line)
    codes = [x.astype("<u4").tobytes() for x in (pattern, *versions)]
    lines = spark.createDataFrame([(bytearray(x),) for x in codes], "words binary").repartition(3)
    common = fuzzy_lines.run_commonness(lines)
    batch = pa.record_batch({"words": codes, "key": range(len(codes)), "n_words": [60] * len(codes)})
    blocks = pa.Table.from_batches(fuzzy_lines._blocks(iter([batch]), common)).to_pandas()
    rank = blocks.groupby("key")["rank"].first()
    assert rank[0] > rank[1:].max()
    size = blocks.groupby("block")["key"].transform("size")
    changed = np.array([(x != pattern).sum() for x in versions])
    assert size[blocks["key"] == 1 + changed.argmax()].median() < 20 < size[blocks["key"] == 0].median()


def test_words_of_all_lines_are_not_stored(spark, monkeypatch):
    tables = {}

    def stored(df, name):
        tables[name] = df.columns
        return common.stored(df, name)

    monkeypatch.setattr(fuzzy_lines, "stored", stored)
    docs = spark.createDataFrame([(1, words(12, 1)), (2, words(12, 1)), (3, words(12, 2))], "doc_id long, text string")
    assert [(r.doc_id, r.lines) for r in fuzzy_lines.repeated_lines(docs).collect()] == [(2, [0])]
    assert tables["lines"] == ["doc_id", "line", "key"]
