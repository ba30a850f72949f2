"""Text operators against brute-force versions, on small made-up documents."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailflow.llm import mixing, near_text, packing, quality, repeats, secret_scan
from retailflow.llm.columns import words
from pyspark.sql import functions as F

DDL = "doc_id bigint, text string, source string, document string, row string"
WORDS = "the cat sat on a mat and then it went to see what was in that box with red paint".split()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: ordinary, copied, nearly copied, junk, secret-bearing, long, blank and NULL ones."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(WORDS) + rng.choice(("", "", "s", "ly", "er")) for _ in range(n))
    texts = [say(rng.randint(1, 120)) for _ in range(40)]
    base = say(100).split()
    for i in range(12):
        copy = list(base)
        for at in rng.sample(range(100), i):
            copy[at] = f"x{i}y{at}"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, "", "  \n\t ", "one", "One", "la " * 300, say(30) + "\n" + say(30), "é" * 150 + base[0],
              "password = hunter22 token: abc secret=token: abcdefgh", "AKIA" + "B2" * 9 + " " + "0f" * 15 + " ü TOKEN='Zz9-Zz9'",
              "### $$$ %%% &&& *** ||| ### $$$ %%% &&& *** |||", say(6000)]
    table = [(i, text, f"s{i % 4}" if i % 9 else None, "clash", "clash") for i, text in enumerate(texts)]
    return [*table, table[3], (None, "a row without a key and with few words", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, DDL).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DDL)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(documents, nothing):
    def expected(text):
        found, windows = _words(text), {}
        for i in range(len(found) - 4):
            windows.setdefault(tuple(found[i:i + 5]), []).append(i)
        inside = {i + d for at in windows.values() if len(at) > 1 for i in at for d in range(5)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    for row in quality.judge(documents).select("document.text", "counts.*", "base_failed", "kept").collect():
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == expected(row.text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.keep_good(nothing).count() == 0


def test_mix_meets_targets(documents, nothing):
    mixed = mixing.mix(documents, F.size(words(F.col("text"))), block=16)
    found = mixed.select("document.source", "size", "source_size", "target", "taken").toPandas()
    assert len(found) == documents.count() and (found["taken"] <= 2 * found["size"]).all()
    for _, group in found.groupby("source", dropna=False):
        assert group["size"].sum() == group["source_size"].iloc[0]
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 1
    assert abs(found.drop_duplicates("source")["target"].sum() - 1.5 * found["size"].sum()) < 1e-6
    copies = mixing.mixed_documents(documents, block=16)
    assert copies.columns == documents.columns
    assert copies.agg(F.sum(F.size(words(F.col("text"))))).first()[0] == found["taken"].sum()
    assert mixing.mix(nothing, F.size(words(F.col("text")))).count() == 0


def test_near_duplicates(documents, nothing, rows):
    def shingles(text):
        found = [w.lower() for w in _words(text)]
        return {tuple(found[i:i + 2]) for i in range(max(1, len(found) - 1))} if found else set()

    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = near_text.near_duplicates(documents, shingle=2).where("doc_id is not null").collect()
    assert {row.doc_id: (row.n_shingles, row.component) for row in found} == {k: (len(s), root(k)) for k, s in sets.items()}
    assert near_text.drop_near_duplicates(documents).columns == documents.columns
    assert near_text.near_duplicates(nothing).count() == 0


def test_edited_copies_of_one_text(spark):
    """Made-up copies that are each near the original, which stands in their middle, and not near each other."""
    rng = random.Random(1)
    original = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [list(original) for _ in range(2001)]
    for copy in texts[:1000] + texts[1001:]:
        for at in rng.sample(range(300), 15):
            copy[at] = f"x{rng.randrange(10**9)}"
    table = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id bigint, text string")
    assert [row.doc_id for row in near_text.near_duplicates(table, shingle=2).where("kept").collect()] == [0]


def test_crowded_texts_without_hub(spark):
    """Made-up pairs of near copies among many texts that share most, but not enough, with all others."""
    rng = random.Random(2)
    common, texts = [f"w{i}" for i in range(300)], []
    for _ in range(150):
        text = list(common)
        for at in rng.sample(range(300), 24):
            text[at] = f"x{rng.randrange(10**9)}"
        other = list(text)
        for at in rng.sample(range(300), 14):
            other[at] = f"y{rng.randrange(10**9)}"
        texts += [text, other]
    order = rng.sample(range(300), 300)
    sets = [near_text.shingles(" ".join(texts[i]), 2) for i in order]
    table = spark.createDataFrame([(i, " ".join(texts[at])) for i, at in enumerate(order)], "row bigint, text string")
    crowded = table.selectExpr("1L as bucket", "row", "row as hub")
    alone = table.selectExpr("row as node", "row as component")
    found = {(r.a, r.b) for r in near_text.apart(crowded, alone, table, 2, 80).collect()}
    wanted = {(a, b) for a in range(300) for b in range(a)
              if 100 * (both := len(np.intersect1d(sets[a], sets[b]))) >= 80 * (len(sets[a]) + len(sets[b]) - both)}
    assert len(wanted) > 50 and wanted <= found and len(found) < 300 * 299 // 2


@pytest.mark.parametrize("together", [repeats.PHRASES, 1])
def test_repeated_passages(documents, nothing, rows, together, monkeypatch):
    """Every byte against a plain search, with the phrases of a trigger in one task and dealt out by string."""
    monkeypatch.setattr(repeats, "PHRASES", together)
    seen, expected = set(), []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 49):
            if body[i:i + 50] in seen:
                gone[i:i + 50] = b"\1" * 50
            seen.add(body[i:i + 50])
        spans = sum(cut > before for before, cut in zip(b"\0" + gone, gone))
        expected.append((key is None, key or 0, bytes(b for b, cut in zip(body, gone) if not cut), sum(gone), spans))
    found = repeats.remove_repeats(documents, length=50).select("document.doc_id", "kept", "n_removed", "n_spans").collect()
    assert sorted((r[0] is None, r[0] or 0, bytes(r[1]), r[2], r[3]) for r in found) == sorted(expected)
    assert repeats.remove_repeats(nothing).count() == 0


def test_secrets(documents, nothing):
    def expected(text):
        assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))

    found = secret_scan.scan(documents).select("document.text", secret_scan.listed(["assign", "access", "hex"]).alias("spans"))
    assert all(row.spans == expected(row.text or "") for row in found.collect())
    assert sum(row.spans != "" for row in found.collect()) == 2
    masked = secret_scan.mask_secrets(documents)
    assert masked.columns == documents.columns and not any(expected(row.text or "") for row in masked.collect())
    assert secret_scan.scan(nothing).count() == 0


def test_private_keys_are_masked_whole(spark):
    """Made-up keys: complete, without an end, and two in one text."""
    key = lambda body, end="-----END RSA PRIVATE KEY-----": f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n{end}"
    gone = "<removed private_key>"
    cases = [(f"a {key('S0meB4se+64/x')} b", f"a {gone} b"), (f"a {key('S0meB4se+64/x', '')}", f"a {gone}"),
             (f"{key('S0me' * 40000)}-{key('B4se')}.", f"{gone}-{gone}."), ("-----BEGIN CERTIFICATE-----\nS0me", None)]
    masked = secret_scan.mask_secrets(spark.createDataFrame(cases, "text string, expected string")).collect()
    assert [row.text for row in masked] == [text if expected is None else expected for text, expected in cases]


def test_mandatory_trigrams():
    assert secret_scan.mandatory_trigrams("AKIA[A-Z]{4,}") == [[{"aki", "kia"}]]
    assert secret_scan.mandatory_trigrams("[0-9a-f]{24,}") == []
    assert secret_scan.mandatory_trigrams("(?:one|three)x*") == [[{"one"}, {"thr", "hre", "ree"}]]


def test_packing(documents, nothing, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    packed = packing.pack(documents.select("doc_id", "text"), file, length=64).select("document.doc_id", "*").toPandas()
    assert packed["length"].sum() == sum(len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1 for row in rows)
    filled = 0
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"].to_numpy() == np.cumsum(sequence["length"]) - sequence["length"]).all()
        assert sequence["length"].sum() <= 64
        filled += 1
    assert filled <= 1.02 * packed["length"].sum() / 64 + 1
    assert packing.pack(nothing.select("doc_id", "text"), file).count() == 0


def test_token_ids():
    """Made-up texts: special tokens, blanks of all kinds, and a very long run of blanks."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, ids, rng = Tokenizer.from_file(file), packing.Ids(file), random.Random(11)
    parts = ["<|endoftext|>", " ", "  ", "\n", "\t ", "\xa0", "\u2003", "\x1c", "\x85", "it's", "'ll", "don", "42", "\u0663", "é", "e\u0301", "語", "...", "_", "🙂", "\0", "\r\n", "'", "'S", "ʼs", "\u200b", "½", "x" * 300]
    texts = ["a <|endoftext|> b", "", "a" + " " * 1_100_000 + "b", "ab" * 200_000, *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(5000))]
    for text in texts:
        assert np.frombuffer(ids.of(text), dtype=np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids.of(texts[0]), dtype=np.uint32).tolist() == [64, 220, 50256, 275]


def test_plan_uses_every_length_once():
    rng = random.Random(5)
    counts = {size: rng.randint(1, 50) for size in rng.sample(range(1, 101), 60)}
    used = dict.fromkeys(counts, 0)
    for sizes, times in packing.plan(counts, 100):
        assert sum(sizes) <= 100
        for size in sizes:
            used[size] += times
    assert used == counts
