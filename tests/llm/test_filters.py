"""The filter audit against a plain count, and the quality classifier on texts it hasn't seen.
All documents and labels are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from retailflow.llm import factorisation, queries

DOCUMENTS = "doc_id bigint, text string, source string, n_chars bigint, lang string, row string, part string, score string"
LABELS = "doc_id bigint, quality int, toxic int"


def _write(spark, folder, documents, labels):
    rows = [(key, text, source, None if text is None else len(text), "xx", "r", "p", "s") for key, text, source in documents]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")


def test_filter_interactions(spark, tmp_path):
    rng = random.Random(6)
    say = lambda: " ".join(rng.choice(["one", "Two", "THREE", "%", f"w{rng.random()}", f"v{rng.random()}"][rng.randrange(3) % 6:])
                           for _ in range(rng.choice([5, 60, 90])))
    texts = [say() for _ in range(60)]
    documents = [(i, rng.choice(texts), rng.choice(["a", "a", "b", "", None])) for i in range(150)]
    documents += [(150, None, "a"), (151, "", "a"), (152, " ".join(f"w{i}" for i in range(9000)), "c"), (150, None, "a"), (None, texts[0], "b")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 155, 2)]
    _write(spark, tmp_path, documents, labels)

    first = {}
    for key, text, _ in documents:
        first[text or ""] = min(first.get(text or "", 10**9), 10**9 if key is None else key)
    quality, toxic = {k: q for k, q, _ in labels}, {k: t for k, _, t in labels}

    def fails(key, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": first[text] < (10**9 if key is None else key)}.items() if failed}

    rows = [(source or "", key, fails(key, text or "")) for key, text, source in documents]
    expected, of_filter = {}, {}
    for part in {row[0] for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[2]]
                left = [row for row in left if name not in row[2]]
                failing = [row for row in rows if row[0] == part and name in row[2]]
                of_filter[part, name] = of_filter.get((part, name), 0) + len(gone)
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(len(r[2]) == 1 for r in failing),
                                               sum(quality.get(r[1]) == 1 for r in gone), sum(toxic.get(r[1]) == 1 for r in gone))
    expected = {(part, order, step): (*counts, of_filter[part, order[step - 1]]) for (part, order, step), counts in expected.items()}
    found = queries.filter_interactions(spark, str(tmp_path)).collect()
    assert len(found) == len(expected) and {tuple(row[:3]): tuple(row[3:]) for row in found} == expected


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    machine = factorisation.Machine(0.5, rng.normal(size=30), rng.normal(size=(30, 4)))
    at, values = np.array([3, 7, 20, 5, 6]), rng.normal(size=5)
    pairs = lambda part: sum(machine.vectors[at[i]] @ machine.vectors[at[j]] * values[i] * values[j] for i in part for j in part if i < j)
    expected = [0.5 + (machine.weights[at[part]] * values[part]).sum() + pairs(part) for part in ([0, 1, 2], [3, 4])]
    assert np.allclose(machine.margins(at, values, np.array([0, 3]))[0], expected)


def test_words_of_blocks(monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(factorisation, "BLOCK", 7)
    for _ in range(2000):
        data = "".join(rng.choice("ab  \n") for _ in range(rng.randrange(60))).encode() + b"c" * rng.choice([0, 0, 40]) + b" d"
        assert [word for words in factorisation._words(data) for word in words] == data.split()


def test_quality_scores(spark, tmp_path):
    """Good texts are sentences; bad ones are shouted, full of symbols or say the same all the time."""
    rng, texts = random.Random(8), []
    say = lambda n: " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice(['', 'en', 'o'])}" for _ in range(n))
    for i in range(900):
        text = ". ".join(say(rng.randint(4, 12)).capitalize() for _ in range(rng.randint(2, 20)))
        if i % 3 == 0:
            text = rng.choice([text.upper(), text.replace(" ", "%% "), (say(3) + " ") * 40])
        texts.append((i, text, f"s{i % 3}"))
    texts += [(900, None, None), (901, "", "a"), (902, "long " * 300_000, "a"), (None, texts[0][1], "a"), texts[5]]
    _write(spark, tmp_path, texts, [(i, int(i % 3 > 0), 0) for i in range(900)] + [(900, None, 0), (901, 0, 1)])
    found = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert len(found) == len(texts) and found["score"].between(0, 1).all() and ((found["score"] >= 0.5) == found["predicted"]).all()
    unseen = found[found["held_out"] & (found["doc_id"] < 900)]
    assert len(unseen) > 200 and (unseen["predicted"] == (unseen["doc_id"] % 3 > 0)).mean() > 0.95


def test_nothing_to_learn_from(spark, tmp_path):
    _write(spark, tmp_path, [(1, "a text without a label", None)], [])
    assert queries.quality_scores(spark, str(tmp_path)).first()["score"] == 0.5
    assert queries.filter_interactions(spark, str(tmp_path)).count() == 600
