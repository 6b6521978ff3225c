"""Toxic passages: the scan against all runs, and accuracy on held-out texts."""

import random

import pytest
from pyspark.sql import functions as F

from docferry.llm import toxicity


def plain_passages(scores):
    """Maximal runs by definition: the best run of the whole, then of what is left of and right of it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    *_, i, j = best
    left, right = plain_passages(scores[:i]), plain_passages(scores[j:])
    return left + [(i, j, best[0])] + [(a + j, b + j, s) for a, b, s in right]


def test_one_scan_finds_all_passages():
    rng = random.Random(1)
    for n in range(200):
        scores = [rng.choice([-7, -3, -2, -1, 1, 2, 4, 5]) + rng.random() for _ in range(n % 25)]
        got = toxicity.passages(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in plain_passages(scores)]
        assert [s for *_, s in got] == pytest.approx([s for *_, s in plain_passages(scores)])


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up prose; toxic texts have a few words with one of two made-up stems."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(800)]
    docs, labels = [], []
    for i in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(5, 150)), int(rng.random() < 0.15)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grobble", "znark"]) + rng.choice(["", "s", "ing", "ed,", "!"]))
        docs.append((i, " ".join(text), "x", i % 2))
        labels.append((i, toxic if i % 50 else None, "clash"))
    odd = [(5000, None, None, None), (5001, "", "x", 0), (5002, "?! 12", "x", 0), (None, "Grobbles! znark. grobble", None, None),
           (5003, "İ" * 40 + " grobble znarks grobbled", None, None), (5004, "word " * 200_000, None, None), docs[0], docs[0]]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, score string, toxic int"),
            spark.createDataFrame(labels + labels[:3] + [(None, 1, "")], "doc_id long, toxic int, text string"))


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    model = toxicity.train(docs.where("doc_id % 3 != 0"), labels)
    got = docs.select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t"))
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    held_out = [(r["t"]["score"] > 0.3, truth[r["doc_id"]]) for r in got.where("doc_id % 3 = 0 and doc_id < 5000").collect()
                if truth[r["doc_id"]] is not None]
    right = sum(found == bool(toxic) for found, toxic in held_out)
    assert right >= 0.97 * len(held_out)
    odd = {r["doc_id"]: r for r in got.where("doc_id >= 5000 or doc_id is null").collect()}
    assert odd[None]["t"]["score"] > 0.5 and odd[5003]["t"]["score"] > 0.5
    assert all(odd[i]["t"]["score"] < 0.3 and not odd[i]["t"]["passages"] for i in (5000, 5001, 5002, 5004))
    start, end, _ = odd[None]["t"]["passages"][0]
    assert odd[None]["text"][start:end] == "Grobbles! znark. grobble"


def test_one_kind_of_labels_gives_its_share(tables):
    docs, labels = tables
    for known in (labels.where("toxic = 0"), labels.limit(0)):
        model = toxicity.train(docs, known)
        assert len({r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)["score"]).collect()}) == 1
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), model)["score"]).count() == 0


def test_a_copied_passage_counts_once():
    words = "one two three".split()
    assert toxicity._contexts(words * 5)["two "].bit_count() == 1
    assert toxicity._contexts("a two b two c two".split())["two "].bit_count() == 3
