"""Each operator against a plain Python version, on small rows made for the test."""

import hashlib
import itertools
import math
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from docferry.llm import (elias_fano, exact_dedup, hash_files, mixing, ngram_model, pieces, queries, repeats, resampling, simhash,
                          simple8b, sketches, token_files, url_trust)
from docferry.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, text_key string"


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé日", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(60)
    texts = [text(rng.randint(1, 200)) for _ in range(60)]
    texts += [texts[0]] * 5 + [t + " " + shared + " " + text(5) for t in texts[:20]]
    texts += [t.replace(" ", "  \n", 1) for t in texts[:5]] + [t + " end" for t in texts[5:15]]
    texts += ["", None, " \t", "x", "x y", text(900), "HELLO hello", "🙂 ▁ \x1c a"]
    out = [(i, t, "en", f"s{i % 4}" if i % 9 else None, 0, 1, "extra") for i, t in enumerate(texts)]
    rng.shuffle(out)
    return out + [out[0], out[0], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def index(spark):
    return exact_dedup.DigestIndex(spark, Scratch(spark, "test-index").new_path("index"), buckets=3)


def test_exact_dedup_keeps_the_largest_id(spark, docs, rows, empty):
    got = exact_dedup.label_copies(docs, index(spark), "a").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(tuple(r)[:5] for r in got) == want
    assert exact_dedup.drop_copies(docs, index(spark), "a").count() == len(groups)
    assert exact_dedup.label_copies(empty, index(spark), "a").count() == 0


def test_exact_dedup_remembers_earlier_batches(spark, docs):
    own = index(spark)
    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    kept = [exact_dedup.drop_copies(d, own, b).select("text").collect() for d, b in ((first, "a"), (second, "b"))]
    texts = [r["text"] or "" for part in kept for r in part]
    assert len(texts) == len(set(texts)) == docs.where("doc_id is not null").select(F.coalesce("text", F.lit(""))).distinct().count()
    again = exact_dedup.drop_copies(second, own, "b").select("text").collect()
    assert Counter(again) == Counter(kept[1])


def test_exact_dedup_remembers_in_a_new_process(spark, tmp_path):
    """Batches of another session, which has no catalog in common, count too."""
    script = """
import sys
from docferry.llm import exact_dedup
from docferry.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "doc_id long, text string")
index = exact_dedup.DigestIndex(spark, sys.argv[1] + "/index")
print("kept", exact_dedup.drop_copies(docs, index, sys.argv[2]).count())
"""
    kept = [subprocess.run([sys.executable, "-c", script, str(tmp_path), batch], capture_output=True, text=True, check=True,
                           cwd=tmp_path, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout for batch in ("one", "two")]
    assert [k.split()[-1] for k in kept] == ["2", "0"]


def test_simhash_groups_equal_all_pairs(spark, docs, rows, empty, monkeypatch):
    def print_of(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        s = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {(r[0], r[1]): print_of(r[1]) for r in rows}
    got = simhash.near_copies(docs).select("doc_id", "fingerprint").collect()
    assert Counter((r[0], int(r[1], 16)) for r in got) == Counter((r[0], prints[r[0], r[1]]) for r in rows)
    assert simhash.near_copies(empty).count() == 0 and simhash.drop_near_copies(empty).count() == 0


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_simhash_links_connect_all_near_fingerprints(spark, monkeypatch, crowded):
    rng = random.Random(crowded)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(40)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    links = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), Scratch(spark, "test")).collect()
    root = {v: v for v in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    def groups(pairs):
        root.update({v: v for v in signed})
        for a, b in pairs:
            root[find(a)] = find(b)
        return {frozenset(v for v in signed if find(v) == r) for r in {find(v) for v in signed}}

    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups(links) == groups(near)


def test_mix_meets_targets(spark, docs, rows, empty):
    mixed = mixing.mix(Scratch(spark, "test").store(mixing.sized(docs, 0), "sizes"), 4)
    got = mixed.select("row.doc_id", "source", "size", "source_size", "target", "places").collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    by_source = {r["source"]: r for r in got}
    assert math.isclose(sum(r["target"] for r in by_source.values()), total)
    for name, r in by_source.items():
        taken = sum(x["size"] * len(x["places"]) for x in got if x["source"] == name)
        assert abs(taken - r["target"]) <= 0.1 * r["target"] + 5 and r["target"] <= 3 * r["source_size"] + 1e-6
    assert max(len(r["places"]) for r in got) <= 3
    written = mixing.write_order(mixed, 4)
    assert written.columns == docs.columns and written.count() == sum(len(r["places"]) for r in got)
    assert mixing.write_order(mixing.mix(mixing.sized(empty, 0), 4), 4).count() == 0


def test_shares_and_quotas_add_up():
    shares = mixing.share_out({"b": 10, "a": 1000, None: 500, "c": 400})
    assert [s.source for s in shares] == ["a", "b", "c", None]
    assert shares[1].target == 30 and math.isclose(sum(s.target for s in shares), 1910)
    counts = mixing.split_quotas([70, 0, 33], 7, np.random.default_rng(1))
    assert counts.sum(axis=0).tolist() == [70, 0, 33] and np.ptp(counts.sum(axis=1)) <= 3


def test_url_verdicts(spark):
    link = '<a href="http://{}/x">'
    pages = [(1, "HTTP://Good.COM/a?b", link.format("friend.org") * 2), (2, "http://friend.org/", ""), (3, None, None),
             (4, "http://bad.net/es/1", ""), (5, "http://farm.org/#x", link.format("bad.net")), (6, "nothing", "<a href='/x'>"),
             (7, "http://www.example.com/en/", ""), (8, "http://m.example.com/en/1", ""), (8, "http://m.example.com/en/1", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_trust.judge_urls(df, queries.URL_RULES).collect()}
    assert {k: (r["host"], r["path"], r["rule"], r["verdict"]) for k, r in got.items()} == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("friend.org", "/", None, "allow"), 3: ("", "", None, "allow"),
        4: ("bad.net", "/es/1", "net/es/", "block"), 5: ("farm.org", "/", None, "block"), 6: ("", "", None, "allow"),
        7: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 8: ("m.example.com", "/en/1", "example.com/en/", "block")}
    assert got[2]["trust"] > 0 and got[5]["distrust"] > 0
    assert url_trust.judge_urls(df.limit(0), queries.URL_RULES).count() == 0


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n, most in itertools.product((0, 1, 1023, 1024, 5000), (1, 50000, 1 << 40, (1 << 64) - 1)):
        values = rng.integers(0, most, n, np.uint64, endpoint=True)
        if most > 1 << 60:
            values[::3] = 15 << 60  # looks like an escape
        words, starts = simple8b.encode(values)
        assert (simple8b.decode(words, starts, n) == values).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = Scratch(spark, "test").new_path("ids")
    token_files.write_token_files(docs, path, file, 2)
    got = token_files.read_token_files(spark, path).collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    want = []
    for i, text in sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(((r[0], r[1], r[2], bytes(r[3])) for r in got), key=lambda r: r[1]) == want
    path = Scratch(spark, "test").new_path("ids")
    token_files.write_token_files(empty, path, file, 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_words_coded_together_keep_their_own_ids():
    from tokenizers import Tokenizer

    # Made-up texts of letters that change when lower-cased or composed, marks and special tokens.
    rng = random.Random(3)
    texts = ["".join(rng.choices("aÉİ.,!'s 1ßǅ\u0301가ᄀ日", k=200)) for _ in range(50)]
    texts += ["".join(rng.choices("aAİẞWẘJ\u030c.,'sS-_…’²٣  \u0301дЖ日ﬁΣσ😀\u200b$&", k=12)) for _ in range(3000)]
    texts += ["", "İ " * 300, "it's <|endoftext|>, a.b don't! x,, ü, ΑΣ, 3a, a3. b"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, lengths = token_files.WordEncoder(tokenizer, 2).encode(pa.array(texts))
    want = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


def test_pieces_have_the_best_score_and_decode(spark, docs, rows):
    vocabulary = queries.load_vocabulary()
    coded = pieces.encode_documents(docs, vocabulary)
    back = pieces.decode_documents(coded, vocabulary).select("doc_id", "text").collect()
    assert Counter(map(tuple, back)) == Counter((r[0], r[1] or "") for r in rows)
    pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import sentencepiece

    model = pb2.ModelProto.FromString(open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())
    model.trainer_spec.model_type = 1  # best sum of scores
    score = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    for i, piece in enumerate(model.pieces):
        piece.score = score.get(i, piece.score)
    plain = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    total = lambda ids: sum(score.get(i, -30.0) for i in ids)
    for text in [r[1] for r in rows if r[1] and "▁" not in r[1]][:80]:
        own = pieces.encode_column(pa.array([text]), vocabulary)[0].as_py()
        assert total(own) >= total(plain.encode(text)) - 0.01


def best_score(text, vocabulary):
    """The best sum of scores of all ways to cut a text, one character after another."""
    score = dict(zip(vocabulary.keys.tolist(), vocabulary.scores.astype(float).tolist()))
    points = [ord("▁"), *map(ord, text)]
    best = [0.0]
    for end in range(1, len(points) + 1):
        value, options = np.zeros(1, np.uint64), []
        for start in range(max(0, end - vocabulary.longest), end):
            key = int(pieces._key(np.array([points[start:end]], np.uint64)))
            if key in score or start == end - 1:
                options.append(best[start] + score.get(key, vocabulary.unknown))
        best.append(max(options))
    return best[-1]


@pytest.mark.parametrize("alphabet", ["abcdeinorst", "的一是不了人我在有他这中大来上国", "aあиñ", "a"])
def test_long_text_without_spaces_gets_the_best_pieces(alphabet):
    vocabulary = queries.load_vocabulary()
    score = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist()))
    text = "".join(random.Random(4).choices(alphabet, k=1500))
    column = pa.array([text, "short " + text, None, text[:64], text[:65]])
    ids = pieces.encode_column(column.fill_null(""), vocabulary)
    assert pieces.decode_column(ids, vocabulary).to_pylist() == [(t or "").encode().decode() for t in column.to_pylist()]
    if all(c.isascii() for c in alphabet):  # other characters may be written as bytes, which have no score of their own
        assert sum(score[i] for i in ids[0].as_py()) == pytest.approx(best_score(text, vocabulary), abs=1e-3)


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(0)
    for n, universe in ((0, 5), (1, 1), (5, 1 << 62), (1000, 1000), (70000, 1 << 62), (5000, 3000)):
        values = np.sort(rng.integers(0, universe, n).astype(np.uint64))
        level = elias_fano.EliasFano(elias_fano.code(values, universe))
        assert (level.values(np.arange(n)) == values).all()
        wanted = np.concatenate((values[::3], rng.integers(0, universe, 100).astype(np.uint64)))
        found, known = level.find(wanted, *level.around(wanted)), np.isin(wanted, values)
        assert ((found >= 0) == known).all() and (values[found[known]] == wanted[known]).all()


def test_language_model_counts_and_scores(spark, docs, rows, empty, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_CHARS", 20_000)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held_out), Scratch(spark, "test").new_path("trie"))
    assert model.shards > 1
    tokens = lambda t: [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), 0]
    trained = [tokens(r[1]) for r in rows if r[0] is None or zlib.crc32(str(r[0]).encode()) % 7 != 2]
    one = Counter(w for t in trained for w in t)
    two = Counter(p for t in trained for p in zip(t, t[1:]))
    three = Counter(p for t in trained for p in zip(t, t[1:], t[2:]))
    n, v, s = one.total(), len(one), ngram_model.STRENGTH
    assert (model.n, model.v) == (n, v)
    want = Counter()
    for r in rows:
        t, base, full = tokens(r[1]), 0.0, 0.0
        for i, w in enumerate(t):
            p = (one[w] + 1) / (n + v + 1)
            base += math.log10(p)
            if i:
                p = (two[t[i - 1], w] + s * p) / (one[t[i - 1]] + s)
            if i > 1:
                p = (three[t[i - 2], t[i - 1], w] + s * p) / (two[t[i - 2], t[i - 1]] + s)
            full += math.log10(p)
        want[r[0], len(t), sum(w in one for w in t), round(base, 3), round(full, 3)] += 1
    got = ngram_model.score(docs, model).collect()
    assert Counter((*r[:3], round(r[3], 3), round(r[4], 3)) for r in got) == want
    nothing = ngram_model.train(empty, Scratch(spark, "test").new_path("trie"))
    assert ngram_model.score(docs, nothing).where("n_known = 0").count() == len(rows)


def test_language_model_keeps_very_large_counts(scratch):
    key = ngram_model.paths(np.array([5, 6, 7], np.uint64), np.array([3]))[0][:1]
    part = {"level": 2, "shard": 0, "keys": hash_files.to_planes(key)}
    for n, largest in enumerate((20_000_000, 4_000_000_000, 900_000_000_000)):
        times = -(-largest // 4_000_000_000)
        rows = pd.DataFrame([{**part, "counts": np.array([largest // times], "<u4").tobytes()}] * times)
        ngram_model._build(rows, f"{scratch}/{n}")
        pair, triple = ngram_model.Model(f"{scratch}/{n}", 1, 0, 0).path_counts(key)
        assert pair[0] == triple[0] and abs(pair[0] / largest - 1) < 0.1


@pytest.mark.parametrize("crowded", [3, 20_000])
def test_repeats_go_but_their_first_place_stays(spark, docs, rows, empty, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "_SLICE", 3000)
    monkeypatch.setattr(repeats, "GROUP_CHARS", 20_000)
    seen, want = set(), {}
    for i, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: -1 if r[0] is None else r[0]):
        words = text.encode().split()
        gone = set()
        for k in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[k:k + repeats.WINDOW])
            if window in seen:
                gone.update(range(k, k + repeats.WINDOW))
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = repeats.drop_repeats(docs).collect()
    assert len(got) == len(rows) and sum(n for _, n, _ in want.values()) > 1000
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert repeats.drop_repeats(empty).count() == 0


def test_a_line_in_many_documents_is_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_CHARS", 20_000)
    monkeypatch.setattr(repeats, "CROWDED", 50)
    # Made-up documents around one licence line, some of which also share what follows it.
    rng = random.Random(8)
    text = lambda n: " ".join(str(rng.randrange(10 ** 6)) for _ in range(n))
    line, after = "this text may be copied and changed by all who name its source", text(30)
    texts = [f"{text(20)} {line} {after if i % 100 == 0 else text(20)}" for i in range(1000)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, text_key long, text string").repartition(4)
    sent, groups = repeats.stretches(docs)
    sizes = [r[1] for r in sent.where(F.col("shard") < groups).groupBy("shard").agg(F.sum("length")).collect()]
    assert max(sizes) < 3 * 20_000
    removed = {r["doc_id"]: r["n_removed"] for r in repeats.drop_repeats(docs).collect()}
    assert removed == {i: 43 if i and i % 100 == 0 else 0 for i in range(1000)}


def test_sketches_estimate_overlap(spark, docs, empty):
    rng = random.Random(2)
    words = [str(rng.random()) for _ in range(4000)]
    pairs = spark.createDataFrame([(" ".join(words[:3000]), " ".join(words[1000:])), ("", None), ("a b", "a b"), ("a", " ")],
                                  "x string, y string")
    a, b = F.col("a"), F.col("b")
    got = sketches.with_sketches(pairs.coalesce(1), {"a": "x", "b": "y"}).select(
        sketches.resemblance(a, b), sketches.containment(a, b), sketches.distinct_shingles(a),
        sketches.distinct_shingles(sketches.merge(a, b))).collect()
    assert abs(got[0][0] - 0.5) < 0.15 and abs(got[0][1] - 2 / 3) < 0.2
    assert abs(got[0][2] / 2996 - 1) < 0.3 and abs(got[0][3] / 3996 - 1) < 0.3
    assert [r[0] for r in got[1:]] == [1, 1, 0]
    assert sketches.with_sketches(docs, {"sketch": "text"}).count() == docs.count()
    assert sketches.with_sketches(empty, {"sketch": "text"}).count() == 0


def test_resampling_keeps_good_texts(spark, empty):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choices(["House", "tree", "water,", "light.", "stone"], k=rng.randint(1, 80)))
    good = [(i, prose()) for i in range(300)]
    junk = [(1000 + i, " ".join(rng.choices(["BUY!!!", "$$$", "%%%x"], k=60))) for i in range(60)]
    docs = spark.createDataFrame([*good, *junk, (2000, None), (2001, "")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in [*range(0, 300, 2), *range(1000, 1030)]], "doc_id long, quality int")
    kept = resampling.resample(docs, resampling.labelled_target(docs, labels))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(300), 2000, 2001}
    assert resampling.resample(empty, empty).count() == 0


def test_resampling_drops_junk_that_differs_only_in_its_words(spark):
    # Made-up prose and keyword spam, both in lower case.
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choices(words.split(), k=60))
    docs = [(i, text("house tree water light stone river cloud")) for i in range(300)]
    docs += [(1000 + i, text("cheap loans casino bonus pills offer prize")) for i in range(60)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)], "doc_id long, quality int")
    kept = resampling.resample(docs, resampling.labelled_target(docs, labels))
    assert {r["doc_id"] for r in kept.collect()} == {*range(300)}


def test_kth_largest_is_exact(spark):
    rng = random.Random(4)
    values = [rng.gauss(0, 1) * 10 ** rng.randint(0, 6) for _ in range(500)] + [7.0] * 20
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 20, 300, 520):
        assert resampling.kth_largest(keys, k) == sorted(values, reverse=True)[k - 1]
