"""The pipeline from documents to ids, on texts made up for the test."""

import hashlib
import random

import corpus_pipeline


def test_good_texts_come_out_once_each_way(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=rng.randint(30, 90))).capitalize() + "." for _ in range(300)]
    junk = [" ".join(w.upper() + "$$$" for w in rng.choices(words, k=60)) for _ in range(60)]
    texts = good + junk + good[:20] + [t + " end" for t in good[20:40]] + [None, ""]
    docs = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < len(good)), 0) for i in range(0, len(good) + len(junk), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in rows}
    digests = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert all(r["decoded_sha256"] == digests[r["doc_id"]] and len(r["ids"]) == r["n_pieces"] for r in rows)
    assert len(kept & set(range(len(good), len(good) + len(junk)))) <= 3
    alike = [(i, j) for i, j in zip([*range(20), *range(20, 40)], range(len(good) + len(junk), len(good) + len(junk) + 40))]
    assert all(not {i, j} <= kept for i, j in alike[:20]) and sum({i, j} <= kept for i, j in alike) <= 12


def test_no_documents_give_no_ids(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
