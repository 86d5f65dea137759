"""The whole corpus pipeline on a small corpus made up for the test: what has to go goes, and everything else stays."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_surviving_documents(spark, tmp_path):
    rng = np.random.default_rng(1)
    words = [f"word{i}" for i in range(3000)]

    def text(n=60):
        return " ".join(rng.choice(words, n).tolist())

    clean = [text() for _ in range(150)]
    toxic = [f"{text(25)} you vile worthless scum {text(25)}" for _ in range(60)]
    item = text(30)
    docs = [(i, one) for i, one in enumerate(clean)] + [(1000 + i, one) for i, one in enumerate(toxic)]
    labels = [(i, int(i >= 1000), 1) for i, _ in docs]
    kept = [*clean, text(), text(), text()]
    docs += [
        (2000, clean[3].replace(" ", "\n")),  # an exact copy, spaces aside
        (2001, clean[4] + " more"),  # near copies
        (2002, "more " + clean[5]),
        (2003, f"{text(40)} {item} {text(40)}"),  # holds a benchmark item
        (2004, kept[-3]), (2004, kept[-3]),  # a repeated row
        (2005, kept[-2]), (2005, kept[-1]),  # an id with two texts
        (2006, None), (2007, ""),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, one, "aa", "web", len(one or "")) for i, one in docs], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        left = spark.read.parquet(f"{tmp_path}/{number}")
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = [row["text"] for row in left.collect()]
    plain = sorted(" ".join((one or "").split()) for one in found)
    # Of near copies the smallest id stays, of exact copies the longest text or the smallest id, and of the empty texts one.
    assert plain == sorted([*kept, ""])
    assert {row["doc_id"] for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()} == {row["doc_id"] for row in left.collect()}
