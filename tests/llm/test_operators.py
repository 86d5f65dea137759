"""Text preparation on small rows made up for these tests: NULLs, empty and
long texts, ties, repeated rows, empty tables and clashing column names."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartlens.llm import conversations, decontamination, exact_dedup, factorization, language_mixture, license_scan
from cartlens.llm import near_dedup, packing, quality, selection, token_counts, toxicity
from cartlens.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, Score double, _dropped string"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, None, 0.5, "x") for i, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "One two", "one  TWO", "one two", "One two", "a" * 3000, "ü" * 50 + "\x1c½", " ".join(WORDS * 12), "x<|endoftext|>y"]


def rows(df, key="doc_id"):
    return {row[key]: row.asDict() for row in df.collect()}


@pytest.mark.parametrize("fan_in", [2, 16])
def test_exact_copies(spark, fan_in):
    got = rows(exact_dedup.exact_copies(documents(spark, ODD).repartition(5), fan_in))
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in enumerate(ODD)}
    for i, row in got.items():
        group = [j for j in plain if plain[j] == plain[i]]
        keep = min(group, key=lambda j: (-len(ODD[j] or ""), j))
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(group), i == keep)


def test_repeated_rows_and_missing_ids(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r["kept"] for r in exact_dedup.exact_copies(df).collect()) == [False, False, True, True]
    assert selection.without(df, df.where("doc_id = 1")).count() == 2
    assert near_dedup.near_duplicates(df).where("doc_id IS NULL AND component_id IS NULL AND kept").count() == 2


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    model = factorization.trained(docs, spark.createDataFrame([], "doc_id long, label int"), toxicity.toxic_terms)
    for df in (
        exact_dedup.exact_copies(docs), near_dedup.near_duplicates(docs), packing.packed_sequences(docs, tokenizer_file()),
        token_counts.token_counts(docs, tokenizer_file()), license_scan.license_labels(docs), toxicity.toxicity(docs, model),
        language_mixture.languages(docs, language_mixture.learned_languages(docs)), decontamination.contaminations(docs, items),
        conversations.rendered_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ):
        assert df.count() == 0
    assert [r["score"] for r in toxicity.toxicity(documents(spark, ["a", None]).drop("Score"), model).collect()] == [0.5, 0.5]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = list(ODD)
    for base in range(6):
        words = [f"t{base}x{i}" for i in range(60)]
        for _ in range(8):  # copies with a few changed words: similarities around the threshold
            copy = list(words)
            for at in rng.choice(60, rng.integers(0, 4), replace=False):
                copy[at] = f"new{rng.integers(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = rows(near_dedup.near_duplicates(documents(spark, texts), block=3))
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_tokens_and_sequences_round_trip(spark):
    docs = documents(spark, ODD)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD]
    counted = rows(token_counts.token_counts(docs, tokenizer_file()))
    assert [counted[i]["n_tokens"] for i in range(len(ODD))] == [len(x) for x in ids]
    placed = packing.packed_sequences(docs, tokenizer_file(), size=64, partition_items=3).toPandas()
    for i, pieces in placed.sort_values("piece").groupby("doc_id"):
        whole = np.array([*ids[i], 0], "<u4")
        assert pieces.length.sum() == len(whole)
        for start, length, crc in zip(pieces.start, pieces.length, pieces.ids_crc32):
            assert zlib.crc32(whole[start : start + length].tobytes()) == crc
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length) and sequence.length.sum() <= 64


def test_packing_bound_never_exceeds_the_bins():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        assert packing.lower_bound(lengths, 100) <= len(packing.best_fit_decreasing(lengths, 100)[2])
    assert packing.lower_bound(np.array([51, 51, 51]), 100) == 3


@pytest.mark.parametrize("n_docs", [2000, 8000])
def test_packing_deals_parts_of_bounded_size(spark, n_docs):
    lengths = np.random.default_rng(3).integers(300, 701, n_docs)
    docs = spark.createDataFrame(pa.table({"doc_id": np.arange(n_docs), "text": [" a" * (n - 1) for n in lengths.tolist()]}))
    placed = packing.packed_sequences(docs, tokenizer_file(), partition_items=500).toPandas()
    assert sorted(placed.length) == sorted(lengths)
    settled = placed.groupby(placed.sequence_id.to_numpy() >> 24).size()
    assert len(settled) > n_docs / 500 and settled.max() < 650
    assert placed.sequence_id.nunique() <= 1.01 * len(packing.best_fit_decreasing(lengths, 2048)[2])


def test_packing_ends_when_everything_fits_one_sequence(spark):
    placed = packing.packed_sequences(documents(spark, ["a"] * 200), tokenizer_file(), partition_items=3).toPandas()
    assert len(placed) == 200 and placed.sequence_id.nunique() == 1


@pytest.mark.parametrize("decision", [exact_dedup.exact_copies, near_dedup.near_duplicates])
def test_different_texts_with_one_id_are_all_kept(spark, decision):
    texts = [(1, "one two"), (1, "three four"), (1, "one two"), (2, "one two"), (3, "five"), (3, "five"), (None, "five"), (None, "six"), (4, None), (5, "three four")]
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts], "doc_id long, text string, _number string")
    kept = [tuple(row) for row in selection.kept_by(decision, docs).collect()]
    assert sorted(str(text) for i, text, _ in kept if i is not None) == ["None", "five", "one two", "three four"]
    assert sorted(text for i, text, _ in kept if i is None) == ["five", "six"]


def test_licences(spark):
    texts = [
        "Under the MIT License. mit-license!", "GNU General Public License, version 3", None, "mit general license",
        "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0", "SPDX-License-Identifier: MIT AND",
    ]
    got = rows(license_scan.license_labels(documents(spark, texts)))
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["labels"]) == (2, 2, 4, "mit")
    assert (got[1]["base_labels"], got[1]["labels"]) == ("gpl", "gpl,gpl-3.0")
    assert got[2]["n_words"] == 0 and got[3]["n_base"] == 0 and got[3]["first_word"] is None
    assert got[4]["labels"] == "apache-2.0,gpl-2.0-only,mit" and got[4]["permissive"] and got[4]["score"] == 1
    assert got[5]["permissive"] is None
    assert license_scan.postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]


@pytest.mark.parametrize(
    ("text", "labels", "permissive"),
    [
        ("<!-- SPDX-License-Identifier: MIT -->", "mit", True),
        ("/* SPDX-License-Identifier: GPL-2.0+ OR MIT */ or more", "gpl-2.0+,mit", True),
        ("(* SPDX-License-Identifier: (MIT AND GPL-2.0-only) *)", "gpl-2.0-only,mit", False),
        ("SPDX-License-Identifier: ISC Copyright of the authors (all)", "isc", True),
        ("SPDX-License-Identifier: ISC. See the file", "isc", True),
        ("SPDX-License-Identifier: MIT (see the file)", "mit", True),
        ("SPDX-License-Identifier: MIT AND (see the file)", "mit", True),
        ("SPDX-License-Identifier: MIT SPDX-License-Identifier: GPL-2.0-only", "gpl-2.0-only,mit", False),
        ("**SPDX-License-Identifier:** `MIT`", "mit", True),
        ("<!-- SPDX-License-Identifier: MIT AND -->", "", None),
        ("SPDX-License-Identifier: (MIT OR ISC\nApache-2.0)", "", None),
        ("SPDX-License-Identifier:\nMIT", "", None),
    ],
)
def test_licence_tags_end_before_other_text(text, labels, permissive):
    found = license_scan.scan_text(text, license_scan._automaton())
    assert (found["labels"], found["permissive"]) == (labels, permissive)


def test_conversations_keep_only_the_longest_log(spark):
    def log(conv, *texts):  # made-up turns
        return [(conv, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(texts)]

    turns = log(1, "hi") + log(2, "hi", "yes?") + log(3, "hi", "yes?", "bye") + log(4, "hi", "no") + log(5, "hi", "no")
    turns += [(6, None, None, None), (None, 0, "user", "hi"), *log(3, "hi"), *log(7, *["long"] * 300), *log(8, *["long"] * 200)]
    got = conversations.rendered_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"] for r in got} == {3, 4, 6, 7}
    text = {(r["conv_id"], r["part"]): r["text"] for r in got}
    assert text[4, 0] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nno\n<|end|>\n"
    assert sorted(r["n_turns"] for r in got if r["conv_id"] == 7) == [44, 128, 128]


def test_conversations_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    turns = []  # made-up turns; many conversations begin alike, some turns are missing fields or tie
    for conv in range(120):
        for turn in range(rng.integers(1, 7)):
            text = [None, "a", "b"][rng.choice(3, p=[0.1, 0.7, 0.2])]
            turns.append((conv, None if rng.random() < 0.05 else turn, rng.choice(["user", None], p=[0.9, 0.1]), text))
    turns += turns[::7]
    logs = {}
    for conv, turn, role, text in sorted(set(turns), key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        logs.setdefault(conv, []).append((turn, role, text))
    expected = {}
    for conv, log in logs.items():
        equal = [c for c, other in logs.items() if other == log]
        if conv == min(equal) and not any(len(other) > len(log) and other[: len(log)] == log for other in logs.values()):
            expected[conv] = len(equal), "".join(f"<|{role or 'unknown'}|>\n{text or ''}\n<|end|>\n" for _, role, text in log)
    table = spark.createDataFrame([(c, t, r if r is None else str(r), x) for c, t, r, x in turns], "conv_id long, turn long, role string, text string")
    got = {}
    for row in sorted(conversations.rendered_conversations(table.repartition(7), part_turns=2).collect(), key=lambda r: (r["conv_id"], r["part"])):
        assert row["n_turns"] <= 2
        got[row["conv_id"]] = row["snapshots"], got.get(row["conv_id"], (0, ""))[1] + row["text"]
    assert got == expected


def test_benchmark_items_are_found_in_any_place(spark):
    item = " ".join(f"q{i}" for i in range(40))
    changed = item.replace("q20", "other")
    texts = ["before " * 30 + item.upper() + " after", "x " + changed, " ".join(f"q{i}" for i in range(0, 40, 2)), None, "", "q1"]
    items = spark.createDataFrame([(7, item), (8, None), (9, "..."), (10, "solo")], "item_id long, text string")
    docs = documents(spark, [*texts, "so solo"])
    got = {(r["doc_id"], r["item_id"]): r["first_word"] for r in decontamination.contaminations(docs, items).collect()}
    assert got == {(0, 7): 30, (1, 7): 1, (6, 10): 1}
    in_blocks = decontamination.contaminations(docs, items, most_bytes=50)
    assert in_blocks.count() == 3
    assert {r["doc_id"] for r in decontamination.decontaminated(docs, items).collect()} == {2, 3, 4, 5}


def test_benchmark_items_with_new_last_words_are_all_found():
    items = [[f"i{n}x{i}" for i in range(25)] for n in range(400)]
    texts = [" ".join(["before"] * 9 + item[:-3] + [f"new{n}x{i}" for i in range(12)]) for n, item in enumerate(items)]
    table = pa.table({"item_id": range(400), "text": [" ".join(item) for item in items]})
    found = decontamination.ItemIndex.of(table, 5, 0.75).matches(pa.array(texts))
    assert [(row, n) for row, n, *_ in found] == [(n, n) for n in range(400)]


def most_similar(item, text, words=5, slack=2):
    """The highest weighted similarity of the item to any window of about its length."""

    def bag(part):
        return Counter(tuple(part[i : i + words]) for i in range(max(len(part) - words + 1, 1)))

    best, whole = 0.0, bag(item)
    for size in range(max(len(item) - slack, 1), min(len(item) + slack, len(text)) + 1):
        for start in range(len(text) - size + 1):
            window = bag(text[start : start + size])
            best = max(best, (whole & window).total() / (whole | window).total())
    return best


def test_edited_benchmark_items_equal_brute_force():
    rng = np.random.default_rng(11)
    items = [[f"i{n}x{i}" for i in range(size)] for n, size in enumerate([3, 5, 9, 15, *[25, 38, 59] * 5])]
    items.append(["again", "and"] * 12)  # repeated shingles
    texts = []
    for item in items:
        for changed in range(10):
            for side in ("first", "last", "any"):
                copy = list(item)
                places = {"first": range(changed), "last": range(-changed, 0), "any": rng.integers(0, len(item), changed // 3)}[side]
                for at in places:
                    copy[at % len(item)] = f"new{rng.integers(10**6)}"
                texts.append([*(f"b{rng.integers(10**6)}" for _ in range(7)), *copy, *(f"a{rng.integers(10**6)}" for _ in range(7))])
    table = pa.table({"item_id": range(len(items)), "text": [" ".join(item) for item in items]})
    found = decontamination.ItemIndex.of(table, 5, 0.75).matches(pa.array([" ".join(text) for text in texts]))
    expected = {(row, n): s for row, text in enumerate(texts) for n, item in enumerate(items) if set(item) & set(text) and (s := most_similar(item, text)) >= 0.75}
    assert {(row, n): similarity for row, n, _, similarity in found} == expected


def test_shortened_benchmark_items_at_the_end_of_a_text():
    items = [[f"i{n}x{i}" for i in range(size)] for n, size in enumerate([4, 7, 8, 12, 15, 40])]
    texts = [[*before, *item[first : len(item) - cut]] for item in items for cut in range(4) for first in range(3) for before in ([], ["before"] * 9)]
    table = pa.table({"item_id": range(len(items)), "text": [" ".join(item) for item in items]})
    found = decontamination.ItemIndex.of(table, 5, 0.75).matches(pa.array([" ".join(text) for text in texts]))
    expected = {(row, n): s for row, text in enumerate(texts) for n, item in enumerate(items) if set(item) & set(text) and (s := most_similar(item, text)) >= 0.75}
    assert {(row, n): similarity for row, n, _, similarity in found} == expected
    assert (texts.index(items[4][:-2]), 4) in expected


def test_frequent_labels_keep_their_sample(spark):
    many = 20_000_000
    labelled = spark.range(many).selectExpr("id AS doc_id", "int(id < 3) AS label")
    found = factorization.bounded_sample(labelled, {0: many - 3, 1: 3}, 15).groupBy("label").count().collect()
    sizes = {row["label"]: row["count"] for row in found}
    assert sizes[1] == 3 and 5 <= sizes[0] <= 30


def test_pairs_of_features_are_learned(spark):
    """Neither word alone is toxic; both together are."""
    texts = [" ".join(["filler", *(["insult"] if i & 1 else ["kind"]), *(["group"] if i & 2 else ["thing"])]) for i in range(80)]
    docs = documents(spark, texts).drop("Score")
    labels = spark.createDataFrame([(i, int(i & 3 == 3)) for i in range(80)], "doc_id long, label int")
    scores = rows(toxicity.toxicity(docs, toxicity.toxicity_model(docs, labels)))
    assert all((row["score"] >= 0.5) == (i & 3 == 3) for i, row in scores.items())


def test_held_out_accuracy(spark, data_root):
    from cartlens.llm import queries

    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    for found, truth, right, least in (
        (queries.document_toxicity(spark, folder), labels, "toxic = predicted", 0.97),
        (queries.document_quality(spark, folder), labels, "quality = predicted", 0.97),
        (queries.document_languages(spark, folder), langs, "lang = lang_pred", 0.98),
    ):
        held = found.where("held_out").join(truth, "doc_id").selectExpr(f"avg(int({right})) AS share").first()
        assert held["share"] >= least


def test_structure_of_odd_texts():
    steps, hashes, bounds = quality.structure(pa.array([None, "", "a a a", "A!! B!!"]))
    assert steps.shape[0] == 4 and list(np.diff(bounds)) == [0, 0, 3, 2] and len(hashes) == 5
