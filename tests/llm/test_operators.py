"""The training-data operators against brute-force versions, on small tables with odd rows.

All texts, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import byte_bpe, lattice_dedup, license_texts, licenses, line_dedup, packing, personal_data, pivot_index, quality, transcripts
from tests.conftest import rows

SCHEMA = "doc_id BIGINT, text STRING, ids STRING, spans STRING, clean_text STRING, keep INT"


def documents(spark, texts):
    """Documents with extra columns whose names the operators also use; the last row has no id."""
    table = [(i if i < len(texts) - 1 else None, t, "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(table, SCHEMA)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def some_words(rng, n):
    return ["".join(rng.choices("aeinort", k=rng.randint(2, 7))) for _ in range(n)]


ODD = [None, "", "\n", " ", "one", "Été 日本 \U0001f600", "long " * 20_000]


def test_lines_in_many_documents_go(spark):
    texts = [f"own {i}\n Shared Line\t\n{'rare' if i < 9 else 'other'}\n\nshared line" for i in range(12)] + ODD
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs.union(docs.limit(3)), 10).dropDuplicates().collect()}
    assert got[0]["clean_text"] == "own 0\nrare\n" and (got[0]["n_lines"], got[0]["n_dropped"]) == (5, 2)
    assert got[12]["clean_text"] == "" and got[12]["n_lines"] == 1 and got[14]["n_lines"] == 2
    assert got[None]["clean_text"] == texts[-1]
    first = line_dedup.drop_shared_lines(docs, 10, keep_first=True)
    assert sum("shared line" in lower(r["clean_text"]) for r in first.collect()) == 1
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_encoding_equals_the_library_and_decodes_to_the_text(spark):
    rng = random.Random(1)
    texts = ["it's 42% off -- now!\n\n  x", "a" * 5000, "".join(rng.choices("aehinost", k=1500)), "<|endoftext|>", *ODD]
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.rank_file().splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(documents(spark, texts))
    both = byte_bpe.decode_ids(encoded).select("doc_id", "ids", "decoded").collect()
    for i, ids, decoded in both:
        text = texts[i if i is not None else -1] or ""
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode_ordinary(text) and bytes(decoded).decode() == text


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [" ".join(some_words(random.Random(i), 40 * i)) for i in range(12)] + ODD
    pieces = packing.pack_documents(documents(spark, texts).repartition(3), window=256).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], bytes(p["ids"])))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, found in by_doc.items():
        ids = reference.encode(texts[i if i is not None else -1] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(x for _, x in sorted(found)), dtype="<u4").tolist() == ids
    for number, found in by_sequence.items():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and (ends[-1] == 256 or number == max(by_sequence))
    assert len(by_doc) == len(texts)


def near_copies(rng):
    base = [some_words(rng, n) for n in (5, 12, 60, 60, 300)]
    passage = some_words(rng, 80)
    texts = [" ".join(some_words(rng, 50) + passage) for _ in range(40)]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            texts.append(" ".join(copy).title() if rng.random() < 0.3 else "\t".join(copy))
    return texts + ODD


def test_pipeline_keeps_one_of_many_copies(spark):
    rng = random.Random(4)
    copied = ["\n".join([*(" ".join(some_words(rng, 9)) for _ in range(n)), "refrain", "", "refrain"]) for n in (1, 8, 30)]
    own = [" ".join(some_words(rng, 40)) for _ in range(20)]
    docs = spark.createDataFrame(enumerate(copied * 14 + own), "doc_id BIGINT, text STRING")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_each):
        docs = stage(spark, docs, "")
    texts = [r["text"] for r in docs.collect()]
    lines = Counter(line for text in texts for line in text.split("\n") if line)
    assert len(texts) == 23 and set(own) < set(texts)
    assert lines.pop("refrain") == 2 and set(lines) == {x for t in copied + own for x in t.split("\n")} - {"", "refrain"} and set(lines.values()) == {1}


def test_personal_data_patterns_and_model(spark):
    texts = ["mail a.b@c.example.org, or 10.0.0.1.", "call +1 (269) 555-3296 4524132264652876 now", "version 4.0 of 1999", 'token = "0cab398dc11d1a2a11dc6572c8df8bd228c864f3"', *ODD]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[0]["pattern_spans"] == found[0]["spans"] == "email:5:22,ip:27:35"
    assert found[1]["pattern_spans"] == "" and found[1]["spans"] == "phone:5:22,card:23:39"
    assert found[2]["spans"] == "" and found[3]["spans"] == "secret:9:49" and found[None]["spans"] == ""
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(documents(spark, texts)).collect()}
    assert hidden[1] == "call <phone> <card> now" and hidden[4] is None
    model, right, said, true = personal_data.trained_model(), 0, 0, 0
    for text, gold in personal_data.training_lines(300, seed=99):  # lines the model was not trained on
        spans = set(model.spans(text))
        right, said, true = right + len(spans & gold), said + len(spans), true + len(gold)
    assert right / said > 0.95 and right / true > 0.95


def test_license_places_and_notices(spark):
    changed = "Permission is granted, free of charge, to any person obtaining a copy of this software"
    texts = ["The MIT License. mit LICENSE", "GNU General Public License", "general public license", changed, "cc by cc by", "K cc-by", *ODD]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [got[0][c] for c in ("n_words", "n_base", "first_word", "last_word", "labels", "score")] == [5, 2, 1, 3, "mit", 1.0]
    assert got[1]["base_labels"] == "gpl" and got[2]["labels"] == "" and got[2]["first_word"] is None
    assert got[3]["labels"] == "mit-notice" and got[3]["n_base"] == 0 and got[4]["labels"] == "cc-by"
    assert got[5]["n_words"] == 3 and got[None]["n_words"] == 20_000 and len(got) == len(texts)


def test_license_texts_are_found_with_changes(spark):
    texts = {label: " ".join(t.split()) for label, t in license_texts.TEXTS.items()}
    rng = random.Random(11)
    changed = [" ".join(w if rng.random() > 0.05 else "other" for w in t.split()) for t in texts.values()]
    warranty = texts["mit-text"][texts["mit-text"].index("The above") :]
    table = [f"{' '.join(some_words(rng, 30))} {t.upper()} {t}" for t in changed] + [warranty, warranty[:200], warranty]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, table)).collect()}
    for i, label in enumerate(texts):
        assert {x for x in got[i]["labels"].split(",") if x.endswith("-text")} == {label} and got[i]["score"] <= 1
    assert got[len(texts)]["labels"] == got[None]["labels"] == "mit-text" and got[len(texts) + 1]["labels"] == ""


def test_license_places_equal_a_plain_search(spark):
    rng = random.Random(12)
    known = ["gnu", "General", "public", "license", "LICENSE", "apache", "cc", "by", "mit", "é"]
    texts = [rng.choice(["", " ", "\n"]).join(["", *(w + rng.choice(" -\n.") for w in rng.choices(known, k=rng.randint(0, 40)))]) for _ in range(300)]
    found = licenses.scan_licenses(documents(spark, [*texts, None]))
    for r in found.where("doc_id is not null").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r["doc_id"]]))
        places = [(i, label) for t, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(t.split())] == t.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert rows(licenses.scan_licenses(documents(spark, ["a"]).limit(0))) == []


def test_quality_separates_clean_from_broken_text(spark):
    rng = random.Random(5)
    good = [" ".join(some_words(rng, 60)).capitalize() + "." for _ in range(160)]
    bad = [" ".join(f"{w.upper()}!!" for w in some_words(rng, 60)) for _ in range(20)] + [" | ".join(some_words(rng, 60)) for _ in range(20)]
    got = {r["doc_id"]: r["is_good"] for r in quality.score_quality(documents(spark, good + bad + ODD)).collect()}
    assert sum(got[i] for i in range(160)) >= 158 and sum(got[i] for i in range(160, 200)) <= 2
    assert not got[200] and quality.score_quality(documents(spark, good).limit(0)).count() == 0


def test_quality_looks_at_all_of_a_long_word():
    good, bad = "".join(some_words(random.Random(1), 40)), "#|~" * 60
    alone, both, spaced = quality.shape_shares(quality.Words(pa.array([good[:64], good[:64] + bad, f"{good[:64]}  {bad[:64]}\v{bad[64:128]} {bad[128:]} "])))
    assert (alone != both).any() and (both == spaced).all()


def test_quality_sample_is_never_empty(spark, monkeypatch):
    numbers = spark.range(20_000_000).select(F.col("id").cast("string").alias("text"))
    assert 0 < quality.sample_of(numbers, 5e-7).count() < 40
    monkeypatch.setattr(quality, "SAMPLE", 1)
    copies = documents(spark, ["Some words of a text that is there many times."] * 500)
    assert quality.train_scorer(copies)[0].any()


def vectors(spark, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 64))
    table = [(i, (centres[i % 6] + 0.12 * rng.normal(size=64)).tolist(), i % 2) for i in range(300)]
    table += [(300 + i, rng.normal(size=64).tolist(), 0) for i in range(500)]
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, [None] * 64, 0), (904, table[0][1], None), (905, table[0][1], 0), (906, [1.0, 2.0], 0)]
    return table + odd, spark.createDataFrame(table + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")


def test_near_duplicate_vectors_equal_all_pairs(spark):
    table, df = vectors(spark)
    usable = [(i, np.array(v), label) for i, v, label in table if (i < 900 or i == 905)]
    matrix = np.array([v / np.linalg.norm(v) for _, v, _ in usable])
    labels, ids = np.array([x[2] for x in usable]), np.array([x[0] for x in usable])
    linked = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    group = ids.copy()
    while ((new := np.array([group[row].min() for row in linked])) != group).any():
        group = new
    expected = {i: (n - 1, g) for i, n, g in zip(ids.tolist(), linked.sum(axis=1).tolist(), group.tolist())}
    got = {i: (n, g) for i, n, g, _ in rows(lattice_dedup.near_duplicate_vectors(df))}
    assert got == {i: expected.get(i, (0, i)) for i, _, _ in table} and max(n for n, _ in got.values()) > 5


def test_nearest_neighbours_recall(spark):
    table, df = vectors(spark)
    usable = {i: np.array(v) for i, v, _ in table if i < 900 or i in (904, 905)}
    found = defaultdict(list)
    for query, _, other, score in sorted(rows(pivot_index.nearest_neighbours(df, df.where("vec_id % 20 = 0")))):
        assert score == pytest.approx(np.linalg.norm(usable[query] - usable[other]), abs=1e-12)
        found[query].append(other)
    right = 0
    for query, others in found.items():
        near = sorted((np.linalg.norm(v - usable[query]), i) for i, v in usable.items() if i != query)[:10]
        right += len({i for _, i in near} & set(others))
    assert len(found) == 40 and right / (10 * len(found)) >= 0.9


def test_neighbours_are_sought_among_vectors_of_the_same_length(spark):
    rng = np.random.default_rng(8)
    table = [(i, rng.normal(size=3 + i % 3).tolist(), "x", 1) for i in range(60)] + [(60, [1.0], "x", 1), (None, [1.0], "x", 1)]
    df = spark.createDataFrame(table * 2, "vec_id BIGINT, embedding ARRAY<DOUBLE>, id STRING, rank INT")
    expected = []
    for i, v, *_ in table[:60]:
        near = sorted((np.linalg.norm(np.subtract(v, w)), j) for j, w, *_ in table[:60] if i != j and len(v) == len(w))
        expected += [(i, rank, j) for rank, (_, j) in enumerate(near[:4], 1)]
    assert sorted(r[:3] for r in rows(pivot_index.nearest_neighbours(df, df, 4))) == expected
    assert rows(pivot_index.nearest_neighbours(df.limit(0), df)) == rows(pivot_index.nearest_neighbours(df, df.limit(0))) == []


@pytest.mark.parametrize("length", [16, 64, 768])
@pytest.mark.parametrize("joined", [1, 2, 3])
def test_near_vectors_meet_in_a_cell_and_others_seldom(length, joined):
    rng = np.random.default_rng(9)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 2000, length)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    near = 0.98 * a + (1 - 0.98**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    here, there = (lattice_dedup.lattice_cells(x, np.zeros(2000), joined, 0.98) for x in (a, near))
    met = (here[:, :, :, None] == there[:, :, None, :]).any(axis=(1, 2, 3))
    largest = max(np.unique(here[:, table, 0], return_counts=True)[1].max() for table in range(here.shape[1]))
    assert met.mean() >= 0.999 and largest <= 2000 * (0.05 if joined == 1 else 0.01)


def test_no_vectors_have_no_near_duplicates(spark):
    _, df = vectors(spark)
    assert rows(lattice_dedup.near_duplicate_vectors(df.limit(0))) == []


@pytest.mark.parametrize("spread", [0, 1e-3, 0.02])
def test_nearest_neighbours_in_a_large_group_of_copies(spread):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(3000, 32))
    matrix[::3] = matrix[0] + spread * rng.normal(size=(1000, 32))
    ids, asked = rng.permutation(3000), np.arange(0, 3000, 50)
    found = pivot_index.search_block(matrix[asked], matrix, ids, ids[asked], matrix[1:200:3], 10)
    for i, (near, _) in zip(asked, found, strict=True):
        distance = np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids, distance))
        assert near.tolist() == ids[order[order != i][:10]].tolist()


def test_counting_vectors_by_length_does_not_shuffle_them(spark):
    table = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [3.0]), (3, [3.0])]
    counts = pivot_index.rows_by_length(spark.createDataFrame(table, "id BIGINT, vector ARRAY<DOUBLE>"))
    assert sorted(rows(counts)) == [(1, 2), (2, 2)]
    exchanges = counts._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1:]
    assert exchanges and not any("vector#" in x.partition("\n")[0].replace("xxhash64(vector", "") for x in exchanges)


def test_rows_out_of_reach_are_not_measured_exactly(monkeypatch):
    rng = np.random.default_rng(7)
    matrix, ids = rng.normal(size=(3000, 64)), np.arange(3000)
    measured, exact = [], pivot_index.true_distance
    monkeypatch.setattr(pivot_index, "true_distance", lambda rows, query: measured.append(len(rows)) or exact(rows, query))
    found = list(pivot_index.search_block(matrix[:50], matrix, ids, ids[:50], matrix[100:200], 10))
    for i, (near, distance) in enumerate(found):
        all_distances = np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids, all_distances))[1:11]
        assert near.tolist() == order.tolist() and distance.tolist() == all_distances[order].tolist()
    # The pivots rule out hardly any of these rows, which have no structure.
    assert sum(measured) <= 50 * 3000 * (pivot_index.RERANKED + 0.02)


def test_roles_of_unseen_transcripts(spark):
    rng, marks = random.Random(8), [("User: ", "Assistant: "), ("[human] ", "[ai] ")]
    told = []
    for i in range(120):
        style, roles = marks[i % 2], ["user", "assistant"] * rng.randint(1, 4)
        turns = [style[r == "assistant"] + "\n".join(" ".join(some_words(rng, 8)) + "." for _ in range(rng.randint(1, 3))) for r in roles]
        told.append((i, roles, turns, "\n".join(turns)))
    df = spark.createDataFrame(told + [(500, None, None, None), (501, [], [], "")], "id INT, roles ARRAY<STRING>, turns ARRAY<STRING>, text STRING")
    got = {r["id"]: r for r in transcripts.format_transcripts(df.where("id >= 80"), df.where("id < 80")).collect()}
    right = Counter([t["role"] for t in got[i]["turns"]] == told[i][1] for i in range(80, 120))
    assert right[True] >= 38 and got[500]["rendered"] == got[501]["rendered"] == ""
    assert "User:" not in got[80]["rendered"] and got[80]["rendered"].startswith("<|user|>\n")


def test_quoted_speakers_are_known_and_notes_stay(spark):
    rng, told = random.Random(4), []
    for i in range(150):
        roles = ["user", "assistant"] * rng.randint(2, 4)
        said = [("Note: keep the receipt " if rng.random() < 0.1 else "") + " ".join(some_words(rng, 8)) + "." for _ in roles]
        marks = ("> You: ", "") if i % 2 else ("Q> ", "A> ")
        turns = [marks[r == "assistant"] + t for r, t in zip(roles, said, strict=True)]
        told.append((i, roles, turns, "\n".join(turns), said, "x"))
    df = spark.createDataFrame(told, "id INT, roles ARRAY<STRING>, turns ARRAY<STRING>, text STRING, said ARRAY<STRING>, rendered STRING")
    got = transcripts.format_transcripts(df.where("id >= 50").select("id", "text", "said", "rendered"), df.where("id < 50")).collect()
    assert sum([t["text"] for t in r["turns"]] == r["said"] for r in got) >= 95
    assert transcripts.format_transcripts(df.limit(0), df).count() == 0 and not any("You:" in r["rendered"] for r in got)
    long = " " * 200_000 + "a" * 200_000
    assert transcripts.marker_of(long) == ("", 0) and transcripts.marker_of(long + ":") == ("a" * 200_000, len(long) + 1)
