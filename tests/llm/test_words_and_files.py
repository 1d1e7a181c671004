"""Spelling variants, collocations and token files against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyline.llm import collocations, spelling, token_files

ODD = [None, "", "\n", " ", "one", "Été 日本 \U0001f600 Ωmega", "long " * 20_000, "x" * 30_000]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, word STRING, n INT, ids STRING, phrase INT, rank INT, start INT"


def documents(spark, texts, langs=("en",)):
    """Documents with extra columns whose names the operators also use; the last row has no id."""
    rows = [(i if i < len(texts) - 1 else None, t, langs[i % len(langs)], "x", 1, "y", 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize(("least", "dictionary"), [(6, 200_000), (6, 20), (3, 50)])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, least, dictionary):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (6, dictionary))
    rng = random.Random(least + dictionary)
    pool = ["".join(rng.choices("abé", k=rng.randint(least - 1, least + 3))) for _ in range(150)] + ["ababababab", "babababab", "aaaaaaa", "aaaaaaaa"]
    common = ["abbabbab", "bbébbébb"]
    pool += common + [w[:i] + w[i + 1 :] for w in common for i in range(0, 8, 2)]
    texts = [" ".join(rng.choices(pool, k=400) + common * 30) for _ in range(20)] + ODD
    texts[3] = texts[3].title()
    docs = documents(spark, texts)
    counts = Counter(w for t in [*texts, *texts[:3]] for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in counts.items() if len(w) >= least and c >= 5}
    want = {}
    for word in n:
        near = [x for x in n if one_edit_apart(word, x)]
        best = min(near, key=lambda x: (-n[x], x), default=None)
        want[word] = (best if best and n[best] >= 5 * n[word] else None, len(near))
    got = {r["word"]: r for r in spelling.spelling_variants(docs.union(docs.limit(3)), min_length=least).collect()}
    assert {w: (r["form"], r["n_near"]) for w, r in got.items()} == want and any(form for form, _ in want.values())
    for word, row in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert (row["root"], row["n"], row["form_n"]) == (root, n[word], n.get(want[word][0]))


def test_no_text_has_no_spelling_variants(spark):
    assert spelling.spelling_variants(documents(spark, ODD).limit(0)).count() == 0


def telling_phrases(rows, longest, least, most):
    total, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inner = {p[i : i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] == f[p]}
        scored = []
        for p in set(frequent) - inner:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5_000)  # many blocks and ranges, as in a large table
    monkeypatch.setattr(collocations, "RANGE_PHRASES", 300)
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = rng.choices(["a", "b", "Of", "thé", "q-r", "<x>", "日本", "rare" + str(rng.random())], k=200)
        texts.append("".join(w + rng.choice(["  ", " ", "\t", " ", ", ", "\x0b"]) for w in words))
    texts += ["one two three four five six"] * 30 + ODD
    langs = ("en", None, "de")
    docs = documents(spark, texts, langs)
    got = collocations.collocations(docs.union(docs.limit(2)), min_count=20, most=40).collect()
    rows = [(langs[i % 3] or "und", t) for i, t in enumerate(texts)]
    assert sorted(map(tuple, got)) == telling_phrases(rows + rows[:2], 5, 20, 40) and len(got) == 120


def test_mixed_phrases_are_distinct_and_come_back():
    for size, bits in ((2, 3), (3, 2), (5, 32)):
        numbers = np.random.default_rng(1).integers(0, 1 << bits, (size, 500)).astype(np.uint64)
        if bits * size < 8:
            numbers = np.array(np.meshgrid(*[range(1 << bits)] * size), np.uint64).reshape(size, -1)
            assert len(set(map(tuple, collocations.permute(numbers, bits).T))) == (1 << bits) ** size
        assert (collocations.permute(collocations.permute(numbers, bits), bits, back=True) == numbers).all()


def test_no_text_has_no_collocations(spark):
    assert collocations.collocations(documents(spark, ODD).limit(0)).count() == 0


def test_token_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "TOKENS_A_BATCH", 1_000)
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["token", "files", "été", "42", "\n"], k=rng.randint(0, 900))) for _ in range(40)] + ODD
    docs = documents(spark, texts)
    token_files.write_token_files(docs.union(docs.limit(2)).repartition(5), f"{scratch}/ids")
    got = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    assert [r["doc_id"] for r in got] == [None, 0, 0, 1, 1, *range(2, len(texts) - 1)]
    for row in got:
        ids = library.encode(texts[-1 if row["doc_id"] is None else row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids)) and np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, f"{scratch}/ids")
    token_files.write_token_files(docs.limit(0), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
