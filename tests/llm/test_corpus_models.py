"""Resampling, language identification and collocations on small tables made here, odd rows among them. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cargaflow.llm import collocations, language, resampling

LOWER = {i: i + 32 for i in range(65, 91)}
ODD = [None, "", " \t\n", "One", "ÀÉ one,ONE;;two\x00three", "12 12 12", "x" * 3000, "a.b\tc  d\x0be"]


def prose(seed: int, n: int, syllables: str) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choice(syllables.split()) for _ in range(source.randint(1, 3))) for _ in range(n))


def rows_of(*syllables: str) -> list[tuple[int, str | None]]:
    texts = [prose(i, 5 + i % 60, syllables[i % len(syllables)]) for i in range(200)]
    return list(enumerate([*texts, *texts[:3], *ODD]))


def expected_draw(docs: list, target: list, longest: int) -> list[tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for doc_id, text in docs:
        n_words, own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([n_words < 20, -(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))), doc_id, len(own), weight])
    drawn = sum(not r[0] for r in rows) * 10 // 100
    return sorted((r[2], r[3], r[4], -r[1], i + 1 if i < drawn else None) for i, r in enumerate(sorted(rows)))


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_equal_direct_sums(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "AT_ONCE", 50)
    docs = rows_of("ka lo mi", "ter un sé")
    target = [prose(1000 + i, 50, "ka lo mi") for i in range(5)] + [None]
    table = spark.createDataFrame([(i, t, "other") for i, t in docs], "doc_id long, text string, weight string")
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert sorted(tuple(r) for r in found.collect()) == expected_draw(docs, target, longest)
    assert resampling.resample(table.limit(0), table).count() == 0


def test_gains_are_summed_exactly():
    source = np.random.default_rng(1)
    gains, counts = source.integers(-9000, 9000, 10_000), source.integers(0, 5, 10_000) ** 7
    assert resampling.total_gain(counts, resampling.bit_planes(gains, 15)) == int(counts @ gains)


TONGUES = {"aa": "ka lo mi ter", "bb": "un sé ist ge", "cc": "ka un ño ist"}


def test_languages_of_unseen_texts(spark):
    texts = [(i, prose(i, 30, TONGUES[lang]).upper() + " 12 &&&", lang) for i in range(300) for lang in [sorted(TONGUES)[i % 3]]]
    rows = spark.createDataFrame([*texts, (900, "text without a language", None), (901, None, "aa")], "doc_id long, text string, lang string")
    models = language.train(rows.where("doc_id < 200 or doc_id >= 900"))
    assert models.languages == sorted(TONGUES)
    odd = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(ODD, 1000)], rows.schema)
    found = language.identify_languages(rows.where("doc_id between 200 and 899").union(odd).withColumnRenamed("lang", "score"), models).collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id < 900} == {i: lang for i, _, lang in texts if i >= 200}
    unknown = {r.doc_id for r in found if r.lang_pred == "und"}
    assert unknown == {1000 + i for i, t in enumerate(ODD) if not re.search(r"[^\W\d_]", t or "")}
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.doc_id in unknown) for r in found)


def test_code_lengths_equal_the_recursive_definition(monkeypatch):
    monkeypatch.setattr(language, "AT_ONCE", 7)
    learnt = {"aa": "ab abba abc", "bb": "ba cab"}
    counts = {lang: Counter((" " * 2 + t)[i : i + 3] for i in range(len(t))) for lang, t in learnt.items()}
    keys = {lang: sorted((int.from_bytes(k.encode()), n) for k, n in c.items()) for lang, c in counts.items()}
    models = language.learn({lang: (np.array([k for k, _ in c], np.uint64), np.array([n for _, n in c])) for lang, c in keys.items()}, 2)

    def bits(lang: str, context: str, char: str) -> float:
        after = Counter()
        for sequence, n in counts[lang].items():
            if sequence[:-1].endswith(context):
                after[sequence[-1]] += n
        whole = after.total() + len(after)
        if after[char]:
            return -math.log2(after[char] / whole)
        return (-math.log2(len(after) / whole) if after else 0) + (bits(lang, context[1:], char) if context else 8)

    import pyarrow as pa

    texts = ["abcab", "cabba xyz", "b"]
    found, lettered = language.code_lengths(models, pa.array(texts))
    for text, row in zip(texts, found):
        for lang, length in zip(models.languages, row):
            padded = "  " + text
            assert length / language.UNIT == pytest.approx(sum(bits(lang, padded[i : i + 2], padded[i + 2]) for i in range(len(text))), abs=0.01)
    assert lettered.all()


def test_without_learnt_languages_all_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    models = language.train(docs)
    assert [tuple(r) for r in language.identify_languages(docs.select("doc_id", "text"), models).collect()] == [(1, "some text", "und", 0.0)]
    assert language.identify_languages(docs.limit(0), models).count() == 0


def expected_phrases(rows: list[tuple[str | None, str | None]], top: int, least: int) -> list[tuple]:
    counts, n, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((2_000_000 * often[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_collocations_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "AT_ONCE", 100)
    passages = ["one fixed phrase here, always", "Another\tfixed  phrase", "phrase here and there"]
    rows = [(f"{prose(i, 60, 'ka lo mi')} {passages[i % 3]}. {passages[i % 2]}", ["aa", "bb", None][i * i % 3]) for i in range(150)]
    rows += [(text, "aa") for text in ODD]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, phrase int")
    assert sorted(tuple(r) for r in collocations.find_collocations(docs, top, 5).collect()) == expected_phrases(rows, top, 5)


def test_collocations_of_empty_tables(spark):
    docs = spark.createDataFrame([(None, None), ("a few words", "aa")], "text string, lang string")
    assert collocations.find_collocations(docs).count() == 0 == collocations.find_collocations(docs.limit(0)).count()
