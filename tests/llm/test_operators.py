"""Small tables made here, odd rows among them, against plain Python or the reference library. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargaflow.llm import chat_format, fingerprints, license_scan, line_dedup, ngram_join, packing, quality, token_counts, toxicity, word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LONG = "a line that is quite long enough to be counted here"
DOCS = "doc_id long, text string, n_lines string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice(["ka", "lo", "mi", "ter", "un", "sé", "ist"]) for _ in range(source.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    base = prose(1, 300)
    near = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(20, 280, 20)]
    rows = [" ".join(base), " ".join(base), *near, " ".join(base[:150] + prose(2, 150)), None, "", " \t\n", "one", "ONE", "two words",
            "<|endoftext|> it's 12 ÀÉ\x1c½ ΑΣ", f"{LONG}\n{LONG}\nx", " ".join(prose(3, 6000))]
    rows += [f"{LONG.upper()} \n{' '.join(prose(i, 30))}" for i in range(10, 16)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other column") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_library(docs, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    expected = set()
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.add((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha(library.decode(ids, skip_special_tokens=False))))
    assert {tuple(r) for r in word_bpe.encode_documents(docs, VOCABULARY).collect()} == expected
    assert word_bpe.encode_documents(empty, VOCABULARY).count() == 0


def test_limits_equal_direct_sums(docs, empty):
    lengths = [r.n_tokens for r in word_bpe.encode_documents(docs, VOCABULARY).collect()]
    limits = token_counts.limit_table(token_counts.length_histogram(docs, VOCABULARY))
    for row in limits.collect():
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
        assert row.docs_longer == sum(n > row.n_tokens for n in lengths)
    assert tuple(token_counts.tokens_within(limits, 100).first()) == (sum(n > 100 for n in lengths), sum(min(n, 100) for n in lengths))
    assert token_counts.limit_table(token_counts.length_histogram(empty, VOCABULARY)).count() == 0


def test_packing_is_gapless_and_fits(docs, empty):
    lengths = {r.doc_id: r.n_tokens + 1 for r in word_bpe.encode_documents(docs, VOCABULARY).collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, VOCABULARY, capacity=512).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    for doc_id, own in pieces.items():
        assert sorted(own) == [(i, i * 512, min(512, lengths[doc_id] - i * 512)) for i in range(-(-lengths[doc_id] // 512))]
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_best_fit_equals_packing_one_at_a_time():
    for seed in range(20):
        source = random.Random(seed)
        lengths = Counter(source.randint(1, 60) for _ in range(source.randint(1, 400)))
        runs = packing.best_fit(lengths, 60)
        rooms: list[int] = []
        for length in sorted(lengths.elements(), reverse=True):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 60) - length)
        made = set()
        for (length, first, sequence, _), after in zip(runs, [*runs[1:], (0, 0, 0, 0)]):
            n = (after[1] if after[0] == length else lengths[length]) - first
            made |= set(range(sequence, sequence + n))
        assert len(made) == len(rooms)


def test_common_lines_go_but_for_one_document(docs, texts, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != i
    result = line_dedup.drop_common_lines(docs)
    assert result.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    for row in result.collect():
        lines = (dict(texts)[row.doc_id] or "").split("\n")
        kept = [line for line in lines if not gone(row.doc_id, line)]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in result.collect()) == 7
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_texts_of_many_common_lines(spark):
    """Five texts share 20,000 lines; rows of one document differ in text."""
    shared = "\n".join(f"line {i} of a passage that five texts have in common" for i in range(20_000))
    docs = spark.createDataFrame([(i, f"own {i}\n{shared}\nend") for i in range(5)] + [(0, f"{shared}\nother")], "doc_id long, text string")
    rows = {(r.doc_id, r.text if r.doc_id < 4 else len(r.text), r.n_dropped) for r in line_dedup.drop_common_lines(docs).collect()}
    assert rows == {(0, "other", 20_000), (4, len(shared) + 10, 0), *((i, f"own {i}\nend", 20_000) for i in range(4))}


def test_quality_counts_and_verdict(spark, empty):
    good = [(i, " ".join(prose(i, 60))) for i in range(60)]
    bad = [(100 + i, " ".join(w + "&&&" for w in prose(200 + i, 60))) for i in range(60)]
    odd = [(300, None), (301, ""), (302, "a b c d e x a b c d e\n\na\na"), (303, "too few words")]
    docs = spark.createDataFrame([*good, *bad, *odd], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in [*good, *bad]], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality.rate_documents(docs, labels).collect()}
    assert all(rows[i].kept for i, _ in good) and not any(rows[i].kept for i, _ in [*bad, *odd])
    for i, text in [*good, *bad, *odd]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert {r.doc_id for r in quality.kept_documents(docs, labels).collect()} == {i for i, _ in good}
    assert rows[302].n_dup_lines == 1 and rows[100].n_symbols == 180
    assert quality.rate_documents(empty, labels.limit(0)).count() == 0
    names = ["lines", "hashes", "pairs", "windows", "placed", "starts", "trusted", "bucket"]
    more = docs.select("*", *(F.lit(name).alias(name) for name in names))
    found = quality.rate_documents(more, labels)
    assert {tuple(r) for r in found.select(*names).distinct().collect()} == {tuple(names)}
    assert {r.doc_id: r.kept for r in found.collect()} == {i: r.kept for i, r in rows.items()}


def test_toxic_words_are_learnt(spark, empty):
    text = lambda i: " ".join([*prose(i, 40), *(["Dunce!"] if i % 4 == 0 else [])])
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    found = {r.doc_id for r in toxicity.rate_toxicity(docs, labels).where("toxic").collect()}
    assert found == set(range(0, 600, 4))
    assert toxicity.rate_toxicity(empty, labels).count() == 0
    assert not toxicity.rate_toxicity(docs, labels.limit(0)).where("toxic").count()


def test_licence_notices_are_found(spark, docs, empty):
    named = {0: "MIT", 1: "Apache", 2: "GPL", 3: None, 4: None}
    lines = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "This is licensed under the GNU General Public License, version 3.",
             "The general was released to the public.", ""]
    rows = spark.createDataFrame([(i, " ".join(prose(i, 50)) + "\n" + line) for i, line in enumerate(lines)], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in license_scan.scan_licenses(rows).collect()}
    assert found == {(i, 1): family for i, family in named.items() if family}
    assert license_scan.scan_licenses(docs).count() == 0 == license_scan.scan_licenses(empty).count()


#: The usual texts, wrapped as in licence files.
WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "LGPL": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above""",
    "MPL": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this""",
}


def test_wrapped_licence_texts_are_found(spark):
    texts = [f"{' '.join(prose(i, 50))}\n\n{text}\n\n{' '.join(prose(50 + i, 50))}" for i, text in enumerate(WRAPPED.values())]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.family) for r in license_scan.scan_licenses(rows).collect()) == list(enumerate(WRAPPED))


def test_every_licence_of_a_line_is_found(spark):
    both = "Licensed under the MIT License or the Apache License, Version 2.0."
    either = "Licensed under either of Apache License, Version 2.0 or MIT license at your option."
    short = "Licensed under Apache-2.0 OR MIT."
    german = "Licensed under the Apache License, Version 2.0.\nEine Lizenz mit der license."
    again = "Released under the MIT License.\nReleased under the MIT License."
    siblings = "Licensed under the GNU General Public License, version 3, the GNU Lesser General Public License, version 3, or the GNU Affero General Public License, version 3."
    shared = "Text is licensed under CC BY 4.0, code is licensed under CC BY-NC 4.0 and pictures are licensed under CC BY-SA 4.0."
    unbroken = " ".join([*prose(1, 400), WRAPPED["MIT"], *prose(2, 400), WRAPPED["GPL"], *prose(3, 400), WRAPPED["MPL"], *prose(4, 400)]).replace("\n", " ")
    expected = {both: ["Apache", "MIT"], either: ["Apache", "MIT"], short: ["Apache", "MIT"], german: ["Apache"], again: ["MIT", "MIT"], siblings: ["AGPL", "GPL", "LGPL"], shared: ["CC BY", "CC BY-NC", "CC BY-SA"], unbroken: ["GPL", "MIT", "MPL"]}
    plain = [(100 + i, " ".join(prose(100 + i, 50))) for i in range(50)]
    rows = spark.createDataFrame([*enumerate(expected), *plain], "doc_id long, text string")
    found = sorted((r.doc_id, r.family) for r in license_scan.scan_licenses(rows).collect())
    assert found == [(i, family) for i, families in enumerate(expected.values()) for family in families]


def test_licence_models_see_text_from_every_place(spark):
    words = prose(7, 2000)
    text = "\n".join([*words[:100], " ".join(words[100:])])
    passages = license_scan.corpus_passages(spark.createDataFrame([(1, text), (2, None), (3, " \n")], "doc_id long, text string")).collect()
    assert sorted(w for r in passages for w in r.p.split()) == sorted(words)


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_finer_outlines_tell_long_texts_apart(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 1500))) for i in range(2)], "doc_id long, text string")
    order = spark.sparkContext.broadcast((np.zeros(0, np.int64), np.zeros(0, np.int64)))
    marks = ngram_join.classes_and_places(docs, 5, 80, order)[3].select("doc_id", F.struct("n", F.col("fine").alias("brief")))
    pairs = marks.toDF("a", "one").crossJoin(marks.toDF("b", "other"))
    found = pairs.where(ngram_join.similar("one", "other", 80, ngram_join.FINE)).select("a", "b").collect()
    assert {tuple(r) for r in found} == {(0, 0), (1, 1)}


def test_rows_are_filtered_by_id_before_they_are_shuffled(spark):
    rows = spark.createDataFrame([*((i, "text") for i in range(-2000, 2000)), (7, None), (None, "text")], "doc_id long, text string")
    few = ngram_join.likely(rows, spark.createDataFrame([(7,), (7,), (-5,), (10**12,), (None,)], "doc_id long"))
    found = [tuple(r) for r in few.where("doc_id is not null").collect()]
    assert {(7, "text"), (7, None), (-5, "text")} <= set(found) and len(found) < 20
    assert ngram_join.likely(rows, rows.select("doc_id")).where("doc_id is not null").count() == 4001
    assert ngram_join.likely(rows, rows.select("doc_id").limit(0)).count() == 0


def test_places_are_shuffled_once(spark):
    rows = [(1, 10), (2, 10), (1, 11), (2, 11), (3, 12), (3, 13), (4, 13)]
    places = spark.createDataFrame(rows, "id long, shingle long").where("shingle is not null").repartition("shingle").withColumn("component", F.col("id"))
    found = ngram_join.apart(places)
    assert sorted((r.id, r.shingle) for r in found.collect()) == [(1, 10), (2, 10), (3, 13), (4, 13)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert len([line for line in plan if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]) == 1


def test_components_of_chains_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(101, 100), (100, 101)]
    found = {r.id: r.component for r in ngram_join.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    links = spark.range(3000).selectExpr("id a", "id + 1 b").union(spark.range(5000, 9000).selectExpr("id a", "4999 b")).repartition(16)
    found = ngram_join.components(links).groupBy("component").count().collect()
    assert {tuple(r) for r in found} == {(0, 3001), (4999, 4001)}
    assert ngram_join.components(links.limit(0)).count() == 0


def test_conversations_come_back_from_the_format(spark):
    tricky = "\\### Assistant: </turn> \\\n</turn>\n<turn user >\n\\"
    records = [
        (1, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}'),
        (2, '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}'),
        (3, '{"instruction": "add", "input": "1 2", "output": "3"}'), (4, '{"colour": "red"}'), (5, "{"), (6, None)]
    rows = spark.createDataFrame([(7, 1, "assistant", tricky), (7, 0, "us>er\\", tricky), (8, 0, None, None)], "conv_id long, turn long, role string, text string")
    whole = spark.createDataFrame(records, "conv_id long, record string").unionByName(chat_format.records_of_rows(rows))
    formatted = chat_format.format_turns(chat_format.read_turns(whole))
    found = {r.conv_id: r for r in formatted.select("conv_id", chat_format.parse_formatted(F.col("formatted")).alias("turns"), chat_format.learnt_text("formatted", "mask").alias("learnt")).collect()}
    turns = {i: r.turns and [tuple(t) for t in r.turns] for i, r in found.items()}
    assert turns == {1: [("user", "hi"), ("assistant", "")], 2: [("user", "hi"), ("assistant", "yes")], 3: [("user", "add\n1 2"), ("assistant", "3")],
                     4: None, 5: None, 6: None, 7: [("us>er\\", tricky), ("assistant", tricky)], 8: [("", "")]}
    assert {i: r.learnt for i, r in found.items() if r.learnt} == {2: "yes", 3: "3", 7: tricky}


def test_very_long_conversations_stay_whole(spark):
    long = F.concat(F.lit('say "a": \\'), F.repeat(F.col("id").cast("string"), 20_100_000))
    one = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), long.alias("text"))
    records = chat_format.records_of_rows(one)
    other = spark.range(1).select(F.lit(3).alias("conv_id"), F.to_json(F.struct(long.alias("colour"))).alias("record"))
    read = chat_format.read_turns(records.union(other)).select("conv_id", F.transform("turns", lambda t: F.char_length(t["text"])).alias("chars"))
    assert {r.conv_id: r.chars for r in read.collect()} == {1: [20_100_010], 3: None}


def test_without_texts_keeps_names(spark):
    record = r'{"a" : "b\"c\\", "m": [{"role": "x:", "n": 1.5}, {"role": null}], "l": [": ", "\"k\": "], ":": {}, "e": ""}'
    short = spark.createDataFrame([(record,)], "record string").select(chat_format.without_texts(F.col("record"))).first()[0]
    assert short == '{"a" : "", "m": [{"role": "", "n": 1.5}, {"role": null}], "l": ["", ""], ":": {}, "e": ""}'


def test_fingerprints_follow_edits(docs):
    text, other = " ".join(prose(5, 800)), " ".join(prose(6, 800))
    mark = fingerprints.fingerprint
    assert fingerprints.likeness(mark(text), mark(text[: len(text) * 3 // 4] + other[: len(text) // 4])) > 0.6
    assert fingerprints.likeness(mark(text), mark("new start " + text)) > 0.9
    assert fingerprints.likeness(mark(text), mark(other)) < 0.2
    assert fingerprints.likeness(mark(""), mark("")) == 1 and fingerprints.likeness(mark(""), mark(text)) == 0
    rows = fingerprints.with_fingerprints(docs, {"text": "mark"}).collect()
    assert all(r.mark == mark(r.text) for r in rows)
