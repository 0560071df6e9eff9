"""Licence notices in documents: which line begins a notice of which licence family.

Notices are searched in the whole text, across line ends, as passages that hold most of a notice's words and word
pairs. A logistic regression for each family then reads the passage. It is trained on the family's notices below,
varied, against passages of the corpus but not against other families, as a passage may name several. How sure it must be is set on held-out passages, so that text of no known
family stays unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargaflow.llm.logistic import Examples, Model, fit
from cargaflow.llm.shingles import NO_WORD, PLACES, mixed, word_hashes
from cargaflow.llm.word_bpe import text_slices
from cargaflow.session import ship_package

#: Usual notices of each licence family.
NOTICES = {
    "AGPL": ["licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache": ["Licensed under the Apache License, Version 2.0", "licensed under Apache license", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["released under the BSD 3-Clause License", "licensed under the BSD 2-Clause License", "licensed under BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC BY": ["licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License",
              "licensed under CC BY 3.0", "licensed under a Creative Commons Attribution 3.0 Unported License"],
    "CC BY-NC": ["licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-SA": ["licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["released under CC0 1.0", "dedicated to the public domain under the CC0 1.0 Universal dedication"],
    "GPL": ["licensed under the GNU General Public License, version 3", "GNU General Public License as published by the Free Software Foundation", "SPDX-License-Identifier: GPL-3.0"],
    "ISC": ["released under the ISC License", "licensed under ISC license", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License", "licensed under MIT license", "licensed under MIT or ...", "licensed under ... or MIT", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0", "licensed under the Mozilla Public License, version 2.0"],
}
FAMILIES = list(NOTICES)
#: Names that are usual words elsewhere ("mit" is German for "with") and tell a family only beside a notice's next word.
USUAL_WORDS = ["mit"]
#: Documents whose text stands for text without a licence in training, at most.
CORPUS_DOCS = 500
#: Passages drawn from all of their text, at most, and the words in each, about as many as in those that are rated.
CORPUS_PASSAGES = 4_000
PASSAGE_WORDS = 40
#: Varied copies of each notice for training.
COPIES = 24
#: Share of a notice's words and pairs that a passage must hold.
CONFIRMED = 0.7
#: Words that may stand between those of a notice.
BETWEEN = 20
FOUND = "doc_id long, paragraph int, family string, probability double, similarity double"


def paragraph_features(paragraphs: pa.Array) -> Examples:
    """Words and neighbouring pairs of each paragraph, punctuation left out."""
    words, bounds = word_hashes(paragraphs, NO_WORD)
    row = np.repeat(np.arange(len(paragraphs)), np.diff(bounds))
    pair = mixed(words[:-1] * PLACES[0] + words[1:])[row[1:] == row[:-1]]
    return Examples(np.r_[row, row[1:][row[1:] == row[:-1]]], np.r_[words, pair], np.zeros((len(paragraphs), 0)))


def feature_sets(paragraphs: pa.Array) -> list[set[int]]:
    texts = paragraph_features(paragraphs)
    order = np.argsort(texts.row, kind="stable")
    cuts = np.searchsorted(texts.row[order], np.arange(1, len(texts)))
    return [set(own.tolist()) for own in np.split(texts.feature[order], cuts)][: len(texts)]


@lru_cache(maxsize=1)
def notice_sets() -> list[list[set[int]]]:
    return [feature_sets(pa.array(notices)) for notices in NOTICES.values()]


def similarity(paragraph: set[int], family: int) -> float:
    """The largest share of a notice of the family that the paragraph holds."""
    return max(len(notice & paragraph) / len(notice) for notice in notice_sets()[family])


@dataclass(frozen=True)
class Notices:
    """Every notice's features as a row of ``holds``, in the order of ``features``.

    ``telling`` marks those that no other family's notices have: of the words in a GPL notice, an LGPL notice lacks
    only the pair "GNU General".
    """

    features: np.ndarray
    family: np.ndarray
    words: np.ndarray
    holds: np.ndarray
    telling: np.ndarray


@lru_cache(maxsize=1)
def known_notices() -> Notices:
    sets = [(k, notice) for k, own in enumerate(notice_sets()) for notice in own]
    features = np.array(sorted(set().union(*(notice for _, notice in sets))), np.uint64)
    family = np.array([k for k, _ in sets])
    holds = np.array([[f in notice for f in features.tolist()] for _, notice in sets])
    others = np.array([holds[family != k].any(axis=0) for k in family])
    words = np.diff(word_hashes(pa.array([notice for own in NOTICES.values() for notice in own]), NO_WORD)[1])
    usual = np.isin(features, word_hashes(pa.array(USUAL_WORDS), NO_WORD)[0])
    return Notices(features, family, words, holds, holds & ~others & ~usual)


def passages(hits: list[tuple[int, int, int]], size: int, reach: int, telling: set[int]) -> Iterator[tuple[int, int, int, float]]:
    """Where a text holds most of a notice with ``size`` features, within ``reach`` words.

    ``hits`` are the notice's features in the text, as first word, last word and feature, in the order of the last
    word. Gives each passage's first and last word, the first word that tells the family, and the share held.
    """
    held: Counter[int] = Counter()
    low = at = 0
    while at < len(hits):
        held[hits[at][2]] += 1
        while hits[low][0] <= hits[at][1] - reach or held[hits[low][2]] > 1:
            held[hits[low][2]] -= 1
            if not held[hits[low][2]]:
                del held[hits[low][2]]
            low += 1
        at += 1
        if len(held) < CONFIRMED * size or not telling & held.keys():
            continue
        ahead = at  # the rest of the notice, until a pair comes again
        while ahead < len(hits) and hits[ahead][1] - reach < hits[low][0] and (hits[ahead][0] == hits[ahead][1] or hits[ahead][2] not in held):
            ahead += 1
            if hits[ahead - 1][2] not in held:
                held[hits[ahead - 1][2]] += 1
                at = ahead
        yield min(h[0] for h in hits[low:at]), hits[at - 1][1], min(h[0] for h in hits[low:at] if h[2] in telling), len(held) / size
        held.clear()
        low = at


def find_passages(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Each notice's passages in texts whose words lie between ``bounds``: family, then as ``passages`` gives them."""
    known = known_notices()
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.where(text[1:] == text[:-1], mixed(words[:-1] * PLACES[0] + words[1:]), np.uint64(0))
    first, last, feature = [], [], []
    for more, values in enumerate((words, pairs)):
        place = np.minimum(np.searchsorted(known.features, values), len(known.features) - 1)
        met = np.flatnonzero(known.features[place] == values)
        first.append(met)
        last.append(met + more)
        feature.append(place[met])
    order = np.argsort(np.concatenate(last), kind="stable")
    first, last, feature = (np.concatenate(x)[order] for x in (first, last, feature))
    held = np.zeros((len(bounds) - 1, len(known.features)), np.float32)
    held[text[first], feature] = 1
    likely = (held @ known.holds.T >= CONFIRMED * known.holds.sum(axis=1)) & (held @ known.telling.T > 0)
    cuts = np.searchsorted(last, bounds)
    found = []
    for t, n in np.argwhere(likely).tolist():
        own = slice(cuts[t], cuts[t + 1])
        used = known.holds[n][feature[own]]
        hits = list(zip(first[own][used].tolist(), last[own][used].tolist(), feature[own][used].tolist()))
        telling = set(np.flatnonzero(known.telling[n]).tolist())
        found += [(int(known.family[n]), *p) for p in passages(hits, int(known.holds[n].sum()), int(known.words[n]) + BETWEEN, telling)]
    return found


def passage_features(words: np.ndarray, spans: list[tuple[int, int]]) -> Examples:
    """The words and pairs of passages given by their first and last word."""
    own = [words[a : b + 1] for a, b in spans]
    features = [np.r_[w, mixed(w[:-1] * PLACES[0] + w[1:])] for w in own]
    return Examples(np.repeat(np.arange(len(own)), [len(f) for f in features]), np.concatenate(features), np.zeros((len(own), 0)))


def varied_notices(fillers: list[str]) -> tuple[list[str], np.ndarray]:
    """Copies of the notices with words missing and other text around them, and each copy's family."""
    random, texts, families = np.random.default_rng(7), [], []
    for k, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for copy in range(COPIES):
                words = [w for w in notice.split() if not copy or random.random() > 0.08]
                around = random.choice(fillers, 2) if fillers and copy % 3 == 2 else ["", ""]
                texts.append(" ".join([*around[0].split()[:8], *words, *around[1].split()[:8]]))
                families.append(k)
    return texts, np.array(families)


def train(corpus: list[str]) -> tuple[list[Model], np.ndarray]:
    """A model for each family, and its score above which a passage is no longer unknown.

    Half of the passages train the models; the score is set on the other half, between text of the corpus
    (all but one in a thousand stay below) and the notices.
    """
    own = feature_sets(pa.array(corpus, pa.string()))
    plain = [p for p, features in zip(corpus, own) if max(similarity(features, k) for k in range(len(FAMILIES))) < CONFIRMED / 2]
    notices, family = varied_notices(plain)
    texts = paragraph_features(pa.array([*notices, *plain], pa.string()))
    family = np.r_[family, np.full(len(plain), -1)]
    half = np.arange(len(family)) % 2 == 0
    models, unknown = [], []
    for k in range(len(FAMILIES)):
        own = (family == k) | (family < 0)
        models.append(fit(texts.take(half & own), (family[half & own] == k).astype(float), evidence=0.5, common=1.0))
        scores, known = logit(models[k].predict(texts.take(~half & own))), family[~half & own] == k
        below, above = np.quantile(scores[~known], 0.999) if (~known).any() else -2.0, np.quantile(scores[known], 0.02)
        unknown.append(min((below + above) / 2, above))
    return models, np.array(unknown)


def logit(p: np.ndarray) -> np.ndarray:
    return np.log(p) - np.log1p(-np.minimum(p, 1 - 1e-12))


def corpus_passages(docs: DataFrame) -> DataFrame:
    """Passages ``p`` from any place in the texts of some documents, both drawn by hash."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(CORPUS_DOCS)
    words = docs.join(F.broadcast(ids), "doc_id").where("trim(text) <> ''").select(F.split("text", r"\s+").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(PASSAGE_WORDS))
    passages = words.select(F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, PASSAGE_WORDS), " "))).alias("p"))
    return passages.distinct().orderBy(F.xxhash64("p"), "p").limit(CORPUS_PASSAGES)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every licence notice of a known family, also one that is wrapped over several lines.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``paragraph`` (the line, from 0,
    with the first words that tell the family), ``family``, ``probability`` against the unknown class, and
    ``similarity``, the share of the notice found; one row for each line and family. Null and empty texts have no
    notices; repeated rows give repeated results; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    models, unknown = train(sorted(r.p for r in corpus_passages(docs).collect()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines = pc.split_pattern(batch.column("text").fill_null(""), "\n")
            offsets = lines.offsets.to_numpy()
            words, bounds = word_hashes(lines.flatten(), NO_WORD)
            found = find_passages(words, bounds[offsets - offsets[0]])
            if not found:
                continue
            texts = passage_features(words, [(first, last) for _, first, last, _, _ in found])
            scores = np.stack([logit(m.predict(texts)) for m in models]) - unknown[:, None]
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for i, (family, _, _, telling, share) in enumerate(found):
                if scores[family, i] >= 0:
                    place = int(np.searchsorted(bounds, telling, "right")) - 1, family
                    best[place] = max(best.get(place, (0.0, 0.0)), (share, float(1 / (1 + np.exp(-scores[family, i])))))
            line, family = np.array(sorted(best), np.int64).reshape(-1, 2).T
            row = np.searchsorted(offsets - offsets[0], line, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)),
                pa.array(line - (offsets - offsets[0])[row], pa.int32()),
                pa.array([FAMILIES[k] for k in family], pa.string()),
                pa.array([best[place][1] for place in sorted(best)], pa.float64()),
                pa.array([best[place][0] for place in sorted(best)], pa.float64()),
            ], ["doc_id", "paragraph", "family", "probability", "similarity"])

    return docs.mapInArrow(scan, FOUND)
