"""License notices in texts: MinHash lookup of overlapping windows, then exact containment.

Every text is read in overlapping windows of five-word shingles, in three window sizes that
fit short and long notices. A window's smallest shingle under each of 16 hash functions is
looked up among those of the templates. A notice that fills a quarter of its window is met
with a probability above 0.99. Each meeting is then verified: at least 80 % of the
template's shingles must stand in the text around the window. Notices of related licenses
differ in a word or two; where several fit the same words, the best one counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meridian.llm.wordhash import PUNCTUATION, gram_hashes, mix, text_slices, words_of

SHINGLE = 5
HASHES = 16
MIN_CONTAINMENT = 0.8
# Shingles per window, by how many a template has.
WINDOWS = (4, 16, 64)
# Standard notices, as the licenses' publishers word them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, HASHES, dtype=np.uint64)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return gram_hashes(words_of(data, offsets, PUNCTUATION), SHINGLE)


def _template_index(templates) -> tuple[list[np.ndarray], dict[int, list[tuple[np.ndarray, dict[int, set[int]]]]]]:
    """Each template's shingles and, per window size and hash function, which template has which minimum."""
    sets, index = [], {w: [(np.zeros(1 << 16, bool), {}) for _ in _SEEDS] for w in WINDOWS}
    for i, (_, text) in enumerate(templates):
        raw = np.frombuffer(text.encode(), np.uint8)
        grams = np.unique(_shingles(raw, np.array([0, len(raw)]))[1])
        sets.append(grams)
        window = next((w for w in WINDOWS if len(grams) <= w), WINDOWS[-1])
        for (seen, owners), seed in zip(index[window], _SEEDS, strict=True):
            least = int(mix(grams ^ seed).min())
            seen[least & 0xFFFF] = True
            owners.setdefault(least, set()).add(i)
    return sets, index


def find_licenses(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """(doc_id, license, containment, first_word): each license noticed in a document, once, at its best match.

    ``first_word`` counts words from 0. Null texts and texts without notices have no rows;
    repeated rows are each searched. Case, punctuation and line breaks do not matter.
    ``templates`` are (license, text) pairs; whole license texts may be given as well as notices.
    """

    def search(row: np.ndarray, grams: np.ndarray, word: np.ndarray) -> dict[tuple[int, str], tuple[float, int]]:
        met: set[tuple[int, int]] = set()
        hashed = [mix(grams ^ seed) for seed in _SEEDS]
        for window, tables in index.items():
            step = max(1, window // 4)
            pad = -len(grams) % step
            for values, (seen, owners) in zip(hashed, tables, strict=True):
                if not owners:
                    continue
                least = np.concatenate([values, np.full(pad, ~np.uint64(0))]).reshape(-1, step).min(1)
                for k in (1, 2):  # four neighbouring steps make a window
                    if len(least) > k:
                        least[:-k] = np.minimum(least[:-k], least[k:])
                hits = np.flatnonzero(seen[(least & np.uint64(0xFFFF)).astype(np.int64)])
                met.update((int(h) * step, t) for h in hits for t in owners.get(int(least[h]), ()))
        found: list[tuple[float, int, str, np.ndarray]] = []
        for at, t in met:
            low, high = max(0, at - len(sets[t])), at + len(sets[t]) + 2 * WINDOWS[-1]
            inside = row[low:high]
            known = np.isin(grams[low:high], sets[t])
            for r in np.unique(inside[known]):
                places = low + np.flatnonzero(known & (inside == r))
                share = len(np.unique(grams[places])) / len(sets[t])
                if share >= MIN_CONTAINMENT:
                    # Where the notice itself stands: the stretch of its length with the most of its shingles.
                    ends = np.searchsorted(places, places + len(sets[t]))
                    most = int(np.argmax(ends - np.arange(len(places))))
                    places = places[most : ends[most]]
                    found.append((-share, int(places[0]), templates[t][0], places))
        best: dict[tuple[int, str], tuple[float, int]] = {}
        names = {name: i for i, (name, _) in enumerate(templates)}
        taken = np.full(len(grams) if found else 0, -1)
        for less, first, name, places in sorted(found, key=lambda m: m[:3]):
            others = (taken[places] >= 0) & (taken[places] != names[name])
            if 2 * others.sum() <= len(places):  # else a better notice stands here
                taken[places[~others]] = names[name]
                best.setdefault((int(row[first]), name), (-less, -int(word[first])))
        return best

    sets, index = _template_index(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                row, grams, word = _shingles(data, offsets)
                if not len(grams):
                    continue
                opening = np.searchsorted(row, np.arange(end - first))  # each row's first shingle
                best = sorted(search(row, grams, word).items())
                rows = [r for (r, _), _ in best]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first).take(pa.array(rows, pa.int64())),
                        pa.array([name for (_, name), _ in best], pa.string()),
                        pa.array([share for _, (share, _) in best], pa.float64()),
                        pa.array([-at - int(word[opening[r]]) for r, (_, (_, at)) in zip(rows, best, strict=True)], pa.int64()),
                    ],
                    names=["doc_id", "license", "containment", "first_word"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, license string, containment double, first_word long")
