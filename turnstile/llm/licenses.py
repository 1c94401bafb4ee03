"""License notices in texts: which license, how much of its notice, and where.

Templates are cut into runs of five words, or one run if they are shorter; winnowing keeps the run with the
smallest hash of every few, as an inverted index from hash to place. Runs of a
text that the index knows pick candidate regions. Each region is
aligned with its template word by word within a band around the places where
they met, which tolerates changed, missing and added words.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import PLAIN, WITH_PUNCTUATION, find_words, hash_spans, mix, pieces

RUN = 5
WINDOW = 4
BAND = 12
MIN_COVERAGE = 0.8

# Short notices as they are put into files, by license identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "All-Rights-Reserved": ["All rights reserved."],
}

# Words are letters and digits; punctuation only separates them.
_KINDS = np.where(WITH_PUNCTUATION == 2, 0, PLAIN).astype(np.uint8)


class Templates(NamedTuple):
    licenses: list[str]
    words: list[np.ndarray]
    lengths: list[int]          # of the runs, in words
    runs: np.ndarray            # sorted hashes of the kept runs
    template: np.ndarray        # template of each
    place: np.ndarray           # word where it begins there


def _runs(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words that lies within one text, and where it begins."""
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = words[:n].copy()
    for k in range(1, length):
        hashes = mix(hashes * np.uint64(3) + words[k:n + k])
    text = np.searchsorted(first, np.arange(len(words)), "right")
    inside = np.flatnonzero(text[:n] == text[length - 1:])
    return hashes[inside], inside


def index_templates(notices: dict[str, list[str]]) -> Templates:
    """Index the notices of each license; a notice needs at least one word."""
    licenses, texts = zip(*((name, text) for name, own in notices.items() for text in own))
    words, kept = [], {}
    for t, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        found = find_words(data, np.array([0, len(data)]), _KINDS)
        words.append(hash_spans(data, found.starts, found.ends)[0])
        hashes, places = _runs(words[-1], found.first, min(RUN, len(words[-1])))
        for i in range(max(1, len(hashes) - WINDOW + 1)):
            least = i + int(np.argmin(hashes[i:i + WINDOW]))
            kept[int(hashes[least]), t, int(places[least])] = None
    runs, template, place = zip(*sorted(kept))
    return Templates(list(licenses), words, sorted({min(RUN, len(w)) for w in words}), np.array(runs, np.uint64), np.array(template), np.array(place))


def align(template: np.ndarray, region: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most words of a template that a region holds in order, and the first and last place of them.

    Word i of the template may stand ``BAND`` places around i + shift.
    """
    # Best matches so far, the latest beginning first among equals, as one number.
    unit, best = 1 << 32, np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(template):
        low, high = max(0, i + shift - BAND), min(len(region), i + shift + BAND + 1)
        if low >= high:
            continue
        before = best[low:high]
        begun = np.where(before >= unit, before, np.arange(low, high)) + unit
        row = np.maximum(best[low + 1:high + 1], np.where(region[low:high] == word, begun, 0))
        best[low + 1:high + 1] = np.maximum.accumulate(np.maximum(row, best[low]))
        best[high + 1:] = np.maximum(best[high + 1:], best[high])
    return int(best[-1] // unit), int(best[-1] % unit), int(np.argmax(best == best[-1])) - 1


def _copies(template: np.ndarray, words: np.ndarray, seeds: list[tuple[int, int]], low: int, high: int, least: float):
    """Every copy of a template between two places: how many of its words it has, and its first and last place.

    ``seeds`` are the places of known runs, in order, and where the template would begin for each.
    """
    todo = [(0, len(seeds), low, high)]
    while todo:
        i, j, low, high = todo.pop()
        if i >= j:
            continue
        begin = seeds[i][1]
        start = max(low, begin - BAND)
        n, a, b = align(template, words[start:max(start, min(high, begin + len(template) + BAND))], begin - start)
        if n and n >= least * len(template):
            a, b = start + a, start + b
            yield n, a, b
            # Other copies may stand right before and after this one.
            todo += [(i, bisect_left(seeds, (a,), i, j), low, a), (bisect_left(seeds, (b + 1,), i, j), j, b + 1, high)]
        else:
            while i < j and seeds[i][1] - begin <= BAND:  # later runs of the same region
                i += 1
            todo.append((i, j, low, high))


def find_notices(texts: pa.Array, templates: Templates, least: float) -> list[list[dict]]:
    """Notices in each text with at least a share ``least`` of their words, in order; where several overlap, the fullest."""
    result = []
    for data, bounds in pieces(texts):
        found = find_words(data, bounds, _KINDS)
        words, = hash_spans(data, found.starts, found.ends)
        hits = []
        for length in templates.lengths:
            runs, places = _runs(words, found.first, length)
            known = np.isin(runs, templates.runs)
            hits.append((places[known], runs[known]))
        places, runs = (np.concatenate(x) for x in zip(*hits))
        row = np.searchsorted(found.first, places, "right") - 1
        seeds: dict[tuple, list] = {}
        for place, text, run in zip(places.tolist(), row.tolist(), runs):
            for k in range(np.searchsorted(templates.runs, run), np.searchsorted(templates.runs, run, "right")):
                t = int(templates.template[k])
                seeds.setdefault((text, t), []).append((place, place - int(templates.place[k])))
        notices = [[] for _ in range(len(bounds) - 1)]
        for (text, t), own in seeds.items():
            for n, a, b in _copies(templates.words[t], words, sorted(own), int(found.first[text]), int(found.first[text + 1]), least):
                notices[text].append({
                    "license": templates.licenses[t], "coverage": n / len(templates.words[t]), "words": n,
                    "start": int(found.starts[a] - bounds[text]), "end": int(found.ends[b] - bounds[text])})
        for own in notices:
            chosen: list[dict] = []
            for x in sorted(own, key=lambda x: (-x["words"] * x["coverage"], x["start"], x["license"])):
                if all(x["end"] <= y["start"] or x["start"] >= y["end"] for y in chosen):
                    chosen.append(x)
            result.append(sorted(chosen, key=lambda x: x["start"]))
    return result


def license_notices(text: Column, notices: dict[str, list[str]] = NOTICES, least: float = MIN_COVERAGE) -> Column:
    """Array of the license notices in each whole text, with share of the notice's words and span in bytes.

    Letter case of A-Z and punctuation do not matter. A null or empty text has none.
    """
    templates = index_templates(notices)
    kind = "array<struct<license: string, coverage: double, words: int, start: bigint, end: bigint>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("words", pa.int32()),
                                ("start", pa.int64()), ("end", pa.int64())]))
    return F.arrow_udf(lambda texts: pa.array(find_notices(texts, templates, least), arrow), kind)(text.cast("string"))


def scan_corpus(spark, root: str) -> DataFrame:
    """Every license notice in the documents under ``root``: one row for each, with its document, coverage and span."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return documents.select("doc_id", F.explode(license_notices(F.col("text"))).alias("n")).select("doc_id", "n.*")
