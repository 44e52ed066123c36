"""Finding license notices in documents.

Each template is a sequence of lower-cased words with fingerprints.  Those of a
short template are single words, so many that a text without all of them
covers too little of it.  Longer templates have their runs of four words, and
those of whole license texts are winnowed: of every few neighbouring runs the
one with the smallest hash stays.  The fingerprints form an inverted index,
bounded by the templates.  A document that holds a fingerprint becomes a
candidate for its template, at the offset where the two agree, and a banded
alignment around that offset measures how much of the template is there and
where it starts and ends.  A notice must also name the license that its
template names: 'Released under the X License' is not one of MIT.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.words import Words, runs, slices, text_bytes

RUN = 4
WINDOW = 4
BAND = 12
# Templates of up to so many words are found by single words, those of more than LONG by winnowed runs.
SHORT = 20
LONG = 200

# Common license notices and the short statements that refer to them.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Released under the BSD License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "ISC": (
        "Released under the ISC License.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
    ),
    "All-Rights-Reserved": (
        "All rights reserved.",
    ),
}

# Words up to a version, which is the first number behind a license's name.
_GAP = r"( (?!v?\d)[^ ]+){0,10}"
# How notices name a license, in plain words.  A notice needs each of these that its template has.
MARKS = {
    "MIT": (r"\bmit\b",),
    "Apache-2.0": (rf"\bapache{_GAP} v?2\b",),
    "BSD": (r"\bbsd\b",),
    "ISC": (r"\bisc\b", r"\bprovided that the above copyright\b"),
    "MPL-2.0": (rf"\bmozilla public licen[cs]e{_GAP} v?2\b",),
    "CC0-1.0": (r"\bcc0\b",),
    "All-Rights-Reserved": (r"\ball (\w+ )?rights (\w+ )?reserved\b",),
}

for _license, _kind, _version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                                  ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    _name = f"GNU {_kind} Public License"
    TEMPLATES[_license] = (
        f"This work is licensed under the {_name}, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as published "
        f"by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        f"Licensed under the {_name} v{_version}.",
    )
    MARKS[_license] = (rf"\b{_name.lower()[:-2]}[cs]e{_GAP} v?{_version.replace('.', ' ')}\b",)

for _code, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    TEMPLATES[f"CC-{_code}"] = (
        f"This work is licensed under a Creative Commons {_name} License.",
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
        f"Licensed under CC {_code}.",
        f"Licensed under CC {_code} 4.0.",
    )
    MARKS[f"CC-{_code}"] = (rf"\bcreative commons {_name.lower().replace('-', ' ')}\b(?! (non|share|no))",
                            rf"\bcc {_code.lower().replace('-', ' ')}\b(?! (nc|nd|sa))")

# Whole license texts, in files named by license and number.
for _file in sorted(files("emberlens.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name):
    _license = _file.name.rsplit(".", 2)[0]
    TEMPLATES[_license] = (*TEMPLATES.get(_license, ()), _file.read_text("utf-8"))

# Signs count as spaces and capitals as small letters; bytes of other scripts stay.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    return Words(_PLAIN[data], bounds)


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash, the last of equals, in every ``window`` neighbours."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.empty(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(view)) + window - 1 - np.argmin(view, axis=1))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """The longest common subsequence of a template and the words near ``template position + shift``.

    Returns how many template words match, the first matching word and the one
    after the last.
    """
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    # Column j of row i stands for word i + shift - band + j.
    for i, word in enumerate(template, 1):
        at = np.arange(width) + i - 1 + shift - band
        inside = (at >= 0) & (at < len(words))
        equal = inside & (words[np.clip(at, 0, len(words) - 1)] == word)
        row = np.maximum(best[i - 1, :width] + equal, best[i - 1, 1:])
        best[i, :width] = np.maximum.accumulate(row)
    # The earliest end of a best match, and from there the latest words that give it.
    i, j = len(template), int(np.argmax(best[len(template), :width]))
    first = last = -1
    while i > 0 and best[i, j]:
        at = i - 1 + shift - band + j
        if 0 <= at < len(words) and words[at] == template[i - 1] and best[i, j] == best[i - 1, j] + 1:
            last = at + 1 if last < 0 else last
            first = at
            i -= 1
        elif j and best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j + 1
    return int(best[len(template), width - 1]), first, last


class LicenseIndex:
    """The templates' words and an inverted index of their fingerprints."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float):
        self.names = [name for name, texts in templates.items() for _ in texts]
        words = plain_words(pa.array([text for texts in templates.values() for text in texts], pa.string()))
        hashes = words.hashes()
        self.templates = [hashes[a:b] for a, b in zip(words.first_word[:-1], words.first_word[1:])]
        self.need = [max(1, math.ceil(least * len(template) - 1e-9)) for template in self.templates]
        plain = [self.plain(words, a, b) for a, b in zip(words.first_word[:-1], words.first_word[1:])]
        self.marks = [[mark for mark in MARKS.get(name, ()) if re.search(mark, text)] for name, text in zip(self.names, plain)]
        entries: dict[int, list[tuple[int, int, int]]] = {1: [], RUN: []}
        for t, template in enumerate(self.templates):
            if len(template) <= SHORT:
                # The longest words, as they are rare in other texts.
                size = np.array([len(word) for word in plain[t].split(" ")])
                kept = np.argsort(-size, kind="stable")[:len(template) - self.need[t] + 1]
                keys = set(template[kept].tolist()) if len(template) else set()
                entries[1] += [(int(word), t, k) for k, word in enumerate(template) if int(word) in keys]
            else:
                own = runs(template, RUN)
                entries[RUN] += [(int(own[k]), t, int(k)) for k in (winnow(own) if len(template) > LONG else range(len(own)))]
        # By words in a fingerprint: its hash, template and position there.
        self.prints = {n: (np.array([e[0] for e in rows], np.uint64), *(np.array([e[i] for e in rows], np.int64) for i in (1, 2)))
                       for n, rows in ((n, sorted(rows)) for n, rows in entries.items())}

    @staticmethod
    def plain(words: Words, first: int, end: int) -> str:
        """Words of a slice with one space between them."""
        return b" ".join(words.data[words.starts[first]:words.ends[end - 1]].tobytes().split()).decode(errors="replace") if end > first else ""

    def marked(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of words at which a fingerprint starts."""
        return np.union1d(*(np.flatnonzero(np.isin(self.hashes(hashes, n), prints[0])) for n, prints in self.prints.items()))

    @staticmethod
    def hashes(words: np.ndarray, n: int) -> np.ndarray:
        return words if n == 1 else runs(words, n)

    def find(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Notices in a document: template, matching words, first word, word after the last."""
        found = []
        for n, (prints, templates, positions) in self.prints.items():
            own = self.hashes(words, n)
            low, high = (np.searchsorted(prints, own, side) for side in ("left", "right"))
            at = np.repeat(np.arange(len(own)), high - low)
            entry = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            template, shift = templates[entry], at - positions[entry]
            for t in np.unique(template).tolist():
                mine = template == t
                shifts, first, count = np.unique(shift[mine], return_index=True, return_counts=True)
                if len(self.templates[t]) > LONG:
                    # Of shifts that one band covers, the most frequent one stands for all.
                    _, group = np.unique(shifts // (self.band(t) // 2), return_inverse=True)
                    most = np.lexsort((-count, group))
                    most = most[np.unique(group[most], return_index=True)[1]]
                    shifts, first = shifts[most], first[most]
                found += [(t, *place) for place in self._places(t, words, list(zip(at[mine][first].tolist(), shifts.tolist())))]
        return found

    def band(self, t: int) -> int:
        """How far words may be from their place; whole license texts leave room for added lines."""
        return max(BAND, len(self.templates[t]) // 20)

    def _places(self, t: int, words: np.ndarray, candidates: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Where a template stands, given words of the document and the shifts at which they agree with it.

        Whole notices are placed first, then those with other words in places,
        then those with words added or left out.  Each keeps to the words that
        the others leave, so neighbours do not hide or mix with each other.
        """
        template, need = self.templates[t], self.need[t]
        n, band, taken = len(template), self.band(t), []
        for least, even in ((n, True), (need, True), (need, False)):
            for at, shift in candidates:
                i = bisect_right(taken, (at + 1,))
                low, high = taken[i - 1][1] if i else 0, taken[i][0] if i < len(taken) else len(words)
                if at < low:
                    continue
                if even:
                    start, end = max(low, shift), min(high, shift + n)
                    same = np.flatnonzero(words[start:end] == template[start - shift:end - shift])
                    if len(same) >= least:
                        insort(taken, (start + int(same[0]), start + int(same[-1]) + 1, shift, len(same)))
                elif np.isin(template, words[max(low, shift - band):max(0, min(high, shift + n + band))]).sum() >= need:
                    matched, first, last = align(template, words[low:high], shift - low, band)
                    if matched >= least:
                        insort(taken, (low + first, low + last, shift, matched))
        places, low = [], 0
        for i, (first, last, shift, matched) in enumerate(taken):
            if matched < n:
                high = taken[i + 1][0] if i + 1 < len(taken) else len(words)
                matched, first, last = align(template, words[low:high], shift - low, band)
                first, last = low + first, low + last
            places.append((matched, first, last))
            low = last
        return places


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    templates: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end``.

    ``coverage`` is the matched share of the template's words, at least
    ``least``; ``start`` and ``end`` count characters.  Of overlapping notices
    of one license the one with more matching words stays, the earlier of
    equals.  Documents without notices, null and empty texts give no rows;
    repeated rows repeat theirs.  Other columns are ignored.
    """
    chosen = TEMPLATES if templates is None else templates
    names = ["doc_id", "license", "coverage", "start", "end"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(chosen, least)
        for part in slices(batches, "text"):
            words = plain_words(part.column("text"))
            hashes = words.hashes()
            rows, out = [], []
            for row in np.unique(words.row[index.marked(hashes)]).tolist():
                first, end = words.first_word[row], words.first_word[row + 1]
                found = [(index.names[t], n, n / len(index.templates[t]), a, b) for t, n, a, b in index.find(hashes[first:end])
                         if all(re.search(mark, index.plain(words, first + a, min(first + b + 1, end))) for mark in index.marks[t])]
                taken: list[tuple] = []
                for name, n, share, a, b in sorted(found, key=lambda x: (-x[1], x[3], x[0])):
                    if all(name != other[0] or b <= other[2] or a >= other[3] for other in taken):
                        taken.append((name, share, a, b))
                start = words.bounds[row]
                raw = text_bytes(part.column("text").slice(row, 1))[0]
                letters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
                for name, share, a, b in sorted(taken, key=lambda x: (x[2], x[0])):
                    rows.append(row)
                    out.append((name, share, int(letters[words.starts[first + a] - start]),
                                int(letters[words.ends[first + b - 1] - start])))
            columns = list(zip(*out)) or [[], [], [], []]
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows, pa.int64())),
                                              *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, start long, end long")
