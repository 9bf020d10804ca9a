"""Licence notices in texts, matched with known templates by their word bigrams.

A notice is a paragraph, a line, or a run of words inside a longer paragraph.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freshline.sources.tables import read_table

#: Notices as their licences ask to state them, and the short forms in common use.
TEMPLATES = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "MIT License",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License 2.0",
    ],
    "bsd": [
        "Licensed under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
        "BSD License",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "all-rights-reserved": ["All rights reserved"],
}
#: GNU licences: words of the full name that tell them apart, and versions.
GNU_LICENSES = {"gpl": ("", ("1", "2", "3")), "lgpl": ("Lesser ", ("2.1", "3")), "agpl": ("Affero ", ("3",))}
#: Creative Commons licences by their elements, and versions.
CC_ELEMENTS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
CC_LICENSES = ("", "nc", "sa", "nd", "nc-sa", "nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _gnu_templates() -> dict[str, list[str]]:
    found = {}
    for short, (word, versions) in GNU_LICENSES.items():
        full = f"GNU {word}General Public License"
        for version in versions:
            long = version if "." in version else f"{version}.0"
            found[f"{short}-{long}"] = [
                f"This work is licensed under the {full}, version {version}", f"Licensed under the {full} v{version}", f"{full} version {version}",
                f"{full} v{version}", f"{full} {long}", f"GNU {short} v{version}", f"GNU {short} version {version}", f"{short} v{version}", f"{short} {version}", f"{short} {long}", f"GNU {short}v{version}", f"the {short}v{version}",
                f"This program is free software: you can redistribute it and/or modify it under the terms of the {full} as published by the"
                f" Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            ]
    return found


def _cc_templates() -> dict[str, list[str]]:
    found = {}
    for kind in CC_LICENSES:
        elements = kind.split("-") if kind else []
        short, full = "-".join(["by", *elements]), "-".join(["Attribution", *[CC_ELEMENTS[e] for e in elements]])
        for version in CC_VERSIONS:
            found[f"cc-{short}-{version}"] = [
                f"CC {short} {version}", f"Licensed under CC {short} {version}", f"Creative Commons {full} {version}",
                f"This work is licensed under a Creative Commons {full} {version} International License.",
            ]
    return found


TEMPLATES |= _gnu_templates() | _cc_templates()
#: Words that tell similar licences apart: names, elements and one-digit parts of versions. A notice has those of its template and no others.
TELLING = frozenset(
    "mit apache bsd mpl mozilla lesser affero nc sa nd noncommercial sharealike noderivatives gpl lgpl agpl".split()
    + [f"{name}v{digit}" for name in ("", "gpl", "lgpl", "agpl") for digit in range(1, 10)] + [str(digit) for digit in range(1, 10)])
#: Smallest Dice coefficient that counts as the same notice.
SIMILARITY = 0.85
WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    """Words in lower case; punctuation does not count, as notices differ in it."""
    return WORD.findall(text.lower())


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    """Pairs of neighbouring words."""
    return set(zip(words, words[1:]))


def telling(words: list[str]) -> frozenset[str]:
    """The words of a passage that tell similar licences apart; v2 is 2, and a version's trailing zero says nothing."""
    return frozenset(word[1:] if word[0] == "v" else word for word in TELLING.intersection(words))


class Templates:
    """Templates by the bigrams they contain."""

    def __init__(self, templates: dict[str, list[str]], similarity: float = SIMILARITY):
        self.similarity = similarity
        known = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        self.sizes = [(name, len(bigrams(words))) for name, words in known]
        self.lengths = [len(words) for _, words in known]
        self.telling = [telling(words) for _, words in known]
        self.holding: dict[tuple[str, str], list[int]] = defaultdict(list)
        for k, (_, words) in enumerate(known):
            for pair in bigrams(words):
                self.holding[pair].append(k)
        # Dice of two sets is at most 2 * smaller / (smaller + larger), so other sizes cannot match.
        stretch = 2 / similarity - 1
        self.bounds = [(size / stretch, size * stretch) for _, size in self.sizes]
        self.longest = max((high for _, high in self.bounds), default=0)

    def best(self, passage: list[str]) -> tuple[str, float] | None:
        """The licence most similar to a passage's words, and its coefficient; the first of equals."""
        own = bigrams(passage)
        if not 0 < len(own) <= self.longest:
            return None
        shared: dict[int, int] = defaultdict(int)
        marks = telling(passage)
        for pair in self.holding.keys() & own:
            for k in self.holding[pair]:
                if self.bounds[k][0] <= len(own) <= self.bounds[k][1] and self.telling[k] == marks:
                    shared[k] += 1
        alike, k = max(((2 * n / (len(own) + self.sizes[k][1]), -k) for k, n in shared.items()), default=(0.0, 0))
        return (self.sizes[-k][0], alike) if alike >= self.similarity else None

    def inside(self, words: list[str]) -> Iterator[tuple[float, int, int, int]]:
        """(similarity, template, first word, end) of every run of words as long as a template and similar to it."""
        places: dict[int, list[int]] = defaultdict(list)
        marks = telling(words)
        possible = {k for k, own in enumerate(self.telling) if own <= marks}
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in self.holding:
                for k in possible.intersection(self.holding[pair]):
                    places[k].append(at)
        for k, found in places.items():
            size, length = self.sizes[k][1], self.lengths[k]
            fewest = max(1, math.ceil(self.bounds[k][0] - 1e-9))  # bigrams that a similar run shares at least
            for first, last in zip(found, found[fewest - 1:]):
                if last - first < length - 1 and telling(self._run(words, first, length)) == self.telling[k]:
                    own = bigrams(words[first:first + length])
                    alike = 2 * sum(k in self.holding.get(pair, ()) for pair in own) / (len(own) + size)
                    if alike >= self.similarity:
                        yield alike, k, first, min(first + length, len(words))

    @staticmethod
    def _run(words: list[str], first: int, length: int) -> list[str]:
        """A run of words, with one more where it ends inside a version: 2 is not 2.1."""
        run = words[first:first + length]
        return words[first:first + length + 1] if run[-1].removeprefix("v").isdigit() else run

    def matches(self, text: str) -> Iterator[tuple[int, str, float]]:
        """(first line, licence, similarity) of each notice.

        A paragraph that is one as a whole, else its lines that are, and the
        most similar runs of words in the rest of the paragraph.
        """
        lines = text.split("\n")
        start = 0
        for end in range(len(lines) + 1):
            if end < len(lines) and lines[end].strip():
                continue
            by_line = [words_of(line) for line in lines[start:end]]
            words = list(chain.from_iterable(by_line))
            if end - start > 1 and (found := self.best(words)):
                yield start, *found
            elif words:
                begins = [0, *accumulate(map(len, by_line))]
                notices = [(start + k, *found) for k, own in enumerate(by_line) if (found := self.best(own))]
                taken = [(begins[line - start], begins[line - start + 1]) for line, _, _ in notices]
                for alike, k, first, last in sorted(self.inside(words), key=lambda run: (-run[0], -self.sizes[run[1]][1], run[2])):
                    if all(last <= begin or first >= stop for begin, stop in taken):
                        taken.append((first, last))
                        notices.append((start + bisect_right(begins, first) - 1, self.sizes[k][0], alike))
                yield from sorted(notices, key=lambda notice: notice[0])
            start = end + 1


def licensed(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """doc_id, line (from 0), license and similarity of every licence notice in the documents.

    Documents without a notice, and missing or empty texts, have no row.
    Repeated rows are reported as often as given; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            rows = [(k, *found) for k, text in enumerate(batch.column(1)) for found in known.matches(text.as_py() or "")]
            if rows:
                at, lines, names, alike = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(lines, pa.int64()), pa.array(names), pa.array(alike, pa.float64())],
                    names=["doc_id", "line", "license", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, line bigint, license string, similarity double")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents state a licence, which one, and where."""
    return licensed(read_table(spark, base_dir, "documents"))
