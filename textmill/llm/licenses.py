"""Licence notices in texts, found by comparison with licence templates.

Texts are normalised to lower-case words.  A passage and a template are
compared by the Dice coefficient of their word bigrams.  The coefficient can
only reach the limit if both have similar numbers of bigrams, so templates of
other sizes are skipped without a comparison.  Passages are the lines of a
text, its sentences, its paragraphs and the whole text, so that a one-line notice
is found as well as a licence file.  Notices inside other text, or in comments with
marks on each line, are found by windows of a template's length.  They start where
the text has one of the template's rarer bigrams; a passage without any of these
can't reach the limit.  Related licences differ in a word or a number only, so those
have to be the same in passage and template, however alike the rest is.  Of matches that overlap the likest counts.

A null or empty text has no licence.  Of equally similar templates the first
by name counts.  Template rows without a name or words are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python

#: The least Dice coefficient of a match.
LIKENESS = 0.8

#: Usual short notices and permission texts, by licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Licensed under the BSD License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "This project is licensed under the terms of the BSD license."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All rights reserved", "All rights reserved."),
]

#: Words that only some of several related licences have.
TELLING = frozenset(
    "affero apache bsd commercial derivatives isc lesser library mit mozilla nc nd noncommercial noderivatives sa sharealike".split()
)

_WORD = re.compile(r"[^\W_]+")
#: Ends of lines, sentences and paragraphs.
_ENDS = [re.compile(r"\n"), re.compile(r"(?<=[.!?])\s+|\n"), re.compile(r"\n\s*\n")]


def bigrams(text: str) -> Counter:
    """Word bigrams with their counts; the ends of the text count as words."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return Counter(zip(words, words[1:], strict=False)) if len(words) > 2 else Counter()


def telling(grams: Counter) -> set[str]:
    """The words that tell related licences apart, and the digits of version numbers."""
    return {word for word, _ in grams if word in TELLING or (len(word) == 1 and word.isdecimal())}


class TemplateIndex:
    """Templates by their number of bigrams."""

    def __init__(self, templates: list[tuple[str, str]], limit: float = LIKENESS):
        self.limit = limit
        self.by_size: dict[int, list[tuple[str, Counter]]] = defaultdict(list)
        for name, text in sorted(set(templates)):
            if grams := bigrams(text):
                self.by_size[grams.total()].append((name, grams))
        # 2 min(m, n) / (m + n) must reach the limit.
        span = limit / (2 - limit)
        largest = int(max(self.by_size, default=0) / span)
        fitting = {n: [m for m in sorted(self.by_size) if min(m, n) >= span * max(m, n)] for n in range(1, largest + 1)}
        self.fitting = {n: sizes for n, sizes in fitting.items() if sizes}
        longest = max((len(w) for ts in self.by_size.values() for _, g in ts for pair in g for w in pair), default=0)
        #: Template and place of the bigrams of which every match has one.
        self.starts: dict[tuple[str, str], list[tuple[str, Counter, int, int]]] = defaultdict(list)
        #: Templates too short for that are compared with the passages of every text.
        self.any_text = False
        for name, text in sorted(set(templates)):
            words = _WORD.findall(text.lower())
            pairs = list(zip(words, words[1:], strict=False))
            missing = int((len(words) + 1) * (1 - span) + 1e-9)
            # Long words are rare ones.
            rare = sorted(set(pairs), key=lambda pair: (-len(pair[0] + pair[1]), pair))[: missing + 1]
            self.any_text |= 0 < len(words) and len(rare) <= missing
            for at, pair in enumerate(pairs):
                if pair in rare:
                    self.starts[pair].append((name, bigrams(text), at, len(words)))
        #: A passage with more characters than this for its size has other words.
        self.most_chars = largest * (longest + 40)

    def best(self, passage: str) -> tuple[float, str] | None:
        """The likeness and name of the likest template that reaches the limit."""
        if len(passage) > self.most_chars:
            words = sum(1 for _ in _WORD.finditer(passage))
            if words + 1 not in self.fitting:
                return None
        grams = bigrams(passage)
        found = None
        for size in self.fitting.get(grams.total(), ()):
            for name, own in self.by_size[size]:
                likeness = 2 * (grams & own).total() / (grams.total() + size)
                if likeness >= self.limit and (found is None or (-likeness, name) < (-found[0], found[1])) and telling(grams) == telling(own):
                    found = likeness, name
        return found

    def passages(self, text: str) -> list[tuple[float, str, int, int]]:
        """Negative likeness, name, and first word and the one after the last, of the passages that are like a template."""
        spans = {(0, len(text))}
        for ends in _ENDS:
            at = 0
            for end in ends.finditer(text):
                spans.add((at, end.start()))
                at = end.end()
            spans.add((at, len(text)))
        places = [word.start() for word in _WORD.finditer(text)]
        matches = ((self.best(text[a:b]), a, b) for a, b in spans)
        return [(-match[0], match[1], bisect_left(places, a), bisect_left(places, b)) for match, a, b in matches if match]

    def windows(self, words: list[str], hits: list[int]) -> list[tuple[float, str, int, int]]:
        """The same for windows of ``words``, where bigrams of templates are at ``hits``."""
        found, seen = [], set()
        for hit in hits:
            for name, own, at, size in self.starts[words[hit], words[hit + 1]]:
                start = max(hit - at, 0)
                if (start, id(own)) in seen:
                    continue
                seen.add((start, id(own)))
                window = ["", *words[start : start + size], ""]
                grams = Counter(zip(window, window[1:], strict=False))
                likeness = 2 * (grams & own).total() / (grams.total() + own.total())
                if likeness >= self.limit and telling(grams) == telling(own):
                    found.append((-likeness, name, start, start + len(window) - 2))
        return found

    def scan(self, text: str | None) -> list[tuple[str, float]]:
        """Each licence in the text with its best likeness, ordered by name."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        hits = [i for i, pair in enumerate(zip(words, words[1:], strict=False)) if pair in self.starts]
        if not hits and not self.any_text:
            return []
        found: dict[str, float] = {}
        taken: list[tuple[int, int]] = []
        for likeness, name, first, end in sorted({*self.passages(text), *self.windows(words, hits)}):
            if all(end <= a or b <= first for a, b in taken):
                taken.append((first, end))
                found.setdefault(name, -likeness)
        return sorted(found.items())


def license_column(spark: SparkSession, text: Column, templates: list[tuple[str, str]], limit: float = LIKENESS) -> Column:
    """An array of ``license`` and ``likeness`` for each text."""
    ready_for_python(spark)
    index = spark.sparkContext.broadcast(TemplateIndex(templates, limit))

    @F.pandas_udf("array<struct<license: string, likeness: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"license": n, "likeness": x} for n, x in index.value.scan(t)] for t in texts], dtype=object)

    return scan(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, the likest one first in ``license``."""
    docs = read_columns(spark, data_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", license_column(spark, F.col("text"), TEMPLATES).alias("licenses"))
    best = F.reduce(
        "licenses", F.expr("cast(null as struct<license: string, likeness: double>)"),
        lambda a, x: F.when(a.isNull() | (x["likeness"] > a["likeness"]), x).otherwise(a),
    )
    return found.withColumn("best", best).select("doc_id", "best.license", "best.likeness", "licenses")
