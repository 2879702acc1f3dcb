"""License scans: phrases that name a license, and an exact set-similarity join.

The join finds every text block (a line) that holds at least a given share of the
different words of a license notice.  The words of a notice are put in order of their
frequency in the whole corpus, rarest first.  A block that holds ``need`` of a notice's
n words must hold one of its n - need + 1 rarest (prefix filter), have at least ``need``
words (length filter) and, from its first common word on, enough words left on both
sides (position filter).  What passes is counted out, so no match is lost.

Notices are often wrapped, so any run of words across line breaks that is as long as
the notice is a text block too.  Longer runs would gather the words of a notice from all
over a text.

The notices are a small table given by the caller; each task joins its texts with it.
Only the frequencies of the notices' own words are gathered from the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import prepare_python, texts

Notice = tuple[str, str] | tuple[str, str, float]

# Phrases whose words, standing consecutively, name a license.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"),
           ("cc by", "cc-by"), ("mit license", "mit"))
# Notices as they are put on works, the label of each and the share of its words that must
# be there.  Where one word tells a license from another, that is all of them.
NOTICES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation", 1.0),
    ("gpl", "This work is licensed under the GNU General Public License, version 3.", 1.0),
    ("lgpl", "free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License", 1.0),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except "
               "in compliance with the License.", 1.0),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", 0.8),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", 0.8),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     1.0),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", 1.0),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0.", 1.0),
    ("all-rights-reserved", "All rights reserved.", 1.0),
)
# For notices that come without a share of their own.
CONTAINMENT = 0.8

# Words are digits, small letters and all beyond ASCII; A-Z is lower-cased first.
_WORD_BYTES = {*range(48, 58), *range(97, 123), *range(128, 256)}
_TABLE = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())
_LINE_TABLE = _TABLE[:10] + b"\n" + _TABLE[11:]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


def phrase_places(words: list[bytes],
                  phrases: Sequence[tuple[str, str]] = PHRASES) -> list[tuple[str, int]]:
    """(label, number of the first word, from 0) of every place of every phrase."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases:
        sought = f" {phrase} ".encode()
        at, before, counted = joined.find(sought), 0, 0
        while at >= 0:
            counted += joined.count(b" ", before, at)
            found.append((label, counted))
            before, at = at, joined.find(sought, at + 1)
    return found


class NoticeIndex:
    """The notices' words, rarest first, and the notices to try for each rare word."""

    def __init__(self, notices: Sequence[Notice], frequency: dict[bytes, int],
                 containment: float):
        vocabulary = {word for _, text, *_ in notices for word in words_of(text.encode())}
        ranked = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
        self.rank = {word: i for i, word in enumerate(ranked)}
        self.notices = []
        self.lengths: list[int] = []
        self.tried: dict[bytes, list[int]] = {}
        for label, text, *own in notices:
            words = sorted(set(words_of(text.encode())), key=self.rank.__getitem__)
            if not words:
                continue
            need = max(1, math.ceil((own or [containment])[0] * len(words) - 1e-9))
            for word in words[:len(words) - need + 1]:
                self.tried.setdefault(word, []).append(len(self.notices))
            self.notices.append((label, words, need))
            self.lengths.append(len(words_of(text.encode())))

    def matches(self, text: bytes) -> list[tuple[str, int, float]]:
        """(label, line from 0, share of the notice's words) for each place of a notice.

        Those within a line come first, then those that are wrapped, by their first line.
        """
        found = []
        whole: set[tuple[int, int]] = set()
        lines = text.translate(_LINE_TABLE).split(b"\n")
        for number, line in enumerate(lines):
            block = set(line.split())
            tried = {i for word in block.intersection(self.tried) for i in self.tried[word]}
            if not tried:
                continue
            common = sorted(block.intersection(self.rank), key=self.rank.__getitem__)
            for i in sorted(tried):
                label, words, need = self.notices[i]
                if len(block) < need:
                    continue
                first = next(place for place, word in enumerate(words) if word in block)
                if min(len(words) - first, len(common) - common.index(words[first])) < need:
                    continue
                held = sum(word in block for word in words[first:])
                if held >= need:
                    found.append((label, number, held / len(words)))
                    whole.add((i, number))
        return found + self._wrapped(lines, whole) if len(lines) > 1 else found

    def _wrapped(self, lines: list[bytes],
                 whole: set[tuple[int, int]]) -> list[tuple[str, int, float]]:
        """Matches across line breaks; ``whole`` has (notice, line) of those within a line."""
        present = {word for line in lines for word in line.split()}
        tried = {i for word in present.intersection(self.tried) for i in self.tried[word]}
        tried = [i for i in sorted(tried)
                 if len(present.intersection(self.notices[i][1])) >= self.notices[i][2]]
        if not tried:
            return []
        places: dict[bytes, list[tuple[int, int]]] = {}
        at = 0
        for number, line in enumerate(lines):
            inside = line.split()
            for place, word in enumerate(inside, at):
                if word in self.rank:
                    places.setdefault(word, []).append((place, number))
            at += len(inside)
        found = []
        for i in tried:
            label, words, need = self.notices[i]
            spots = sorted((*spot, word) for word in words for spot in places.get(word, ()))
            for first, last, held in _fullest_runs(spots, self.lengths[i], need):
                if first < last and not any((i, n) in whole for n in range(first, last + 1)):
                    found.append((label, first, held / len(words)))
        return found


def _fullest_runs(spots: list[tuple[int, int, bytes]], length: int,
                  need: int) -> Iterator[tuple[int, int, int]]:
    """(first line, last line, different words) of runs of ``length`` words with ``need`` or more.

    ``spots`` are (place, line, word) in order.  Of runs that overlap, the fullest counts.
    """
    held: Counter[bytes] = Counter()
    start, best, best_end = 0, None, -1
    for place, line, word in spots:
        held[word] += 1
        while spots[start][0] <= place - length:
            gone = spots[start][2]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
            start += 1
        if len(held) < need:
            continue
        if best and spots[start][0] > best_end:
            yield best
            best = None
        if not best or len(held) > best[2]:
            best, best_end = (spots[start][1], line, len(held)), place
    if best:
        yield best


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts of the whole corpus each word of a small vocabulary stands."""
    prepare_python(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[bytes] = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                counted.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counted), pa.binary()),
                                          pa.array(list(counted.values()), pa.int64())],
                                         names=["word", "texts"])

    rows = docs.select("text").mapInArrow(run, "word binary, texts long") \
        .groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    return {bytes(row["word"]): row["texts"] for row in rows}


def scan(docs: DataFrame, notices: Sequence[Notice] = NOTICES,
         containment: float = CONTAINMENT) -> DataFrame:
    """The license phrases and notices of every document.

    Returns doc_id, n_words, places (label and first word of each phrase place) and
    notices (label, first line and share for each block that holds enough of the different
    words of a notice: the share that the notice names, or else ``containment``).  NULL and empty texts have neither; repeated rows
    give equal results; other columns are ignored.
    """
    vocabulary = {word for _, text, *_ in notices for word in words_of(text.encode())}
    index = NoticeIndex(notices, word_frequencies(docs, vocabulary), containment)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("line", pa.int64()),
                                 ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, found = [], [], []
            for text in texts(batch.column(1)):
                words = words_of(text)
                counts.append(len(words))
                places.append([{"label": label, "word": word}
                               for label, word in phrase_places(words)])
                found.append([] if index.tried.keys().isdisjoint(words) else
                             [{"label": label, "line": line, "share": share}
                              for label, line, share in index.matches(text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, place),
                 pa.array(found, notice)], names=["doc_id", "n_words", "places", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, places array<struct<label:string,word:long>>, "
             "notices array<struct<label:string,line:long,share:double>>")
