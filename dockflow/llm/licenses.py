"""Find license notices in texts by diagonal voting.

Every run of three words of a corpus is joined with its places in the known notices.  A hit votes for the
diagonal where the notice would begin in the text.  Where words were added or left out, the votes of one
notice lie on neighbouring diagonals, which are merged; a notice is found if enough of it was hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.words import LETTER_DIGIT_WORDS, hash_words, slices, span_hashes, text_bytes, window_starts, word_spans

GRAM = 3
DRIFT = 5  # diagonals between the votes of one notice
LEAST_VOTES = 2  # on a diagonal of a notice


@dataclass(frozen=True)
class Notice:
    """A license's words; a phrase has to stand there as a whole, of other notices a share will do."""

    label: str
    text: str
    share: float = 0.5

    @property
    def is_phrase(self) -> bool:
        return self.share == 1


#: Phrases that name a license.
BASE_PHRASES = [Notice("mit", "under the MIT License", 1), Notice("apache-2", "Apache License, Version 2", 1), Notice("cc-by-nc", "CC BY-NC", 1)]
MORE_PHRASES = [
    Notice("gpl-3", "GNU General Public License, version 3", 1),
    Notice("gpl-3", "GNU General Public License v3", 1),
    Notice("gpl-2", "GNU General Public License, version 2", 1),
    Notice("gpl-2", "GNU General Public License v2", 1),
    Notice("lgpl", "GNU Lesser General Public License", 1),
    Notice("agpl-3", "GNU Affero General Public License", 1),
    Notice("mpl-2", "Mozilla Public License, v. 2.0", 1),
    Notice("mpl-2", "Mozilla Public License, version 2.0", 1),
    Notice("bsd", "under the BSD License", 1),
    Notice("cc-by-sa", "CC BY-SA", 1),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1),
    Notice("cc0", "CC0 1.0 Universal", 1),
]

#: The sentences by which each license grants its rights.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
           "to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of every run of three words."""
    words = hash_words(texts, LETTER_DIGIT_WORDS)
    starts = window_starts(words, GRAM)
    text = words.text[starts]
    return text, starts - words.first[text], span_hashes(words.hashes, starts, starts + GRAM).view(np.int64)


def notice_places(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """The places of all runs of three words in the notices, which have at least three words each."""
    notice, place, gram = _grams(pa.array([n.text for n in notices]))
    grams = np.bincount(notice, minlength=len(notices))
    rows = [
        (int(g), int(n), int(p), int(grams[n]), notices[n].label, float(notices[n].share), 0 if notices[n].is_phrase else DRIFT)
        for n, p, g in zip(notice, place, gram, strict=True)
    ]
    return spark.createDataFrame(rows, "gram long, notice int, place int, grams int, label string, share double, drift int")


def license_spans(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """Where ``text`` has one of the notices: ``doc_id``, ``notice`` (its number), ``label``, ``start``, ``end`` and ``share``.

    Places are words from 0, ``end`` exclusive; ``share`` is how much of the notice stands there.  Up to two
    words next to a changed one may lie outside a span.  Words are runs of digits, letters (A to Z in lower case) and non-ASCII characters.  A null text has
    none.  ``doc_id`` is unique.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                text, place, gram = _grams(texts)
                ids = batch.column(0).slice(at, len(texts)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(place), pa.array(gram)], ["doc_id", "at", "gram"])
                at += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    places = F.broadcast(notice_places(docs.sparkSession, notices))  # as many rows as the notices have words
    votes = docs.select("doc_id", "text").mapInArrow(grams, f"doc_id {id_type}, at long, gram long").join(places, "gram")
    votes = votes.withColumn("diagonal", F.col("at") - F.col("place"))
    same = Window.partitionBy("doc_id", "notice", "diagonal")
    votes = votes.withColumn("votes", F.count("*").over(same)).where((F.col("drift") == 0) | (F.col("votes") >= LEAST_VOTES))
    along = Window.partitionBy("doc_id", "notice").orderBy("diagonal", "at")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift"), F.lit(False))
    merged = votes.withColumn("apart", apart.cast("long")).withColumn("span", F.sum("apart").over(along))
    spans = merged.groupBy("doc_id", "notice", "label", "span", "share").agg(
        F.min("at").alias("start"), (F.max("at") + GRAM).alias("end"), (F.count_distinct("place") / F.first("grams")).alias("found")
    )
    return spans.where(F.col("found") >= F.col("share")).select("doc_id", "notice", "label", "start", "end", F.col("found").alias("share"))


def count_words(text: Column | str) -> Column:
    """How many words a text has; a null text has none."""

    def count(texts: pa.Array) -> pa.Array:
        counts = [np.zeros(0, np.int64)]
        for part in slices(texts):
            data, offsets = text_bytes(part)
            counts.append(np.diff(np.searchsorted(word_spans(data, offsets, LETTER_DIGIT_WORDS)[0], offsets)))
        return pa.array(np.concatenate(counts))

    return F.arrow_udf(count, "long")(text)
