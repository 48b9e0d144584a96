"""License notices in texts, found by phrases and by an exact set-similarity join.

A text is cut into blocks at sentence ends and blank lines. A block holds a notice when it contains
at least THRESHOLD of the different words of the notice, in any order. Words are ordered by how many
blocks hold them, rarest first. If a block and a notice of m words share k words or more, one of the
notice's first m - k + 1 words is among them; only these are joined. The places of a joined word in
block and notice bound how many words can follow in both, which drops most pairs before the words
are compared. All of it is column expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.llm.staging import stored


@dataclass(frozen=True)
class Notice:
    label: str
    text: str


#: Phrases whose words, one after the other, name a license.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: Customary wording of license notices.
NOTICES = (
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0"),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)
#: Share of a notice's different words that a block must contain. Notices of up to nine words must be complete.
THRESHOLD = 0.9

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_BLOCK_END = r"(?<=[.!?])\s+|\n\s*\n"


def _words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _before(phrase: str) -> str:
    """Matches the empty string where ``phrase`` begins, so that places may overlap."""
    words = rf"{_GAP}+".join(_words(phrase))
    return rf"(?i)(?={words}(?!{_WORD}))(?<!{_WORD})"


def _words_between(text: Column, phrase: str) -> Column:
    """Numbers of words before the first place of ``phrase``, from each place to the next, and from the last on."""
    pattern = _before(phrase)
    parts = F.split(F.concat(F.lit(" "), text), pattern, -1)
    return F.when(text.rlike(pattern), F.transform(parts, lambda part: F.regexp_count(part, F.lit(f"{_WORD}+")).cast("bigint")))


def _shared(notice: Notice) -> int:
    """How many different words of ``notice`` a block must contain."""
    return ceil(THRESHOLD * len(set(_words(notice.text))))


def licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, n_words, phrases, labels and score.

    ``phrases`` has label, places (how many), first and last (the words before those places) of each phrase found. Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z. ``labels`` are those of
    phrases and of notices that a block holds, ``score`` is the largest share of a notice's words found
    in such a block, and 1 where a phrase stands. A null text counts as empty: no words, no labels, 0.
    Repeated rows, and rows without id, are searched each on their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col("text")
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    vocabulary = sorted({w for n in notices for w in _words(n.text)})
    known = F.array(*map(F.lit, vocabulary))
    blocks = F.transform(F.split(text, _BLOCK_END, -1), lambda b: F.array_intersect(known, F.split(F.lower(b), f"{_GAP}+", -1)))
    least = min(map(_shared, notices))
    found = [F.struct(F.lit(p.label).alias("label"), _words_between(text, p.text).alias("gaps")) for p in phrases]
    rows = stored(
        own.select(
            F.monotonically_increasing_id().alias("row"), "id", F.regexp_count("text", F.lit(f"{_WORD}+")).cast("bigint").alias("n_words"),
            F.filter(F.array(*found), lambda p: p["gaps"].isNotNull()).alias("phrases"),
            F.filter(blocks, lambda b: F.size(b) >= least).alias("blocks"),
        ),
        "license-blocks",
    )
    each = rows.select("row", F.posexplode("blocks").alias("block", "words"))
    counts = {r["word"]: r["count"] for r in each.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    rare_first = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))

    wanted = []
    for number, notice in enumerate(notices):
        words = [w for w in rare_first if w in set(_words(notice.text))]
        wanted += [(number, notice.label, words, _shared(notice), i, words[i]) for i in range(len(words) - _shared(notice) + 1)]
    prefixes = F.broadcast(spark.createDataFrame(wanted, "notice int, label string, notice_words array<string>, least int, notice_at int, word string"))

    sorted_words = F.array_intersect(F.array(*map(F.lit, rare_first)), "words")
    tokens = each.select("row", "block", sorted_words.alias("words")).select("row", "block", "words", F.posexplode("words").alias("at", "word"))
    could_share = F.least(F.size("words") - F.col("at"), F.size("notice_words") - F.col("notice_at"))
    pairs = tokens.join(prefixes, "word").where((F.size("words") >= F.col("least")) & (could_share >= F.col("least")))
    held = pairs.withColumn("shared", F.size(F.array_intersect("words", "notice_words"))).where("shared >= least")
    similar = held.groupBy("row").agg(F.collect_set("label").alias("similar"), F.max(F.col("shared") / F.size("notice_words")).alias("score"))

    places = F.transform("phrases", lambda p: F.struct(
        p["label"].alias("label"), (F.size(p["gaps"]) - 1).cast("bigint").alias("places"),
        p["gaps"][0].alias("first"), (F.col("n_words") - F.element_at(p["gaps"], -1)).alias("last"),
    ))
    labels = F.array_union(F.transform("phrases", lambda p: p["label"]), F.coalesce("similar", F.array().cast("array<string>")))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
    return rows.join(similar, "row", "left").select(F.col("id").alias(id_col), "n_words", places.alias("phrases"), F.array_sort(labels).alias("labels"), score.alias("score"))
