"""Licence notices in documents, by exact set-similarity join.

Documents are cut into overlapping blocks of words.  A template matches a
block that contains at least its threshold of the template's distinct words.
Words are ordered by how many documents have them, rarest first; a block that
reaches the threshold must then have one of the template's first few words,
and the join is on those words alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .native_text import ascii_lower, words_of


@dataclass(frozen=True)
class Template:
    """A notice to look for.  A phrase must also stand in the text word for word.

    ``name`` is a part that must stand in the block word for word, for notices
    that differ from another licence's in little else.
    """

    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False
    name: str = ""


PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)
# Opening or defining sentences of common licences, in lower case without punctuation.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    *(Template("lgpl", f"under the terms of the gnu {kind} general public license as published by the free software foundation",
               name=f"{kind} general public license") for kind in ("lesser", "library")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc-by", "this work is licensed under a creative commons attribution"),
)
STEP = 64


def document_counts(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs; one row a word reaches the driver."""
    found = F.array_intersect(F.array(*map(F.lit, words)), words_of(ascii_lower(F.col("text"))))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in counts}


def template_blocks(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """All pairs of a block and a template that reach the template's threshold.

    Columns: ``row`` (one number for each row of ``docs``), ``doc_id``,
    ``n_words``, ``start`` (first word of the block), ``label``, ``phrase``,
    ``containment`` and ``places`` (where a phrase stands, in words from 0).
    Documents without a match have one row of nulls.
    """
    split = {t: t.text.split() for t in templates}
    words = sorted({w for ws in split.values() for w in ws})
    counts = document_counts(docs, words)
    order = sorted(words, key=lambda w: (counts.get(w, 0), w))
    longest = max(map(len, split.values()))

    index = []
    for t, ws in split.items():
        ranked = sorted(set(ws), key=order.index)
        need = ceil(t.threshold * len(ranked) - 1e-9)
        for place, word in enumerate(ranked[:len(ranked) - need + 1]):
            index.append((word, place, ranked, need, t.label, t.phrase, ws, t.name))
    # As many rows as the templates have words: bounded whatever the documents are.
    index_rows = F.broadcast(docs.sparkSession.createDataFrame(
        index, "word string, place int, ranked array<string>, need int, label string, phrase boolean, phrase_words array<string>, name string"))
    keys = F.array(*map(F.lit, sorted({i[0] for i in index})))

    cut = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(ascii_lower(F.col("text"))).alias("words"))
    cut = cut.withColumn("n_words", F.size("words").cast("long"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP))
    blocks = F.transform(starts, lambda s: F.struct(s.cast("long").alias("start"), F.slice("words", s + 1, STEP + longest).alias("words")))
    blocks = F.when(F.arrays_overlap("words", keys), F.filter(blocks, lambda b: F.arrays_overlap(b["words"], keys)))
    pairs = (cut.select("row", "doc_id", "n_words", F.explode_outer(blocks).alias("block"))
             .withColumn("ordered", F.array_intersect(F.array(*map(F.lit, order)), "block.words"))
             .withColumn("word", F.explode_outer(F.array_intersect("ordered", keys)))
             .join(index_rows, "word", "left"))
    common = F.array_intersect("ranked", "ordered")
    reach = F.least(F.size("ranked") - F.col("place"), F.size("ordered") - F.array_position("ordered", F.col("word")).cast("int") + 1)
    # The shared word that comes first in the order stands for the pair; the words after it must suffice.
    match = (F.size("ordered") >= F.col("need")) & (reach >= F.col("need")) & (common[0] == F.col("word")) & (F.size(common) >= F.col("need"))
    spaced = F.concat(F.lit(" "), F.array_join("block.words", " "), F.lit(" "))
    match &= (F.col("name") == "") | spaced.contains(F.concat(F.lit(" "), F.col("name"), F.lit(" ")))
    places = F.filter(F.sequence(F.lit(0), F.least(F.lit(STEP), F.size("block.words")) - 1),
                      lambda i: F.slice("block.words", i + 1, F.size("phrase_words")) == F.col("phrase_words"))
    places = F.transform(places, lambda i: i + F.col("block.start"))
    return pairs.select(
        "row", "doc_id", "n_words", F.when(match, F.col("block.start")).alias("start"), F.when(match, F.col("label")).alias("label"), "phrase",
        F.when(match, F.size(common) / F.size("ranked")).alias("containment"),
        F.when(match & F.col("phrase"), places).alias("places"))


def license_report(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per document: where licence phrases stand and which licences its blocks name.

    ``score`` is the share of a notice's words in the best matching block, 0
    without a match.  Null and empty texts have no words and no labels.
    """
    found = template_blocks(docs.select("doc_id", "text"), (*phrases, *notices))
    named = F.col("phrase") & (F.size("places") > 0)
    valid = named | ~F.col("phrase")
    labels = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return (found.groupBy("row", "doc_id", "n_words")
            .agg(F.coalesce(F.sum(F.when(named, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
                 F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
                 labels(named).alias("base_labels"), labels(valid).alias("labels"),
                 F.coalesce(F.max(F.when(valid, F.col("containment"))), F.lit(0.0)).alias("score"))
            .drop("row"))
