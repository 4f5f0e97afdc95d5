"""Finds license notices and other known phrases in documents, changed ones too.

Every word of every document is joined, by the hash of it and the next word, to
the places in the templates where these two stand. The following words must
agree as well before a place gets a vote. Votes are summed by diagonal, the
distance between a word's place in the document and in the template: a copy
votes for one diagonal, a copy with words added or left out for a few
neighbouring ones, which are merged. A span counts if it holds enough of the
template.

Everything is DataFrame operations, and documents are read once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: all of ASCII but letters and digits

#: (label, phrase) of common notices, as their words read without marks.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license "
            "as published by the free software foundation"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _template_places(docs: DataFrame, templates: list[tuple[str, str]], size: int, percent: int) -> DataFrame:
    """One row per run of ``size`` words of each template (of all its words, if it has fewer)."""
    rows = []
    for number, (label, phrase) in enumerate(templates):
        words = [w for w in re.split(_BETWEEN, phrase.lower()) if w]
        if len(words) < 2:
            raise ValueError(f"a template needs two words: {phrase!r}")
        run = min(size, len(words))
        places = len(words) - run + 1
        rows += [(number, label, phrase, at, words[at], words[at + 1], words[at + 2:at + run], run, places,
                  len(words) * (100 - percent) // 100) for at in range(places)]
    return docs.sparkSession.createDataFrame(
        rows, "template int, label string, phrase string, at int, w0 string, w1 string, more array<string>, "
              "run int, places int, slack int").withColumn("pair", F.xxhash64("w0", "w1"))


def find_phrases(docs: DataFrame, templates: list[tuple[str, str]], id_column: str = "doc_id", text: str = "text",
                 size: int = 5, percent: int = 75) -> DataFrame:
    """Where the templates, pairs (label, phrase), occur: (``id_column``, ``n_words``, ``spans``) of every document.

    Each span has ``label``, ``phrase``, ``first`` and ``last`` (word positions from
    0) and ``share``, the part of the template's runs of ``size`` words that it holds,
    at least ``percent`` %. A template of up to ``size`` words must thus stand there
    unchanged, and each of its places is a span of its own. Words are runs of
    ASCII letters and digits and of all other characters beyond ASCII; case doesn't matter.

    NULL and empty texts have no words. Repeated rows are each reported; rows
    that share an id but not the text are judged apart. Other columns are ignored.
    """
    places = _template_places(docs, templates, size, percent)
    words = docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("hash"),
                        _words(F.col(f"`{text}`")).alias("words"))
    # The NULL after the last word stands for the document itself; its position is the number of words.
    read = words.select("id", "hash", "words", F.posexplode(F.array_append("words", F.lit(None))).alias("pos", "word"))
    following = F.get("words", F.col("pos") + 1)
    same = (F.xxhash64("word", following) == F.col("pair")) & (F.col("word") == F.col("w0")) & (following == F.col("w1")) \
        & (F.slice("words", F.col("pos") + 3, F.col("run") - 2) == F.col("more"))
    key = ["id", "hash", "template"]
    votes = read.join(F.broadcast(places), same, "left").filter("template is not null or word is null") \
        .groupBy(*key, (F.col("pos") - F.coalesce("at", F.lit(0))).alias("diagonal")).agg(
            F.collect_set("at").alias("at"), F.min("pos").alias("first"), F.max(F.col("pos") + F.col("run") - 1).alias("last"),
            *[F.first(c).alias(c) for c in ("label", "phrase", "places", "slack")], F.count("*").alias("n"))

    in_order = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("slack"), F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(in_order)) \
        .groupBy(*key, "group").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"), F.min("first").alias("first"),
            F.max("last").alias("last"), *[F.first(c).alias(c) for c in ("label", "phrase", "places")], F.max("n").alias("n"))
    span = F.struct("label", "phrase", F.col("first"), F.col("last"), (F.col("found") / F.col("places")).alias("share"))
    itself = F.col("template").isNull()
    return merged.groupBy("id", "hash").agg(
        F.max(F.when(itself, F.col("first"))).cast("long").alias("n_words"), F.max(F.when(itself, F.col("n"))).alias("copies"),
        F.sort_array(F.collect_list(F.when(F.col("found") * 100 >= F.col("places") * percent, span))).alias("spans")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))) \
        .select(F.col("id").alias(id_column), "n_words", "spans")
