"""License scans: named phrases, and blocks that contain a license template.

A block is a run of words, somewhat longer than the template and free to cross
line breaks. It carries a template's label when it holds at least a given part
of the template's distinct words, in any order, all that name the license and none
that names another. Where the template gives a version, the block must too. The join that finds such blocks
is exact and never compares all pairs: with words in order of their frequency in
the whole corpus, a block that holds enough of a template must hold one of its
few rarest words, so only the surroundings of those are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.decontaminate import words
from marketlens.llm.text import ROW
from marketlens.session import materialize

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

GNU_TERMS = "under the terms of the gnu {} license as published by the free software foundation either version {} of the license"

#: Notices and opening sentences by which licenses are recognised.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under creative commons attribution noncommercial"),
    ("cc-by-nc-nd", "licensed under creative commons attribution noncommercial noderivatives"),
    ("cc-by-nc-sa", "licensed under creative commons attribution noncommercial sharealike"),
    ("cc-by-sa", "licensed under creative commons attribution sharealike"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-2", GNU_TERMS.format("general public", "2")),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", GNU_TERMS.format("general public", "3")),
    ("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1"),
    ("lgpl-2.1", GNU_TERMS.format("lesser general public", "2 1")),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("lgpl-3", GNU_TERMS.format("lesser general public", "3")),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("agpl-3", GNU_TERMS.format("affero general public", "3")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0"),
    ("epl-2", "made available under the terms of the eclipse public license 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)

#: Words that tell one license or version from another. A block must hold all of
#: them that stand in the template.
NAMES = ("mit", "apache", "noncommercial", "noderivatives", "sharealike", "gnu", "lesser", "affero", "organization", "boost",
         "fee", "mozilla", "eclipse", "unencumbered", "2", "3")
#: Words that a block must not hold unless they stand in the template: they
#: name a stricter or another license with nearly the same notice.
OTHERS = ("noncommercial", "noderivatives", "noderivs", "sharealike", "lesser", "library", "affero", "organization")
#: Words by which a block may be longer than its template.
SLACK = 16


def phrase_places(tokens: str, phrases: dict[str, str]) -> Column:
    """All places (at, label) where the words of a phrase stand in a row."""
    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()
        starts = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: _all(
            [F.coalesce(F.get(F.col(tokens), i + at) == part, F.lit(False)) for at, part in enumerate(parts)]))
        return F.when(F.array_contains(F.col(tokens), parts[0]), F.transform(
            starts, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))).otherwise(
            F.array().cast("array<struct<at: bigint, label: string>>"))

    return F.concat(*[places(*phrase) for phrase in phrases.items()])


def _all(conditions: list[Column]) -> Column:
    first, *others = conditions
    for other in others:
        first = first & other
    return first


def template_words(docs: DataFrame, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """The distinct words of each template by frequency in ``docs``, rarest
    first: template (its number), label, word, place, length, all ``words`` and
    ``reach``, the words of a block."""
    spark = docs.sparkSession
    rows = [(i, label, text) for i, (label, text) in enumerate(templates)]
    split = (spark.createDataFrame(rows, "template int, label string, text string")
             .select("template", "label", F.array_distinct(words("text")).alias("words"),
                     (F.size(words("text")) + SLACK).alias("reach")))
    known = sorted({w for _, _, text in rows for w in text.split()})
    used = (docs.select(F.explode(F.filter(words("text"), lambda w: w.isin(known))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))
    entries = (split.withColumn("word", F.explode("words")).join(used, "word", "left")
               .groupBy("template", "label", "words", "reach")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("ranked")))
    return entries.select("template", "label", "words", "reach", F.size("words").alias("length"),
                          F.posexplode("ranked.word").alias("place", "word"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = 0.8) -> DataFrame:
    """The licenses that each document names.

    Words are runs of letters, digits and other characters outside ASCII, in
    lower case. ``phrases`` maps phrases to labels; ``templates`` are pairs of
    label and text, of which a block must hold ``containment`` of the distinct
    words, all of its ``NAMES`` and no other license's (``OTHERS``). Needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no words and no license; repeated rows get equal results.

    Returns one row per document: doc_id, n_words, n_base (places of phrases),
    first_word and last_word (first and last such place, else null),
    base_labels, labels (distinct, in order, joined by commas) and score, the
    largest part of a template found in a block, 1 where a phrase stands.
    """
    ranked = materialize(template_words(docs, templates))
    needed = F.ceil(F.col("length") * containment)
    # The rarest words of a template: without one of them too few are left.
    prefix = ranked.filter(F.col("place") <= F.col("length") - needed)
    rare = [r["word"] for r in prefix.select("word").distinct().collect()]
    known = sorted({*OTHERS, *(w for r in ranked.select("words").distinct().collect() for w in r["words"])})
    reach = max((r["reach"] for r in ranked.select("reach").distinct().collect()), default=1)
    found = docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", words("text").alias("tokens"))

    def around(at: Column) -> Column:
        """The words less than ``reach`` away from one; those of no template are left empty."""
        first = F.greatest(at - (reach - 1), F.lit(0))
        last = F.least(at + (reach - 1), F.size("tokens") - 1)
        near = F.transform(F.sequence(first, last), lambda i: F.get("tokens", i))
        return F.struct(F.get("tokens", at).alias("word"),
                        F.transform(near, lambda w: F.when(w.isin(known), w).otherwise("")).alias("near"))

    places = F.filter(F.transform("tokens", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    stored = materialize(found.select(
        ROW, "doc_id", F.size("tokens").cast("long").alias("n_words"),
        phrase_places("tokens", PHRASES if phrases is None else phrases).alias("places"),
        F.transform(places, around).alias("surroundings")))
    blocks = (stored.select(ROW, F.inline("surroundings")).join(F.broadcast(prefix), "word")
              .filter(F.size(F.array_intersect("near", "words")) >= needed))
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("reach") + 1, F.lit(1)))
    held = F.transform(starts, lambda at: F.slice("near", at, F.col("reach")))
    names = F.array_intersect("words", F.array(*map(F.lit, NAMES)))
    others = F.array_except(F.array(*map(F.lit, OTHERS)), F.col("words"))
    named = F.filter(held, lambda block: (F.size(F.array_except(names, block)) == 0) & ~F.arrays_overlap(block, others))
    sizes = F.transform(named, lambda block: F.size(F.array_intersect(block, F.col("words"))))
    part = F.coalesce(F.array_max(sizes), F.lit(0)) / F.col("length")
    matched = (blocks.withColumn("part", part).filter(F.col("part") >= containment).groupBy(F.col(ROW).alias("_block_row"))
               .agg(F.collect_set("label").alias("similar"), F.max("part").alias("part")))
    base = F.array_distinct(F.col("places.label"))
    similar = F.coalesce("similar", F.array().cast("array<string>"))
    return (stored.join(matched, F.col(ROW) == F.col("_block_row"), "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, similar)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("part", F.lit(0.0))).alias("score")))
