"""Find licence notices in texts by an index of rare words and their positions.

1. One pass counts in how many texts each licence word occurs.  A notice is
   indexed under its rarest words, each with its position and a weight that
   grows with its rarity (inverse document frequency).
2. A second pass looks up these words in every text.  A word at place ``p`` of a
   text and at place ``q`` of a notice proposes that the notice starts at
   ``p - q``.  There the notice's other rare words are expected at their own
   relative places; the share of their weight that is found is the score.
3. A proposal with a sufficient score counts only if the notice's key phrases
   stand there word by word.

Plain phrases, such as a licence's name, are indexed by their rarest word alone
and must stand in full.  Everything runs on built-in functions: no row leaves
its partition, and a text takes time in proportion to its length.

Words are runs of ASCII letters, digits and any characters beyond ASCII, with
A-Z in lower case.

Defined cases: a null text counts as empty, an empty one has no words and no
labels; repeated rows give repeated results; other columns are only kept if
named; with an empty table all licence words are equally rare.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands between words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Rare words that a notice is indexed under.
RARE_WORDS = 4
# A notice's key phrases may end this many words after its usual end, for words put in between.
SLACK = 8


@dataclass(frozen=True)
class Notice:
    """A notice of a licence, the label it gives, and the phrases it cannot lack."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Names that give a label wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual wordings of notices.
NOTICES = (
    Notice("mit", "released under the MIT License", ("mit license",)),
    Notice("apache", "licensed under the Apache License, Version 2.0", ("apache license",)),
    Notice("gpl", "licensed under the GNU General Public License", ("gnu general public license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the Software), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0", ("except in compliance with the license", "apache org licenses")),
    Notice("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation",
           ("gnu general public license",)),
    Notice("lgpl", "GNU Lesser General Public License", ("gnu lesser general public license",)),
    Notice("agpl", "GNU Affero General Public License", ("gnu affero general public license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met", ("redistribution and use in source and binary forms", "with or without modification")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted", ("for any purpose with or without fee",)),
    Notice("mpl", "Mozilla Public License", ("mozilla public license",)),
    Notice("epl", "Eclipse Public License", ("eclipse public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Notice("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("commons attribution 4 0",)),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
           ("commons attribution sharealike",)),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           ("commons attribution noncommercial 4 0",)),
)


def split_words(text: str) -> list[str]:
    """The words of a notice or phrase, which hold ASCII characters only."""
    return re.findall("[0-9a-z]+", text.lower())


def words(text: Column) -> Column:
    """The words of a text, in order."""
    # The Kelvin sign is the only character beyond ASCII whose lower case is an ASCII letter.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def rarity(docs: DataFrame, vocabulary: list[str], text_column: str = "text") -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` over all texts."""
    wanted = F.array(*map(F.lit, vocabulary))
    # The empty word stands for the text itself, so one count gives both.
    found = docs.select(F.explode(F.array_append(F.array_intersect(wanted, words(F.col(text_column))), "")).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {word: math.log(1 + (1 + counts.get("", 0)) / (1 + counts.get(word, 0))) for word in vocabulary}


@dataclass(frozen=True)
class Entry:
    """An indexed notice or phrase: its rare words as (word, place, share of the weight)."""

    label: str
    is_phrase: bool
    n_words: int
    rare: tuple[tuple[str, int, float], ...]
    key_phrases: tuple[str, ...]


def build_index(idf: dict[str, float], notices: tuple[Notice, ...], phrases: dict[str, str]) -> list[Entry]:
    """Index every notice under its rarest words and every phrase under its rarest one."""

    def entry(label: str, text: str, keys: tuple[str, ...], is_phrase: bool) -> Entry:
        found = split_words(text)
        rarest = sorted(set(found), key=lambda w: (-idf[w], w))[:1 if is_phrase else RARE_WORDS]
        total = sum(idf[w] for w in rarest)
        return Entry(label, is_phrase, len(found), tuple((w, found.index(w), idf[w] / total) for w in rarest), keys)

    return ([entry(label, phrase, (" ".join(split_words(phrase)),), True) for phrase, label in phrases.items()]
            + [entry(n.label, n.text, n.key_phrases, False) for n in notices])


def _places(found: Column, index: list[Entry], min_score: float) -> Column:
    """All places in the words ``found`` where an entry stands, with its number and score."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, entry in enumerate(index):
        for word, at, _ in entry.rare:
            postings.setdefault(word, []).append((number, at))
    lookup = F.create_map(*[x for word, entries in postings.items() for x in (F.lit(word), F.array(*[
        F.struct(F.lit(number).alias("entry"), F.lit(at).alias("at")) for number, at in entries]))])
    entries = F.array(*[F.struct(
        F.lit(e.n_words).alias("n_words"), F.lit(e.is_phrase).alias("is_phrase"),
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(at).alias("at"), F.lit(share).alias("share")) for w, at, share in e.rare]).alias("rare"),
        F.array(*[F.lit(f" {p} ") for p in e.key_phrases]).alias("keys")) for e in index])

    hits = F.array_compact(F.transform(found, lambda word, at: F.when(word.isin(*postings), at)))
    proposed = F.flatten(F.transform(hits, lambda at: F.transform(lookup[found[at]], lambda p: F.struct(
        p["entry"].alias("entry"), (at - p["at"]).alias("first_word"), entries[p["entry"]].alias("of")))))
    scored = F.transform(proposed, lambda p: F.struct(
        p["entry"].alias("entry"), p["first_word"].alias("first_word"), p["of"].alias("of"),
        F.aggregate(p["of"]["rare"], F.lit(0.0), lambda total, rare: total + F.when(
            F.get(found, p["first_word"] + rare["at"]) == rare["word"], rare["share"]).otherwise(0.0)).alias("score")))

    def verified(p: Column) -> Column:
        start = F.greatest(p["first_word"], F.lit(0))
        length = p["of"]["n_words"] + F.when(p["of"]["is_phrase"], 0).otherwise(SLACK)
        there = F.concat(F.lit(" "), F.array_join(F.slice(found, start + 1, length), " "), F.lit(" "))
        return (p["score"] >= min_score) & (~p["of"]["is_phrase"] | (p["first_word"] >= 0)) & F.forall(
            p["of"]["keys"], lambda key: F.contains(there, key))

    return F.transform(F.filter(scored, verified), lambda p: F.struct(
        p["entry"].alias("entry"), p["of"]["is_phrase"].alias("is_phrase"), p["first_word"].alias("first_word"), p["score"].alias("score")))


def scan(docs: DataFrame, keep: list[str], notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] = PHRASES,
         min_score: float = 0.5, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with the licences that its text names.

    ``n_words``: words of the text.  ``phrase_places``: first word of every place
    of a phrase, in order.  ``phrase_labels``, ``labels``: labels found by phrases
    alone, and by phrases and notices, distinct and in order.  ``score``: the
    highest score of a notice; a phrase alone counts half, since a licence may be
    named without being granted.
    """
    vocabulary = sorted({w for text in [*phrases, *(n.text for n in notices)] for w in split_words(text)})
    index = build_index(rarity(docs, vocabulary, text_column), notices, phrases)
    labels = F.array(*[F.lit(e.label) for e in index])
    source = docs.select(*keep, words(F.col(text_column)).alias("_words"))
    found = source.select(*keep, F.size("_words").cast("long").alias("n_words"), _places(F.col("_words"), index, min_score).alias("_places"))
    by_phrase = F.filter("_places", lambda p: p["is_phrase"])

    def labels_of(places: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(places, lambda p: labels[p["entry"]])))

    return found.select(
        *keep, "n_words", F.array_sort(F.transform(by_phrase, lambda p: p["first_word"].cast("long"))).alias("phrase_places"),
        labels_of(by_phrase).alias("phrase_labels"), labels_of(F.col("_places")).alias("labels"),
        F.aggregate("_places", F.lit(0.0), lambda best, p: F.greatest(
            best, F.when(p["is_phrase"], p["score"] / 2).otherwise(F.least(p["score"], F.lit(1.0))))).alias("score"))
