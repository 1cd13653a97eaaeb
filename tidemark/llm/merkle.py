"""Fingerprint documents as hash trees over sections and paragraphs.

A text splits into sections at blank lines and into paragraphs at line ends.
The leaves are a paragraph's runs of at most 80 characters, so an edit inside a
long paragraph changes few of them.  Each branch hashes what is below it: equal
roots mean equal texts, and where roots differ, the branches that differ show
where the texts do.  Everything runs on built-in functions.

A fingerprint is the root, a colon, and the leaves in order: eight digits each,
``.`` between paragraphs and ``/`` between sections.  The root is built from
whole SHA-256 hashes; the short leaves only serve to compare texts and to locate
edits.

Defined cases: a null text counts as empty; equal texts have equal
fingerprints; two texts without any character have likeness 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_CHARS = 80
LEAF_DIGITS = 8


def _leaves(paragraph: Column) -> Column:
    """The whole hashes of a paragraph's runs."""
    runs = F.regexp_extract_all(paragraph, F.lit(f"(?s).{{1,{LEAF_CHARS}}}"), F.lit(0))
    return F.transform(runs, lambda run: F.sha2(run, 256))


def _branch(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def fingerprint(text: Column) -> Column:
    """The tree of a text as one string."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    tree = F.transform(sections, lambda s: F.transform(F.split(s, "\n"), _leaves))
    return F.transform(F.array(tree), lambda t: F.concat(root(t), F.lit(":"), _written(t)))[0]


def root(tree: Column) -> Column:
    """The root hash: it covers sections by their hashes, those cover their paragraphs, and those their leaves."""
    return _branch(F.transform(tree, lambda s: _branch(F.transform(s, _branch))))


def _written(tree: Column) -> Column:
    """The first digits of all leaves, as they stand in a fingerprint."""
    def leaves(paragraph: Column) -> Column:
        return F.array_join(F.transform(paragraph, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), "")

    return F.array_join(F.transform(tree, lambda s: F.array_join(F.transform(s, leaves), ".")), "/")


def _leaf_set(print_: Column) -> Column:
    leaves = F.regexp_replace(F.substring_index(print_, ":", -1), "[./]", "")
    return F.array_distinct(F.regexp_extract_all(leaves, F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0)))


def likeness(one: Column, two: Column) -> Column:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    compared = F.transform(F.array(F.struct(_leaf_set(one).alias("a"), _leaf_set(two).alias("b"))), lambda s: (
        2 * F.size(F.array_intersect(s["a"], s["b"])) / F.greatest(F.size(s["a"]) + F.size(s["b"]), F.lit(1))))
    return F.when(one == two, F.lit(1.0)).otherwise(compared[0])


def changed_paragraphs(one: Column, two: Column) -> Column:
    """Places (section, paragraph), from 0, at which two trees differ; none for equal roots."""
    def paragraphs(print_: Column) -> Column:
        sections = F.split(F.substring_index(print_, ":", -1), "/")
        return F.flatten(F.transform(sections, lambda s, i: F.transform(F.split(s, "[.]"), lambda p, k: F.struct(
            i.alias("section"), k.alias("paragraph"), p.alias("leaves")))))

    differing = F.array_union(F.array_except(paragraphs(one), paragraphs(two)), F.array_except(paragraphs(two), paragraphs(one)))
    places = F.transform(differing, lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
    return F.array_sort(F.array_distinct(places))
