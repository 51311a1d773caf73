"""Document fingerprints: hash trees over sections and paragraphs.

A text's leaves are its paragraphs: its lines, long ones cut where their own words
say so, so that an insertion moves no cut but those beside it. Up to 16 lines form a
section, which a blank line ends early. Every paragraph has a digest, a section's
digest covers those of its paragraphs, and the root covers the sections. Equal roots
mean equal texts; where roots differ, the sections and then the paragraphs that the
other text lacks show where the edit is. All of it is SQL expressions over one row at
a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import whole_text

#: Possessive, so that no text makes the matcher go back or recurse.
SECTION = r"(?:[^\n]++\n?+){1,16}+\n*+|\n++"
#: Long lines are cut after words that end in one of these letters, and after these marks.
LAST_LETTERS, MARKS = "nrнр", "。、，"
PARAGRAPH = (
    rf"\n++|(?!\z)(?:[^\n{LAST_LETTERS}{MARKS}]|[{LAST_LETTERS}](?!\x20)){{0,120}}+"
    rf"(?:[{LAST_LETTERS}]\x20|[{MARKS}])?+\n?+"
)
SHORT = 6  # hex digits of a paragraph's digest that the written fingerprint holds


def hash_tree(text: Column) -> Column:
    """Digests of each section's paragraphs, in order: an array of arrays of hex strings."""
    sections = F.regexp_extract_all(text, F.lit(SECTION), F.lit(0))
    return F.transform(
        sections,
        lambda s: F.transform(
            F.regexp_extract_all(s, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.sha2(p.cast("binary"), 256)
        ),
    )


def section_digests(tree: Column) -> Column:
    return F.transform(tree, lambda paragraphs: F.sha2(F.array_join(paragraphs, "").cast("binary"), 256))


def written_fingerprint(tree: Column) -> Column:
    """The root, then for each section the first digits of its paragraphs' digests: ``root:section.section``."""
    root = F.sha2(F.array_join(section_digests(tree), "").cast("binary"), 256)
    branches = F.transform(tree, lambda paragraphs: F.array_join(F.transform(paragraphs, lambda p: F.left(p, F.lit(SHORT))), ""))
    return F.concat_ws(":", root, F.array_join(branches, "."))


def paragraph_keys(fingerprint: Column) -> Column:
    """The short paragraph digests that a written fingerprint holds."""
    return _keys(F.substring_index(fingerprint, ":", -1))


def _keys(branches: Column) -> Column:
    return F.regexp_extract_all(branches, F.lit("[0-9a-f]{%d}" % SHORT), F.lit(0))


def _numbered(keys: Column) -> Column:
    """The digests in ascending order with repeats told apart: the second ``abcdef`` becomes ``abcdef2``."""
    repeats = F.regexp_extract_all(F.array_join(F.sort_array(keys), ""), F.lit(r"([0-9a-f]{%d})\1*+" % SHORT), F.lit(0))
    return F.flatten(
        F.transform(
            repeats,
            lambda run: F.transform(
                F.sequence(F.lit(1), (F.length(run) / SHORT).cast("int")), lambda i: F.concat(F.left(run, F.lit(SHORT)), i)
            ),
        )
    )


def likeness(keys: Column, other_keys: Column) -> Column:
    """Share of paragraphs, repeats included, that two texts have in common, 0 to 1; two empty texts are alike."""
    both = F.size(keys) + F.size(other_keys)
    common = F.size(F.array_intersect(_numbered(keys), _numbered(other_keys)))
    return F.when(both == 0, 1.0).otherwise(2.0 * common / both)


SECTION_NODE = "struct<key: string, section: int, branch: string>"
PARAGRAPH_NODE = "struct<key: string, section: int, paragraph: int>"


def _lacking(nodes: Column, other_keys: Column, kind: str) -> Column:
    """The nodes (structs of type ``kind`` that begin with ``key``) whose digest the other text lacks, or has fewer times.

    Both sides are sorted together, so the work stays near the texts' length.
    """
    own = F.transform(
        F.arrays_zip(_numbered(nodes["key"]).alias("key"), F.sort_array(nodes).alias("node")),
        lambda x: F.struct(x["key"].alias("key"), F.lit(1).alias("own"), x["node"].alias("node")),
    )
    no_node = F.lit(None).cast(kind).alias("node")
    other = F.transform(_numbered(other_keys), lambda key: F.struct(key.alias("key"), F.lit(0).alias("own"), no_node))
    both = F.sort_array(F.concat(own, other))
    beside = F.arrays_zip(both.alias("x"), F.concat(F.array(F.lit("")), both["key"]).alias("before"))
    only = F.filter(beside, lambda p: (p["x"]["own"] == 1) & (p["x"]["key"] != p["before"]))
    return F.transform(only, lambda p: p["x"]["node"])


def _sections(fingerprint: Column) -> Column:
    """The sections that a written fingerprint holds: ``key``, ``section`` (from 0) and ``branch``."""
    branches = F.filter(F.split(F.substring_index(fingerprint, ":", -1), r"\."), lambda b: b != "")
    return F.transform(
        branches,
        lambda b, i: F.struct(
            F.left(F.sha2(b.cast("binary"), 256), F.lit(SHORT)).alias("key"), i.alias("section"), b.alias("branch")
        ),
    )


def _paragraphs(sections: Column) -> Column:
    return F.flatten(
        F.transform(
            sections,
            lambda s: F.transform(
                _keys(s["branch"]),
                lambda key, i: F.struct(key.alias("key"), s["section"].alias("section"), i.alias("paragraph")),
            ),
        )
    )


def changed_paragraphs(pairs: DataFrame, fingerprint: str, other: str, name: str = "changed") -> DataFrame:
    """Add where one text has paragraphs that the other lacks: (section, paragraph) numbers from 0, in order.

    Both columns hold written fingerprints. Sections that the texts share are passed
    over wherever they stand; only the paragraphs of the rest are compared. What the
    other text has more is found with the columns the other way round. Equal texts
    give an empty array.
    """
    same, none = F.col(fingerprint) == F.col(other), F.lit("")
    sections = [_sections(F.when(same, none).otherwise(F.col(c))).alias(side) for c, side in ((fingerprint, "a"), (other, "b"))]
    rows = pairs.select(F.struct("*").alias("row"), *sections)
    rows = rows.select(
        "row",
        *[
            _paragraphs(_lacking(F.col(own), F.col(than)["key"], SECTION_NODE)).alias(own)
            for own, than in (("a", "b"), ("b", "a"))
        ],
    )
    places = F.transform(
        _lacking(F.col("a"), F.col("b.key"), PARAGRAPH_NODE),
        lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")),
    )
    return rows.select("row.*", F.sort_array(places).alias(name))


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text: ``doc_id``, ``n_chars``, ``fingerprint`` and ``tree``.

    NULL counts as empty; an empty text has a root and no sections. Repeated rows
    get a row each.
    """
    text = whole_text(text_col)
    trees = docs.select(F.col(id_col).alias("doc_id"), F.length(text).cast("bigint").alias("n_chars"), hash_tree(text).alias("tree"))
    return trees.select("doc_id", "n_chars", written_fingerprint(F.col("tree")).alias("fingerprint"), "tree")
