"""Merkle tree document fingerprints, using only native Spark expressions.

Each leaf is a paragraph, including its trailing line break. Consecutive paragraphs form sections, and the
root hashes all sections. Section boundaries use content-defined chunking: a section ends at a blank line or
at a paragraph selected by its hash, so an insertion leaves later boundaries and other branches unchanged.

A tree is a struct of ``root`` and ``sections``; each section is a struct of ``digest``, ``first_paragraph`` and
``paragraphs``. A paragraph is encoded as its hash and its length in characters, such as ``9f86…:120``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from postloom.functions.expressions import ColumnOrName, let
from postloom.functions.text import or_empty
from postloom.llm.corpus import document_text

PARAGRAPHS_PER_SECTION = 4

_LEAF_HEX_DIGITS = 32
_PARAGRAPH_PATTERN = r"[^\n]++\n?|\n"


def with_fingerprints(
    documents: DataFrame, paragraphs_per_section: int = PARAGRAPHS_PER_SECTION
) -> DataFrame:
    """Add the Merkle ``tree`` of each full ``text``. Two texts are equal if and only if their root hashes match.

    Null text is treated as empty and yields a tree with no sections. Time and memory are linear in the text
    length. Rows are processed independently, so duplicate rows and nulls in other columns are preserved,
    and empty input yields empty output. An existing ``tree`` column is replaced.
    """
    return documents.withColumn(
        "tree", build_merkle_tree(document_text(), paragraphs_per_section)
    )


def build_merkle_tree(
    text: ColumnOrName, paragraphs_per_section: int = PARAGRAPHS_PER_SECTION
) -> Column:
    """Build the Merkle tree of a text, with roughly ``paragraphs_per_section`` paragraphs in each section."""

    def chunk_leaves(leaves: Column) -> Column:
        def get_section_end(leaf: Column, index: Column) -> Column:
            is_hash_boundary = pmod(xxhash64(leaf), lit(paragraphs_per_section)) == 0
            is_blank = leaf.isin(_make_leaf(lit("\n")), _make_leaf(lit("\r\n")))
            return when(
                is_hash_boundary | is_blank | (index + 1 == size(leaves)), index + 1
            )

        def build_section(start: Column, end: Column) -> Column:
            children = F.slice(leaves, start + 1, end - start)
            digest = _parent_hash("section", children)
            return struct(
                digest.alias("digest"),
                start.alias("first_paragraph"),
                children.alias("paragraphs"),
            )

        def build_sections(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, index: build_section(
                    coalesce(get(ends, index - 1), lit(0)), end
                ),
            )

        return let(array_compact(transform(leaves, get_section_end)), build_sections)

    def add_root(sections: Column) -> Column:
        return struct(
            _parent_hash("document", sections["digest"]).alias("root"),
            sections.alias("sections"),
        )

    paragraphs = regexp_extract_all(or_empty(text), lit(_PARAGRAPH_PATTERN), 0)
    return let(let(transform(paragraphs, _make_leaf), chunk_leaves), add_root)


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity (0 to 1) of two texts' paragraph sets, weighted by character count.

    Short-circuits to 1 when the root hashes match. Duplicate paragraphs within a text are counted once.
    """

    def count_chars(leaves: Column) -> Column:
        return aggregate(leaves, lit(0.0), lambda acc, leaf: acc + _leaf_length(leaf))

    left_leaves, right_leaves = (
        flatten(tree["sections"]["paragraphs"]) for tree in (left, right)
    )
    total_chars = count_chars(array_distinct(left_leaves)) + count_chars(
        array_distinct(right_leaves)
    )
    return when(left["root"] == right["root"], 1.0).otherwise(
        2 * count_chars(array_intersect(left_leaves, right_leaves)) / total_chars
    )


def find_first_difference(left: Column, right: Column) -> Column:
    """Return the zero-based index of the first paragraph that differs, or null if the texts are equal.

    Only the paragraphs of the first differing section are compared.
    """

    def find_first_mismatch(left_digests: Column, right_digests: Column) -> Column:
        matches = zip_with(left_digests, right_digests, lambda x, y: x.eqNullSafe(y))
        return coalesce(array_position(matches, False) - 1, lit(0)).cast("int")

    def find_in_section(index: Column) -> Column:
        left_section = get(left["sections"], index)
        right_section = get(right["sections"], index)
        section_start = coalesce(
            left_section["first_paragraph"], right_section["first_paragraph"]
        )
        return section_start + find_first_mismatch(
            left_section["paragraphs"], right_section["paragraphs"]
        )

    section_index = find_first_mismatch(
        left["sections"]["digest"], right["sections"]["digest"]
    )
    return when(left["root"] != right["root"], let(section_index, find_in_section))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fingerprinted versions of a corpus, returning the paragraphs added to or removed from each document.

    Takes ``doc_id`` and ``tree``. Returns ``doc_id``, ``change`` (``removed`` or ``added``), the ``section`` and
    ``paragraph`` indices in the version containing the paragraph, and its length in ``characters``. Only trees
    and sections whose hashes differ are expanded. A document present in only one version is reported in full.
    Moved paragraphs are not reported. Rows with the same id, including null, are treated as one document.
    """

    def find_unmatched(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
        return nodes.join(
            other_nodes.select("document", "digest"),
            ["document", "digest"],
            "left_anti",
        )

    def select_roots(corpus: DataFrame) -> DataFrame:
        return corpus.select(
            struct("doc_id").alias("document"),
            col("tree.root").alias("digest"),
            "tree.sections",
        )

    def explode_sections(nodes: DataFrame) -> DataFrame:
        exploded = nodes.select(
            "document", posexplode("sections").alias("section", "node")
        )
        return exploded.select("document", "section", "node.*")

    def explode_paragraphs(nodes: DataFrame) -> DataFrame:
        return (
            nodes.drop("digest")
            .select("*", posexplode("paragraphs").alias("place", "digest"))
            .drop("paragraphs")
        )

    old, new = before, after
    for expand_level in (select_roots, explode_sections, explode_paragraphs):
        old, new = expand_level(old), expand_level(new)
        old, new = find_unmatched(old, new), find_unmatched(new, old)
    edits = old.withColumn("change", lit("removed")).unionByName(
        new.withColumn("change", lit("added"))
    )
    paragraph_index = (col("first_paragraph") + col("place")).alias("paragraph")
    return edits.select(
        "document.doc_id",
        "change",
        "section",
        paragraph_index,
        _leaf_length(col("digest")).alias("characters"),
    )


def _make_leaf(paragraph: Column) -> Column:
    return concat_ws(
        ":", substring(sha2(paragraph, 256), 1, _LEAF_HEX_DIGITS), length(paragraph)
    )


def _leaf_length(leaf: Column) -> Column:
    return substring_index(leaf, ":", -1).cast("long")


def _parent_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256)
