"""Document fingerprints as Merkle trees over paragraphs and sections, using built-in Spark functions.

Each leaf is the SHA-256 of a newline-delimited paragraph. A section hashes its leaves, and the root hashes the
sections. A section ends at a blank paragraph or at one whose hash is below a threshold (about one in eight).
These boundaries are content-defined, so an insertion does not change later sections. Equal roots imply equal
texts; when roots differ, only the differing branches need to be traversed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm.frames import DOC_ID, pack_columns, let, unpack_columns, sanitize_text


def _node_hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix for domain separation, so a paragraph cannot collide with a list of hashes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_leaf(paragraph: Column, number: Column) -> Column:
    return F.struct(
        _node_hash("paragraph", paragraph).alias("hash"),
        number.alias("paragraph"),
        F.length(paragraph).alias("n_chars"),
    )


def _build_sections(leaves: Column) -> Column:
    def is_section_end(leaf: Column) -> Column:
        return (
            (leaf["n_chars"] == 0)
            | (leaf["hash"] < "2")
            | (leaf["paragraph"] == F.size(leaves) - 1)
        )

    def build_section(nodes: Column) -> Column:
        return F.struct(
            _node_hash("section", F.array_join(nodes["hash"], "")).alias("hash"),
            nodes.alias("leaves"),
        )

    def split_sections(end_indices: Column) -> Column:
        def slice_leaves(last: Column, section_index: Column) -> Column:
            first = F.coalesce(F.get(end_indices, section_index - 1) + 1, F.lit(0))
            return F.slice(leaves, first + 1, last - first + 1)

        return F.transform(F.transform(end_indices, slice_leaves), build_section)

    return let(F.filter(leaves, is_section_end)["paragraph"], split_sections)


def merkle_tree(text: str | Column) -> Column:
    """Build a text's Merkle tree: a ``root`` hash and ``sections``, each with a ``hash`` and ``leaves``.

    Each leaf has ``hash``, ``paragraph`` (its zero-based index) and ``n_chars``. Null text is treated as empty,
    giving one blank paragraph. Runs in time linear in the text length.
    """

    def build_tree(sections: Column) -> Column:
        root = _node_hash("document", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    return let(
        let(
            F.transform(F.split(sanitize_text(text), "\n"), _build_leaf),
            _build_sections,
        ),
        build_tree,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Dice similarity of two trees' paragraph sets, from 0 to 1.

    Each distinct paragraph counts once, weighted by its character count plus one for the line ending.
    """

    def encode_leaves(tree: Column) -> Column:
        leaves = F.flatten(tree["sections"]["leaves"])
        return F.array_distinct(
            F.transform(
                leaves, lambda leaf: F.concat_ws(":", leaf["hash"], leaf["n_chars"] + 1)
            )
        )

    def sum_weights(leaves: Column) -> Column:
        return F.aggregate(
            leaves,
            F.lit(0.0),
            lambda acc, leaf: acc + F.substring_index(leaf, ":", -1).cast("int"),
        )

    def compute_dice(leaf_sets: Column) -> Column:
        return (
            2
            * sum_weights(F.array_intersect(leaf_sets[0], leaf_sets[1]))
            / sum_weights(F.flatten(leaf_sets))
        )

    leaf_sets = F.array(encode_leaves(left), encode_leaves(right))
    return F.when(left["root"] == right["root"], 1.0).otherwise(
        let(leaf_sets, compute_dice)
    )


def fingerprint_documents(
    docs: DataFrame, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Return the Merkle ``tree`` of each row's ``text`` and its root as ``fingerprint``. Duplicate rows are kept."""
    trees_df = docs.select(
        pack_columns(carry), F.explode(F.array(merkle_tree("text"))).alias("tree")
    )
    return unpack_columns(
        trees_df.withColumn("fingerprint", F.col("tree.root")), "fingerprint", "tree"
    )


def compare_texts(
    df: DataFrame, text: str, others: Sequence[str], *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Return the ``fingerprint`` of ``text``, plus ``<name>_fingerprint`` and ``near_<name>`` for each of ``others``.

    ``near_<name>`` is that column's ``tree_similarity`` to ``text``. Nulls are treated as empty, so no result is null.
    """
    # Use a generator expression so each tree is computed once, even when several output columns reference it.
    trees = F.struct(
        *(
            merkle_tree(name).alias(f"tree_{n}")
            for n, name in enumerate([text, *others])
        )
    )
    results = {"fingerprint": F.col("tree_0.root")}
    results |= {
        f"{name}_fingerprint": F.col(f"tree_{n}.root")
        for n, name in enumerate(others, 1)
    }
    results |= {
        f"near_{name}": tree_similarity(F.col("tree_0"), F.col(f"tree_{n}"))
        for n, name in enumerate(others, 1)
    }
    return unpack_columns(
        df.select(pack_columns(carry), F.inline(F.array(trees))).withColumns(results),
        *results,
    )


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find the paragraphs that differ between two outputs of ``fingerprint_documents``, joined on ``doc_id``.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and ``section``, ``paragraph`` and ``n_chars`` from
    the version containing the paragraph. Only unmatched nodes are expanded at each level, so moved paragraphs are
    not reported. A document that appears on only one side or has a null id is reported in full.
    """

    def find_unmatched(sides: list[DataFrame]) -> list[DataFrame]:
        return [
            left.join(right, ["doc_id", "hash"], "left_anti")
            for left, right in (sides, sides[::-1])
        ]

    roots = [
        df.select("doc_id", F.col("tree.root").alias("hash"), "tree.sections")
        for df in (before, after)
    ]
    sections = [
        df.select("doc_id", F.posexplode("sections").alias("section", "node")).select(
            "doc_id", "section", "node.*"
        )
        for df in find_unmatched(roots)
    ]
    leaves = [
        df.select("doc_id", "section", F.inline("leaves"))
        for df in find_unmatched(sections)
    ]
    removed_df, added_df = (
        df.select(
            "doc_id", F.lit(change).alias("change"), "section", "paragraph", "n_chars"
        )
        for df, change in zip(find_unmatched(leaves), ("removed", "added"))
    )
    return removed_df.unionByName(added_df)
