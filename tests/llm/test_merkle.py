import hashlib

from sillon.llm.merkle import compare_texts, fingerprint_documents, diff_paragraphs
from tests.builders import frame
from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    runs_python,
    with_conflicting_columns,
)

PARAGRAPHS = [f"paragraph {number}" for number in range(200)]


def reference_merkle_root(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := digest("paragraph", paragraph))
        sections += [""] * (not paragraph or leaf[0] in "01")
    return digest(
        "document", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def test_merkle_roots_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "\n", "a\nb", "b\na", "a\n\nb", prose(1, 900), long_text]
        ),
        (3, "one"),
        (None, "x"),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, rows))
    assert_same_rows(
        fingerprints_df.drop("tree"),
        [(doc_id, reference_merkle_root(text)) for doc_id, text in rows],
    )
    assert len({reference_merkle_root(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )
    assert not runs_python(fingerprints_df)
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_insertion_preserves_other_section_hashes(spark):
    texts = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:3], "new", *PARAGRAPHS[3:]]),
    ]
    trees = [
        row["tree"]
        for row in records(
            fingerprint_documents(documents(spark, texts)).orderBy("doc_id")
        )
    ]
    old_hashes, new_hashes = (
        {section["hash"] for section in tree["sections"]} for tree in trees
    )
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) <= 1


def test_diff_locates_added_and_removed_paragraphs(spark):
    edited = [
        *PARAGRAPHS[:20],
        "inserted",
        *PARAGRAPHS[20:90],
        "changed",
        *PARAGRAPHS[91:150],
        *PARAGRAPHS[151:],
    ]
    before_df = documents(
        spark, [(1, "\n".join(PARAGRAPHS)), (2, "same"), (3, "gone"), (5, "a\nb")]
    )
    after_df = documents(
        spark, [(1, "\n".join(edited)), (2, "same"), (4, None), (5, "b\na")]
    )
    diff_df = diff_paragraphs(
        fingerprint_documents(before_df), fingerprint_documents(after_df)
    )
    first_doc_edits = [
        ("added", 20, 8),
        ("added", 91, 7),
        ("removed", 90, 12),
        ("removed", 150, 13),
    ]
    assert_same_rows(
        diff_df.drop("section"),
        [*((1, *e) for e in first_doc_edits), (3, "removed", 0, 4), (4, "added", 0, 0)],
    )


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    long_text = "\n".join(f"{number:06d}" for number in range(60_000))
    pairs = [
        ("abc\nde", "abc\nxyzw"),
        ("a", "b"),
        (None, ""),
        (None, "a"),
        ("a\na\nb", "a\nc"),
        (long_text, long_text[:209_999]),
    ]
    pairs_df = frame(
        spark,
        "doc_id long, text string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    compared_df = compare_texts(with_conflicting_columns(pairs_df), "text", ["other"])
    assert compared_df.columns == [
        "doc_id",
        "fingerprint",
        "other_fingerprint",
        "near_other",
    ]
    assert_same_rows(
        compared_df.select("doc_id", "near_other"),
        list(enumerate([0.5, 0.0, 1.0, 0.0, 0.5, 2 / 3])),
    )
    assert not runs_python(compared_df)
