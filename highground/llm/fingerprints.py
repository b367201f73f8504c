"""Build Merkle trees over paragraphs and sections using only built-in Spark functions.

Each line of text is a paragraph. Sections use content-defined chunking: a section ends after a blank line or after
a paragraph whose hash meets the boundary condition (one in eight), so an edit affects only its own section even in
text without blank lines. The root is a SHA-256 over the sections, and each section is hashed over its paragraphs.
Each paragraph is hashed over its sentences, which are the leaves, so single-paragraph texts can still be compared
at a finer granularity. Equal root hashes imply equal texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm.text import WORD_PATTERN, let, total

HASH_CHARS = 64
# Split on exactly one space so that a paragraph can be reconstructed from its sentences.
SENTENCE_SPLIT_PATTERN = "' (?<=[.!?] )'"


def merkle_tree(text: str) -> str:
    """Return a SQL expression that builds the Merkle tree of a text. Null text is treated as empty.

    The expression yields a struct of ``root``, ``sections`` (``hash``, zero-based ``first`` paragraph index,
    ``n_paragraphs``) and ``paragraphs`` (``hash``, ``n_chars``, and ``sentences`` with the same two fields). Each
    level is hashed with a distinct prefix.
    """
    paragraph_expr = let(
        f"named_struct('hash', {_parent_hash('paragraph', 'leaves')}, 'n_chars', length(line), 'sentences', leaves)",
        leaves=f"""transform(split(line, {SENTENCE_SPLIT_PATTERN}),
            sentence -> struct(sha2(concat('sentence:', sentence), 256) AS hash, length(sentence) AS n_chars))""",
    )
    return let(
        f"named_struct('root', {_parent_hash('document', 'sections')}, 'sections', sections, 'paragraphs', paragraphs)",
        lines=f"split(coalesce({text}, ''), '\\n')",
        paragraphs=f"transform(lines, line -> {paragraph_expr})",
        ends=f"""filter(sequence(1, size(lines)),
            n -> n = size(lines) OR paragraphs[n - 1].hash < '2' OR NOT lines[n - 1] RLIKE {WORD_PATTERN})""",
        sections=f"""zip_with(slice(array_prepend(ends, 0), 1, size(ends)), ends, (low, high) -> named_struct(
            'hash', {_parent_hash("section", _slice_nodes("paragraphs", "low", "high"))},
            'first', low, 'n_paragraphs', high - low))""",
    )


def _parent_hash(level: str, children: str) -> str:
    return f"sha2(concat('{level}:', array_join({children}.hash, '')), 256)"


def _slice_nodes(nodes: str, start: str, end: str) -> str:
    """Return a SQL expression for ``nodes[start:end]``, which must be non-empty.

    Avoids ``slice``, which would copy the whole array on every call inside a lambda.
    """
    return f"transform(sequence({start}, {end} - 1), place -> {nodes}[place])"


def tree_similarity(tree: str, other_tree: str) -> str:
    """Return a SQL expression for the similarity of two Merkle trees.

    This is the Jaccard similarity of their distinct sentences, each weighted by its length plus one separator. It
    is 1 if and only if the roots are equal, and 0 if no sentence is shared. Differing roots add one character to
    the denominator, which distinguishes texts that differ only in sentence order or repetition.
    """

    def encode_leaves(tree_expr: str) -> str:
        return f"transform(flatten({tree_expr}.paragraphs.sentences), leaf -> concat(leaf.hash, leaf.n_chars + 1))"

    def sum_weights(leaves_expr: str) -> str:
        return total(
            f"transform({leaves_expr}, leaf -> CAST(substring(leaf, {HASH_CHARS + 1}) AS BIGINT))"
        )

    jaccard = f"{sum_weights('array_intersect(ours, theirs)')} / ({sum_weights('array_union(ours, theirs)')} + 1)"
    return f"IF({tree}.root = {other_tree}.root, 1D, {let(jaccard, ours=encode_leaves(tree), theirs=encode_leaves(other_tree))})"


def with_tree(
    documents: DataFrame, text: str = "text", name: str = "tree"
) -> DataFrame:
    """Add the Merkle tree of a text column without a shuffle; see :func:`merkle_tree`.

    Null and empty texts produce the same tree, with a single empty paragraph. Each input row produces one output
    row, including duplicates, so empty input gives empty output. Other columns pass through, and an existing column
    with the given ``name`` is overwritten.
    """
    # Use a generator so the tree is evaluated once, however many downstream expressions and filters reference it.
    return documents.withColumn(
        name, F.explode(F.array(F.expr(merkle_tree(f"`{text}`"))))
    )


def compare_texts(df: DataFrame, text: str, **other_columns: str) -> DataFrame:
    """Add a text column's root hash as ``fingerprint`` and compare it with other text columns in the same row.

    ``compare_texts(df, "text", draft="old_text")`` also adds ``draft_fingerprint``, and the :func:`tree_similarity`
    as ``near_draft``. Rows are handled as in :func:`with_tree`, and existing columns with these names are overwritten.
    """
    df = with_tree(df, text, "fingerprint")
    for name, column in other_columns.items():
        other_col = f"{name}_fingerprint"
        df = with_tree(df, column, other_col).withColumn(
            f"near_{name}", F.expr(tree_similarity("fingerprint", other_col))
        )
        df = df.withColumn(other_col, F.col(other_col).root)
    return df.withColumn("fingerprint", F.col("fingerprint").root)


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of a corpus, each with ``doc_id`` and ``tree`` columns.

    Only documents whose root hashes differ are expanded, and within them only the sections missing from the other
    version. For duplicate paragraphs or sections, later occurrences count as the unmatched ones. Sections that only
    moved are not reported.

    Returns:
        One row per paragraph of each changed section: ``doc_id``, ``version`` (``old`` or ``new``), the zero-based
        ``section`` and ``paragraph`` indices in that version, ``n_chars``, and ``edited``, which is true if the
        paragraph is missing from the other version's changed sections.
    """
    old_df = old_df.selectExpr("doc_id", "'old' AS version", "tree")
    new_df = new_df.selectExpr("doc_id", "'new' AS version", "tree")
    roots = old_df.unionByName(new_df).selectExpr("*", "tree.root AS hash")
    children_expr = _slice_nodes(
        "tree.paragraphs", "part.first", "part.first + part.n_paragraphs"
    )
    sections = (
        _flag_edited_nodes(roots.dropDuplicates(["doc_id", "version", "hash"]), "hash")
        .filter("edited")
        .selectExpr(
            "doc_id",
            "version",
            f"""inline(transform(tree.sections, (part, number) -> struct(number AS section, part.hash AS hash,
                part.first AS first, {children_expr} AS children)))""",
        )
    )
    paragraphs = (
        _flag_edited_nodes(sections, "section")
        .filter("edited")
        .selectExpr(
            "doc_id",
            "version",
            "section",
            "first",
            "posexplode(children) AS (place, child)",
        )
        .selectExpr(
            "doc_id",
            "version",
            "section",
            "first + place AS paragraph",
            "child.hash",
            "child.n_chars",
        )
    )
    return _flag_edited_nodes(paragraphs, "paragraph").drop("hash")


def _flag_edited_nodes(nodes: DataFrame, order_by: str) -> DataFrame:
    """Flag the nodes left unmatched after pairing equal hashes, in order, across a document's two versions."""
    version_partition = "PARTITION BY doc_id, hash, version"
    other_version_count = f"count(*) OVER (PARTITION BY doc_id, hash) - count(*) OVER ({version_partition})"
    return nodes.withColumn(
        "edited",
        F.expr(
            f"{other_version_count} < row_number() OVER ({version_partition} ORDER BY {order_by})"
        ),
    )
