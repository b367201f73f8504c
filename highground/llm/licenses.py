"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.sql import quoted
from highground.llm.arrays import SMALL_BATCH_SETTINGS, slice_batches
from highground.llm.license_matching import LicenseMatcher
from highground.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from highground.operators.ranking import first_per_key
from highground.operators.staging import prepare_lookup, stage
from highground.session import with_defaults

LICENSE_FILE_PATTERN = quoted(
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.](?!(py|js|ts|java|go|rs|c|h|cpp|rb)\z)[^/]*)?\z"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the license of each row with ``repo``, ``path`` and ``text``, and drop the ``text`` column.

    A file's own best match takes precedence, wherever it appears in the text. A file with no match inherits from
    the nearest directory in the same repository, its own or an ancestor, that contains a license file. If no
    license file there is recognized, the license is null: unknown terms never fall back to a more permissive
    license higher up.

    Null text is treated as empty, a null path belongs to the root directory, and a null repo is its own
    repository. Ties are broken by license name, then path. Each input row produces one output row, including
    duplicates. Other columns pass through unless they collide with the output columns below. Empty input gives
    empty output.

    Returns:
        The input rows with ``license``, its ``cosine`` similarity, the ``license_path`` of the file that declares
        it, and its ``origin``: ``license_file``, ``header`` or ``inherited``. All four are null if no license applies.
    """
    files_df = files.selectExpr(
        "struct(* EXCEPT (text)) AS file",
        "path",
        "text",
        "md5(text) AS text_key",
        f"coalesce(path RLIKE {LICENSE_FILE_PATTERN}, false) AS is_license_file",
        f"named_struct('repo', repo, 'path', {_parent_directory('path')}) AS directory",
    )
    with with_defaults(files.sparkSession, SMALL_BATCH_SETTINGS):
        matches = prepare_lookup(find_best_matches(files_df, templates, min_cosine))
    files_df = stage(
        files_df.drop("text").join(matches, "text_key", "left").drop("text_key")
    )
    has_own_license = "(is_license_file OR license IS NOT NULL)"
    resolved_df = files_df.join(
        prepare_lookup(_resolve_inherited_licenses(files_df)), "directory", "left"
    ).selectExpr(
        "file",
        f"IF({has_own_license}, license, above.license) AS license",
        f"IF({has_own_license}, cosine, above.cosine) AS cosine",
        f"IF({has_own_license}, path, above.path) AS license_path",
        f"""CASE WHEN is_license_file THEN 'license_file' WHEN {has_own_license} THEN 'header'
            WHEN above IS NOT NULL THEN 'inherited' END AS origin""",
    )
    license_cols = resolved_df.columns[1:]
    passthrough_cols = [
        name
        for name in resolved_df.schema["file"].dataType.names
        if name.lower() not in license_cols
    ]
    return resolved_df.select(
        *(F.col("file")[name].alias(name) for name in passthrough_cols), *license_cols
    )


def find_best_matches(
    texts: DataFrame, templates: Sequence[LicenseTemplate], min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` for each ``text_key`` whose ``text`` matches a template.

    :class:`LicenseMatcher` runs map-side, in the task that reads each text, so only the results are shuffled.
    """

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, min_cosine)
        for batch in slice_batches(batches, "text"):
            records = [
                {"text_key": key, "license": best[0].license, "cosine": best[1]}
                for key, text in zip(*batch.to_pydict().values())
                if (best := matcher.best_match(text or ""))
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    schema = "text_key string, license string, cosine double"
    return texts.select("text_key", "text").mapInArrow(match_batches, schema).distinct()


def compute_template_similarities(
    passages: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Compute the TF-IDF ``cosine`` similarity between each passage and every template that shares a term with it.

    Expects distinct rows of ``passage_key`` and ``passage``.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, min_cosine=0)
        for batch in slice_batches(batches, "passage"):
            records = [
                {
                    "passage_key": key,
                    "license": template.license,
                    "is_grant": template.is_grant,
                    "cosine": cosine,
                }
                for key, passage in zip(*batch.to_pydict().values())
                for template, cosine in matcher.cosines(passage or "")
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    schema = "passage_key string, license string, is_grant boolean, cosine double"
    return passages.select("passage_key", "passage").mapInArrow(score_batches, schema)


def _parent_directory(path: str) -> str:
    """Return a SQL expression for a path's parent directory, without empty or ``.`` segments. The root is ``''``."""
    segments = f"split(coalesce({path}, ''), '/')"
    return f"array_join(filter(slice({segments}, 1, size({segments}) - 1), step -> step NOT IN ('', '.')), '/')"


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """Return the nearest license file as ``above`` for each ``directory`` that has one in itself or an ancestor.

    Directories are deduplicated before the ancestor join, so its size doesn't depend on the files per directory.
    """
    license_files = first_per_key(
        files_df.filter("is_license_file"),
        ["directory"],
        ["cosine DESC", "license", "path"],
    )
    license_files = license_files.selectExpr(
        "directory AS ancestor", "struct(license, cosine, path) AS above"
    )
    directories = (
        files_df.select("directory")
        .distinct()
        .selectExpr("*", "split(directory.path, '/') AS steps")
    )
    ancestors = directories.selectExpr(
        "*", "explode(sequence(0, size(steps))) AS depth"
    ).selectExpr(
        "directory",
        "depth",
        "named_struct('repo', directory.repo, 'path', array_join(slice(steps, 1, depth), '/')) AS ancestor",
    )
    candidates = ancestors.join(prepare_lookup(license_files), "ancestor")
    return first_per_key(candidates, ["directory"], ["depth DESC"]).select(
        "directory", "above"
    )
