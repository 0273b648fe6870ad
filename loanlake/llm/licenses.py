"""Detect licences in a file tree using only built-in DataFrame functions.

Headers and licence files are matched to templates by TF-IDF cosine similarity. Vectors are stored
as (passage, term, weight) rows and joined on term to compute dot products. A file without its own
notice inherits the licence of the nearest ancestor folder that has a licence file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_union,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from loanlake.frames import make_unique_column_name
from loanlake.llm.license_texts import (
    LICENSE_KEYWORD_PATTERN,
    RIGHTS_RESERVED,
    TEMPLATES,
)
from loanlake.llm.scratch import Stage, staging, materialise
from loanlake.llm.skew import salted_join
from loanlake.session import adaptive_broadcasts_only

UNRECOGNISED = "NOASSERTION"

# Matches names such as LICENSE, COPYING.LESSER or licence-apache-2.0.txt, but not license.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)"
    r"(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
)
_PARAGRAPH_END_PATTERN = r"\n\s*\n"
_SENTENCE_END_PATTERN = r"""[.!?]["')\]]*\s+"""
_RESULT_COLUMNS = ("license", "cosine", "basis", "license_path")


def _tokenize(text_col: str) -> Column:
    """Split into lowercase terms, normalising "licence" to "license" and keeping versions whole."""
    normalised = replace(lower(text_col), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"\d+(?:\.\d+)?|\p{L}+"), 0)


def _folder(path_col: str) -> Column:
    """Return the path components of a file's parent folder."""
    parts = F.filter(split(path_col, "/"), lambda part: ~part.isin("", "."))
    return F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))


def _extract_candidate_passages(keyword_pattern: str) -> Column:
    """Extract passages that may state a licence, each tagged with its largest ``scope``.

    Scopes, from smallest to largest: sentence, line, paragraph, section (consecutive matching
    paragraphs) and full licence file.
    """

    def split_and_filter(texts: Column, separator: str) -> Column:
        segments = flatten(transform(texts, lambda text: split(text, separator)))
        return F.filter(segments, lambda segment: segment.rlike(keyword_pattern))

    def tag_with_scope(passages: Column, scope: int) -> Column:
        scope_field = lit(scope).alias("scope")
        return transform(
            passages, lambda passage: struct(passage.alias("passage"), scope_field)
        )

    def expand_scopes(sections: Column) -> Column:
        paragraphs = split_and_filter(sections, _PARAGRAPH_END_PATTERN)
        lines = split_and_filter(paragraphs, r"\R")
        sentences = split_and_filter(
            array_union(lines, paragraphs), _SENTENCE_END_PATTERN
        )
        full_text = F.filter(
            array("text"), lambda _: col("path").rlike(_LICENSE_FILE_PATTERN)
        )
        levels = [sentences, lines, paragraphs, sections, full_text]
        levels = [*map(array_except, levels, levels[1:]), full_text]
        return concat(
            *(tag_with_scope(level, scope) for scope, level in enumerate(levels))
        )

    # Blank out paragraphs without a keyword; the extra newlines then mark section boundaries.
    masked_paragraphs = transform(
        split("text", _PARAGRAPH_END_PATTERN),
        lambda part: when(part.rlike(keyword_pattern), part).otherwise(""),
    )
    sections = split(btrim(array_join(masked_paragraphs, "\n\n"), lit("\n")), r"\n{4,}")
    # Bind the sections to a lambda argument so that Spark evaluates them once for all scopes.
    return when(
        col("text").rlike(keyword_pattern),
        flatten(transform(array(sections), expand_scopes)),
    )


def _count_template_terms(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    names, texts = zip(
        *((name, text) for name, texts in templates.items() for text in texts)
    )
    template_texts = spark.range(1, numPartitions=1).select(
        posexplode(lit(list(texts))).alias("template", "text")
    )
    license_name = lit(list(names))[col("template")].alias("license")
    terms = template_texts.select(
        "template", license_name, explode(_tokenize("text")).alias("term")
    )
    return terms.groupBy("template", "license", "term").count()


def _count_passage_terms(passages: DataFrame) -> DataFrame:
    """Deduplicate passages and return the ``count`` of each ``term`` per passage ``digest``."""
    unique_passages = passages.select("digest", "passage").distinct()
    terms = unique_passages.select(
        "digest", explode(_tokenize("passage")).alias("term")
    )
    return terms.groupBy("digest", "term").count()


def _compute_idf(files: DataFrame, terms: DataFrame, num_files: int) -> DataFrame:
    """Return each term's row count in ``terms`` (``uses``) and smoothed ``idf`` over full texts."""
    file_terms = files.select(explode(array_distinct(_tokenize("text"))).alias("term"))
    vocabulary = terms.groupBy("term").agg(count("*").alias("uses"))
    doc_frequencies = vocabulary.join(
        file_terms.groupBy("term").count(), "term", "left"
    )
    idf = 1 + log((num_files + 1) / (coalesce("count", lit(0)) + 1))
    return doc_frequencies.select("term", "uses", idf.alias("idf"))


def _compute_tfidf_weights(term_counts: DataFrame, id_col: str) -> DataFrame:
    """Convert ``count`` and ``idf`` to a TF-IDF ``weight``, L2-normalised per ``id_col``."""
    weight = (1 + log("count")) * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy(id_col)))
    return term_counts.withColumn("weight", weight / norm).drop("count", "idf", "uses")


def _match_templates(
    passage_terms: DataFrame, template_terms: DataFrame, idf: DataFrame
) -> DataFrame:
    """Return the most similar ``license`` and its ``cosine`` similarity per passage ``digest``."""
    passage_weights = salted_join(
        passage_terms, idf, ["term"], "digest", row_counts="uses"
    )
    passage_weights = _compute_tfidf_weights(passage_weights, "digest")
    template_weights = _compute_tfidf_weights(
        idf.join(broadcast(template_terms), "term"), "template"
    )
    template_weights = template_weights.withColumnRenamed("weight", "their_weight")
    similarities = passage_weights.join(broadcast(template_weights), "term").groupBy(
        "digest", "template", "license"
    )
    similarities = similarities.agg(
        F.round(F.sum(expr("weight * their_weight")), 9).alias("cosine")
    )
    best_matches = similarities.groupBy("digest").agg(
        F.max(struct("cosine", "license")).alias("best")
    )
    return best_matches.select("digest", "best.*")


def _best_match(*extra_cols: str) -> Column:
    """Select the top match: licences over "all rights reserved", then by scope, cosine and name."""
    rank = when(col("license") == UNRECOGNISED, 0).when(
        col("license") == RIGHTS_RESERVED, 1
    )
    return F.max(
        struct(rank.otherwise(2), "scope", "cosine", "license", *extra_cols)
    ).alias("best")


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame, stage: Stage
) -> DataFrame:
    """Return the best licence file in the nearest ancestor folder that has one, per ``file``.

    Each distinct folder is resolved only once.
    """
    folder_licenses = license_files.groupBy(_folder("path").alias("ancestor")).agg(
        _best_match("path")
    )
    files = files.filter(col("path").isNotNull()).select(
        "file", _folder("path").alias("folder")
    )
    folders = stage(files.groupBy("folder").agg(count("*").alias("files")), "folders")
    ancestors = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    nearest_licenses = (
        salted_join(ancestors, folder_licenses, ["ancestor"], "folder")
        .groupBy("folder", "files")
        .agg(max_by("best", "depth").alias("best"))
    )
    resolved = salted_join(
        files,
        stage(nearest_licenses, "nearest"),
        ["folder"],
        "file",
        row_counts="files",
    )
    return resolved.select(
        "file", "best.license", "best.cosine", lit("inherited"), "best.path"
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Add each file's applicable licence, based on ``path`` and ``text``, and drop ``text``.

    ``license`` is a key of ``templates`` and ``cosine`` is its similarity score. ``basis`` is
    ``header``, ``license_file`` or ``inherited``, and ``license_path`` is the declaring file. All
    four are null if no licence applies. A licence file that matches no template, even an empty one,
    yields ``NOASSERTION`` and blocks inheritance from higher folders.

    Sentences, lines and paragraphs matching ``keyword_pattern`` anywhere in the file are compared,
    as is each sequence of consecutive matching paragraphs. A licence takes precedence over "all
    rights reserved"; ties are broken by larger scope, higher similarity, then the name that sorts
    last. Null text is treated as empty, and a file with a null path inherits nothing. Each row is
    treated as a separate file, even if its path is duplicated.
    """
    file_id_col = make_unique_column_name(files.columns, "file")
    passages_col = make_unique_column_name(files.columns, "passages")
    scanned = files.withColumns(
        {
            file_id_col: monotonically_increasing_id(),
            passages_col: _extract_candidate_passages(keyword_pattern),
        }
    )
    scanned = materialise(scanned.drop("text", *_RESULT_COLUMNS), "scanned_files")
    paths = scanned.select(col(file_id_col).alias("file"), "path")
    passages = scanned.select(col(file_id_col).alias("file"), inline(passages_col))
    passages = passages.withColumn("digest", unhex(md5("passage")))

    with adaptive_broadcasts_only(files.sparkSession), staging() as stage:
        template_terms = stage(
            _count_template_terms(files.sparkSession, templates), "template_terms"
        )
        passage_terms = stage(_count_passage_terms(passages), "passage_terms")
        all_terms = passage_terms.select("term").union(template_terms.select("term"))
        idf = stage(_compute_idf(files, all_terms, scanned.count()), "idf")
        matches = _match_templates(passage_terms, template_terms, idf)
        matches = stage(matches.filter(col("cosine") >= min_cosine), "matches")
        file_matches = salted_join(
            passages.drop("passage"), matches, ["digest"], "file"
        )
        file_matches = (
            file_matches.groupBy("file").agg(_best_match()).select("file", "best.*")
        )

        is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
        license_name = coalesce("license", when(is_license_file, UNRECOGNISED))
        file_matches = stage(
            paths.join(file_matches, "file", "left").withColumn(
                "license", license_name
            ),
            "own",
        )
        basis = when(is_license_file, "license_file").otherwise("header")
        declared = file_matches.filter("license IS NOT NULL").select(
            "file", "license", "cosine", basis, "path"
        )
        inherited = _resolve_inherited_licenses(
            file_matches.filter("license IS NULL"),
            file_matches.filter(is_license_file),
            stage,
        )
        resolved_licenses = materialise(
            declared.union(inherited).toDF(file_id_col, *_RESULT_COLUMNS), "licenses"
        )
    # Force a sort-merge join: the results have a row for nearly every file, even if small on disk.
    return (
        scanned.drop(passages_col)
        .join(resolved_licenses.hint("merge"), file_id_col, "left")
        .drop(file_id_col)
    )
