"""Detect the license of every file in a directory tree, without Python UDFs.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. A file without a notice inherits its license from the nearest enclosing
folder that has a license file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from logtally.functions.columns import evaluate_once
from logtally.llm.inputs import deduplicate_by_id
from logtally.llm.license_templates import ALL_RIGHTS_RESERVED, build_default_templates
from logtally.operators.joins import join_lookup, with_group_aggregates
from logtally.workspace import Store, intermediate_tables, materialized

UNKNOWN_LICENSE = "NOASSERTION"
# Keywords that mark a passage as a candidate license notice.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|rights reserved|(?:released|distributed) under"
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:-[^/]*)?(?:\.(?:txt|md|rst))?\z"
)
_WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
# A notice may be a line, a sentence, or a paragraph such as a block of a file's header comment.
_PASSAGE_DELIMITERS = (r"\n", r"(?<=[.!?])\s", r"\n[^\p{L}\p{N}\n]*\n")
# IDF for out-of-vocabulary terms: between that of a term in every license (ln 2) and a distinctive one.
_OOV_TERM_WEIGHT = 1.0


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.7,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the license of each row in ``files`` (``doc_id``, ``path``, ``text``).

    ``templates`` has ``license`` and ``text`` columns and defaults to the common licenses.
    Templates are compared with the full text of each license file (LICENSE, COPYING.txt, etc.),
    and with every line, sentence and paragraph matching ``keyword_pattern`` anywhere in any file.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``stated_in`` (the ID of the file
    that declares the license) and ``inherited``. The license is null if none is declared. A
    license file that matches no template yields ``NOASSERTION`` for itself and the files that
    inherit from it, since it may be stricter than the parent folder's license. When a file or
    folder has several matches, a license grant takes precedence over "all rights reserved"; ties
    are broken by highest similarity, then by license name and ID in ascending order.

    Null and empty texts declare no license. A file with a null path belongs to no folder; empty
    and "." path components are skipped. Rows with a null ID are dropped, and duplicate IDs keep
    the row that sorts last. Other columns are ignored. Empty input returns no rows.
    """
    spark = files.sparkSession
    files = deduplicate_by_id(files.select("doc_id", "text", "path")).withColumns(
        {
            "folder": _parent_folder(col("path")),
            "governs": col("path").rlike(_LICENSE_FILE_PATTERN),
        }
    )
    with intermediate_tables(spark) as store:
        notices = store(_extract_notices(files, keyword_pattern))
        templates = build_default_templates(spark) if templates is None else templates
        matches = _compute_similarities(notices, templates, store)
        matches = matches.filter(col("similarity") >= min_similarity)
        declared_licenses = (
            join_lookup(notices.select("doc_id", "key"), matches, ["key"], "inner")
            .groupBy("doc_id")
            .agg(
                F.min(_build_license_match(col("license"), col("similarity"))).alias(
                    "own"
                )
            )
        )
        fallback = when(
            col("governs"),
            _build_license_match(lit(UNKNOWN_LICENSE), lit(None).cast("double")),
        )
        file_licenses = files.drop("text").join(declared_licenses, "doc_id", "left")
        file_licenses = store(
            file_licenses.withColumn("own", coalesce("own", fallback))
        )

        effective_match = coalesce("own", "above")
        return materialized(
            join_lookup(
                file_licenses, _resolve_inherited_licenses(file_licenses), ["folder"]
            ).select(
                "doc_id",
                "path",
                *(
                    effective_match[name].alias(name)
                    for name in ("license", "similarity", "stated_in")
                ),
                (isnull("own") & isnotnull("above")).alias("inherited"),
            )
        )


def _extract_notices(files: DataFrame, keyword_pattern: str) -> DataFrame:
    """Extract candidate notices as ``doc_id``, ``text`` and ``key`` (a hash of the text)."""
    passages = concat(*(split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS))
    notices = F.filter(passages, lambda passage: passage.rlike(keyword_pattern))
    full_text = when(col("governs"), array("text")).otherwise(array())
    return (
        files.filter(col("governs") | col("text").rlike(keyword_pattern))
        .select("doc_id", explode(array_union(notices, full_text)).alias("text"))
        .withColumn("key", _hash_text("text"))
    )


def _compute_similarities(
    notices: DataFrame, templates: DataFrame, store: Store
) -> DataFrame:
    """Compute the cosine ``similarity`` of each distinct notice to each template it shares a term with.

    IDF is computed over licenses, regardless of how many templates each one has.
    """
    templates = templates.select("license", "text").dropna().distinct()
    license_count = templates.select("license").distinct().count()
    template_tf = _compute_term_frequencies(
        templates.withColumn("template", _hash_text("text")), "license", "template"
    )
    idf = log1p(license_count / count_distinct("license"))
    idf_weights = store(template_tf.groupBy("term").agg(idf.alias("rarity")))
    template_vectors = store(
        _compute_tfidf_vectors(template_tf, idf_weights, "license", "template")
    )

    notice_tf = store(
        _compute_term_frequencies(notices.select("key", "text").distinct(), "key")
    )
    notice_vectors = _compute_tfidf_vectors(
        notice_tf, idf_weights, "key"
    ).withColumnRenamed("weight", "own_weight")
    return (
        join_lookup(notice_vectors, template_vectors, ["term"], "inner")
        .groupBy("key", "license", "template")
        .agg(F.round(F.sum(col("own_weight") * col("weight")), 6).alias("similarity"))
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each ``term`` (a hashed unigram or bigram) in each text."""
    normalized_text = replace(lower("text"), lit("licence"), lit("license"))
    words = regexp_extract_all(normalized_text, lit(_WORD_PATTERN), 0)
    texts = texts.select(*keys, evaluate_once(words).alias("words"))
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms = texts.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, xxhash64("term").alias("term")).count()


def _compute_tfidf_vectors(
    term_freqs: DataFrame, idf_weights: DataFrame, *keys: str
) -> DataFrame:
    """Compute the L2-normalized TF-IDF ``weight`` of each term that occurs in a template."""
    weight = (1 + log("count")) * coalesce("rarity", lit(_OOV_TERM_WEIGHT))
    terms_with_idf = join_lookup(term_freqs, idf_weights, ["term"])
    terms_with_norm = with_group_aggregates(
        terms_with_idf, keys, norm=sqrt(F.sum(weight * weight))
    )
    in_vocab_terms = terms_with_norm.filter(isnotnull("rarity"))
    return in_vocab_terms.select(*keys, "term", (weight / col("norm")).alias("weight"))


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """For each ``folder``, return as ``above`` the nearest license file's match in it or an ancestor."""
    license_files = file_licenses.filter("governs").groupBy(
        col("folder").alias("ancestor")
    )
    path_parts = array_remove(split("folder", "/"), "")
    ancestors = (
        file_licenses.select("folder")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size(path_parts))))
        .withColumn("ancestor", array_join(F.slice(path_parts, 1, col("depth")), "/"))
    )
    return (
        join_lookup(
            ancestors,
            license_files.agg(F.min("own").alias("stated")),
            ["ancestor"],
            "inner",
        )
        .groupBy("folder")
        .agg(max_by("stated", "depth").alias("above"))
    )


def _build_license_match(license_id: Column, similarity: Column) -> Column:
    """Build a license match struct, with fields ordered so that the best match sorts first."""
    precedence = (
        when(license_id == UNKNOWN_LICENSE, 2)
        .when(license_id == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return struct(
        precedence.alias("precedence"),
        (1 - similarity).alias("distance"),
        license_id.alias("license"),
        col("doc_id").alias("stated_in"),
        similarity.alias("similarity"),
    )


def _parent_folder(path: Column) -> Column:
    path_parts = split(path, "/")
    folders = F.slice(path_parts, 1, array_size(path_parts) - 1)
    return array_join(F.filter(folders, lambda part: ~part.isin("", ".")), "/")


def _hash_text(text_col: str) -> Column:
    return unhex(md5(text_col))
