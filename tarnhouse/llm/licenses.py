"""Per-file licence detection using only native Spark expressions.

Licence files and the headers of other files are matched against templates by cosine similarity of sparse TF-IDF
vectors. A file that declares no licence inherits from the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tarnhouse.llm.columns import literal_table
from tarnhouse.llm.license_templates import PROPRIETARY, TEMPLATES
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.operators.dedup import first_per_key
from tarnhouse.operators.joins import fits_broadcast, lookup, drop_null_rows
from tarnhouse.operators.staging import stage

MIN_SIMILARITY = 0.5
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?$"
)
_LEGAL_WORDS_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|released under|permission|redistribut|warrant"
# Matches a block of comment lines, a copyright line or, failing those, a sentence.
_PASSAGE_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;).*+\R?)++|^[ \t]*+(?i:copyright).*+|\S.*?(?:[.!?](?=\s)|$)"
# Matches lines with no word characters, or a docstring or block comment delimiter.
_PARAGRAPH_END_PATTERN = r"\n(?:[^\w\n]*+\n)++|\"{3}|'{3}|<!--|-->|/\*|\*/"
_SENTENCE_END_PATTERN = rf"{_PARAGRAPH_END_PATTERN}|(?<=[.!?])\s"
_COPYRIGHT_PATTERN = r"^[^\w\n]*+copyright[^\w\n]++(?:c[^\w\n]++)?\d{4}.*?"
_COPYRIGHT_LINE_PATTERN = rf"(?m){_COPYRIGHT_PATTERN}(?=licen|released|$)"
_TERM_PATTERN = r"[a-z]+|\d+(?:\.\d+)*+"
# Consecutive words needed to match a template. Shorter n-grams ("version 2", the German "mit") occur in ordinary text.
_TEMPLATE_NGRAM_SIZE = 3
_FOLDER_KEY = ("repo", "folder")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, ``repo``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, ``similarity`` to the template, ``declared_in`` (the declaring
    path) and ``origin`` (``license_file``, ``header`` or ``inherited``). All four are null if no licence applies. The
    header consists of every paragraph, comment block, line and sentence, anywhere in the text, that contains a
    template n-gram or a legal keyword; these are scored both individually and combined. A licence file that matches no
    template, even an empty file, is ``NOASSERTION`` and is inherited as usual, so unknown terms aren't overridden.

    Null text has no header, and rows with a null repository or path are excluded from inheritance. Among multiple
    notices, or licence files in one directory, the highest similarity is chosen, with ties broken by name. Within a
    file, any licence takes precedence over "All rights reserved". Duplicate rows are preserved.
    """
    spark = files.sparkSession
    with scratch_tables(spark, "licenses") as materialize:
        scanned = materialize(
            _extract_notices(files, _build_legal_text_pattern(templates))
        )
        notices = scanned.select("file", posexplode("notices").alias("part", "notice"))
        matches = _find_best_matches(
            notices,
            materialize(_build_inverted_index(spark, templates)),
            len(templates),
            min_similarity,
        )
        with_matches = scanned.drop("notices").join(matches, "file", "left")
        declared_license = coalesce(
            "license", when(col("is_license_file"), UNRECOGNISED)
        )
        license_info = struct(
            declared_license.alias("license"),
            "similarity",
            col("path").alias("declared_in"),
        )
        with_declared = materialize(
            with_matches.withColumn(
                "own", when(declared_license.isNotNull(), license_info)
            ).drop("license", "similarity")
        )

        origin = (
            when(col("is_license_file"), "license_file")
            .when(col("own").isNotNull(), "header")
            .when(col("inherited").isNotNull(), "inherited")
        )
        resolved = lookup(
            with_declared, _resolve_inherited_licenses(with_declared), _FOLDER_KEY
        ).withColumn("terms", coalesce("own", "inherited"))
        return stage(
            resolved.select(
                "doc_id", "repo", "path", "terms.*", origin.alias("origin")
            ),
            "licenses",
        )


def _build_legal_text_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex matching a legal keyword or any template n-gram (the whole template if it is shorter)."""
    ngrams = {
        " ".join(words[start : start + _TEMPLATE_NGRAM_SIZE])
        for _, text in templates
        if (words := re.findall(_TERM_PATTERN, text.lower(), re.ASCII))
        for start in range(max(1, len(words) - _TEMPLATE_NGRAM_SIZE + 1))
    }
    return f"{_LEGAL_WORDS_PATTERN}|(?<![a-z]){_build_trie_pattern(sorted(ngrams))}"


def _build_trie_pattern(phrases: Iterable[str]) -> str:
    """Build a trie regex from sorted phrases, allowing any word separators. Shared prefixes are tested only once."""
    separator, word_end = r"[^a-z\d]*+", "(?![a-z])"
    branches = [
        (
            (separator if char == " " else re.escape(char))
            + _build_trie_pattern(phrase[1:] for phrase in group)
            if char
            else word_end
        )
        for char, group in groupby(phrases, lambda phrase: phrase[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _extract_notices(files: DataFrame, legal_pattern: str) -> DataFrame:
    """Extract each file's ``notices``: its header passages, plus the title and full text for licence files."""
    text = col("text")
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    title = regexp_extract(text, r"(?s)\S.*?(?=\n\s*\n|\z)", 0)
    title_and_text = when(is_license_file, array(title, text)).otherwise(array())
    header = when(
        text.rlike(legal_pattern), _extract_header_passages(text, legal_pattern)
    ).otherwise(array())
    return files.select(
        monotonically_increasing_id().alias("file"),
        "doc_id",
        "repo",
        "path",
        array_join(
            F.slice(path_parts, 1, greatest(array_size(path_parts) - 1, lit(0))), "/"
        ).alias("folder"),
        is_license_file.alias("is_license_file"),
        array_distinct(concat(title_and_text, header)).alias("notices"),
    )


def _extract_header_passages(text: Column, legal_pattern: str) -> Column:
    """Return legal passages both joined (a notice can span several) and split (other text dilutes a short notice)."""

    def filter_legal_text(segments: Column) -> Column:
        return F.filter(segments, lambda segment: segment.rlike(legal_pattern))

    passages = filter_legal_text(regexp_extract_all(text, lit(_PASSAGE_PATTERN), 0))
    # On a copyright line, "all rights reserved" is boilerplate, not a licence. Move other legal text to its own line.
    cleaned = regexp_replace(
        text, f"(?im)({_COPYRIGHT_PATTERN})all rights reserved", "$1"
    )
    cleaned = regexp_replace(
        cleaned, f"(?im)({_COPYRIGHT_PATTERN})(?={legal_pattern})", "$1\n"
    )
    paragraphs = transform(
        split(cleaned, _PARAGRAPH_END_PATTERN),
        lambda segment: when(segment.rlike(legal_pattern), segment),
    )
    merged_paragraphs = split(array_join(paragraphs, "\n", ""), r"\n\n++")
    segments = (
        filter_legal_text(split(cleaned, delimiter))
        for delimiter in (_SENTENCE_END_PATTERN, r"\R", rf"{_SENTENCE_END_PATTERN}|\R")
    )
    parts = concat(
        array(array_join(passages, "\n")),
        passages,
        merged_paragraphs,
        paragraphs,
        *segments,
    )
    return F.filter(parts, lambda part: part != "")


def _term_frequencies(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute log-scaled unigram and bigram frequencies. Copyright lines don't identify a licence and are ignored."""
    normalized = replace(
        regexp_replace(lower(text_col), _COPYRIGHT_LINE_PATTERN, ""),
        lit("licence"),
        lit("license"),
    )
    words = col("words")
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return (
        df.withColumn("words", regexp_extract_all(normalized, lit(_TERM_PATTERN), 0))
        .select(*keys, explode(concat(words, array_compact(bigrams))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _inverse_document_frequency(
    num_templates: int, document_frequency: Column
) -> Column:
    return log1p(num_templates / document_frequency)


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's IDF (``rarity``) and ``postings`` in the L2-normalised template vectors.

    IDF is computed over the templates only, so a file's result doesn't depend on the rest of the corpus.
    """
    template_rows = (
        (template_id, *template) for template_id, template in enumerate(templates)
    )
    templates_df = literal_table(
        spark, template_rows, "template int, license string, text string"
    )
    idf = _inverse_document_frequency(
        len(templates), count("*").over(Window.partitionBy("term"))
    )
    tf_idf = col("frequency") * col("rarity")
    return (
        _term_frequencies(templates_df, "text", ["template", "license"])
        .withColumn("rarity", idf)
        .withColumn(
            "share",
            tf_idf / sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("template"))),
        )
        .groupBy("term", "rarity")
        .agg(collect_list(struct("template", "license", "share")).alias("postings"))
    )


def _find_best_matches(
    notices: DataFrame, index: DataFrame, num_templates: int, min_similarity: float
) -> DataFrame:
    """Find each file's licence, if any. Notices are shuffled once and scored only against templates sharing a term."""
    index = broadcast(index) if fits_broadcast(index) else index
    tf_idf = col("frequency") * coalesce(
        "rarity", _inverse_document_frequency(num_templates, lit(1))
    )
    dot_product = F.sum(col("weight") * col("share"))
    cosine = try_divide(dot_product, F.max("length"))
    similarities = (
        lookup(
            _term_frequencies(notices.repartition("file"), "notice", ["file", "part"]),
            index,
            "term",
        )
        .withColumn(
            "length", sqrt(F.sum(tf_idf**2).over(Window.partitionBy("file", "part")))
        )
        .select("file", "part", "length", tf_idf.alias("weight"), inline("postings"))
        .groupBy("file", "part", "template", "license")
        .agg(
            F.round(cosine, 9).alias("similarity"),
            F.round(dot_product, 9).alias("overlap"),
        )
    )
    return _choose_licenses(similarities.filter(col("similarity") >= min_similarity))


def _choose_licenses(matches: DataFrame) -> DataFrame:
    """Select each file's licence from the matches of its highest-similarity notice.

    A notice fragment can match several related licences. Unless one is an exact match, choose the one with the highest
    ``overlap`` anywhere in the file, so that a clause or version outside the fragment still counts.
    """
    similarity = col("similarity")
    is_proprietary = col("license") == PROPRIETARY
    rank_window = Window.partitionBy("file").orderBy(
        is_proprietary, similarity.desc(), "license", "part"
    )
    license_window = Window.partitionBy("file", "license")
    max_scores = (
        F.max(name).over(license_window).alias(name)
        for name in ("similarity", "overlap")
    )
    with_best_part = matches.withColumns(
        {"closest": first("part").over(rank_window), "greatest": struct(*max_scores)}
    )
    order_by = (
        is_proprietary,
        similarity < 1,
        desc("greatest.overlap"),
        similarity.desc(),
        asc("license"),
    )
    best_matches = first_per_key(
        with_best_part.filter("part = closest"), "file", *order_by
    )
    return best_matches.select("file", "license", "greatest.similarity")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory's ``inherited`` licence. Ancestors are exploded per directory, not per file."""
    order_by = desc("own.similarity"), asc("own.license"), asc("path")
    license_files = first_per_key(
        files.filter("is_license_file"), _FOLDER_KEY, *order_by
    )
    ancestor_licenses = license_files.select(
        "repo", col("folder").alias("ancestor"), col("own").alias("inherited")
    )
    path_parts = split("folder", "/")
    ancestors = (
        drop_null_rows(files.select(*_FOLDER_KEY), _FOLDER_KEY)
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(path_parts))))
        .withColumn("ancestor", array_join(F.slice(path_parts, 1, col("depth")), "/"))
    )
    candidates = lookup(ancestors, ancestor_licenses, ["repo", "ancestor"], "inner")
    return candidates.groupBy(*_FOLDER_KEY).agg(
        max_by("inherited", "depth").alias("inherited")
    )
