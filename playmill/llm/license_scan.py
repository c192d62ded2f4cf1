"""Finding the licence of every file in a collection of repositories.

Headers, notices and licence files are compared with templates by the cosine of sparse TF-IDF vectors, through a join
on their terms. A file without a notice of its own inherits from the licence files of the nearest directory above it,
through a join on path prefixes. Only built-in expressions are used.

Most text is no notice. It is passed over by a pattern that is derived from the templates, such that no passage without
a match can reach the least cosine.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_union,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    format_string,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from playmill.llm.frames import bind_once, join_lookup, materialize, unique_column_name
from playmill.llm.license_templates import RIGHTS_RESERVED, load_builtin_templates
from playmill.operators.partitioning import repartition_for_fan_out

MIN_COSINE = 0.8

# The SPDX word for a licence that is there but was not recognised.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?:^|/)(?i:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)?|\.[A-Z]{3,})?(?i:\.(?:txt|md|rst))?$"
_SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:([^\r\n]*)"
_SPDX_EXPRESSION_PATTERN = (
    r"^[ \t]*(\(*[\w.+-]*[\w+]\)*(?: +(?i:AND|OR|WITH) +\(*[\w.+-]*[\w+]\)*)*+)\W*$"
)
# A sentence that declares a licence, whichever it may be.
_DECLARATION_PATTERN = (
    r"(?=[DLRdlr])(?i)\b(?:licen[cs]ed under|(?:released|distributed) under(?=[^\n]*?licen[cs]e))"
    r"[^\n]*?(?=\.\s|[;(\r\n]|\z)"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;-]*+\n"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|--|;|/?\*)[^\n]*+\n?)++"
# Who holds a copyright says nothing about the licence. The statement ends with its line or where the terms begin.
_COPYRIGHT_PATTERN = r"copyright (?:\(c\)|©|\d{4}).*?(?=all rights|licen[cs]|released under|this |\r|\n|$)"
_WORD_SEPARATOR_PATTERN = r"(?:\.0)?[^\p{L}\d]*+"


def _is_license_file() -> Column:
    return coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))


def _file_key() -> Column:
    return struct(
        col("repo").alias("repo"),
        col("path").alias("path"),
        xxhash64("text").alias("text_hash"),
    )


def _directory_key() -> Column:
    """A file's repository and the names of the directories that lead to it."""
    names = regexp_extract_all(coalesce("path", lit("")), lit("(?<![^/])([^/]++)/"), 1)
    return struct(col("repo").alias("repo"), array_remove(names, ".").alias("names"))


def _normalize_license_text(text: Column) -> Column:
    return replace(
        regexp_replace(lower(text), _COPYRIGHT_PATTERN, " "),
        lit("licence"),
        lit("license"),
    )


def _extract_declarations(text: Column) -> Column:
    return regexp_extract_all(text, lit(_DECLARATION_PATTERN), 0)


def _extract_candidate_passages(files: DataFrame, telling: str) -> DataFrame:
    """Each ``file``'s SPDX tags, and its passages that speak of a licence or hold a ``telling`` term.

    Passages are the declarations, lines, paragraphs and comment blocks. A licence file speaks of other licences in
    passing, so there they are its title, its lines that declare a licence, its paragraphs and its whole text.
    """

    def is_wanted(text: Column) -> Column:
        return bind_once(
            concat(lit(" "), _normalize_license_text(text)),
            lambda plain: plain.contains("licens") | plain.rlike(telling),
        )

    def pieces(text: Column) -> Column:
        lines = split(text, "\n")
        blocks = regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
        binding = concat(
            array(lines[0], text),
            F.filter(lines, lambda line: line.rlike(_DECLARATION_PATTERN)),
        )
        own = when(_is_license_file(), binding).otherwise(
            concat(_extract_declarations(text), lines, blocks)
        )
        return F.filter(
            array_union(own, split(text, _PARAGRAPH_BREAK_PATTERN)), is_wanted
        )

    def expression(tag: Column) -> Column:
        return coalesce(
            nullif(regexp_extract(tag, _SPDX_EXPRESSION_PATTERN, 1), lit("")),
            lit(UNKNOWN_LICENSE),
        )

    text = col("text")
    tags = transform(regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1), expression)
    both = arrays_zip(
        bind_once(regexp_replace(text, _SPDX_TAG_PATTERN, ""), pieces).alias("text"),
        tags.alias("tag"),
    )
    wanted = files.filter(is_wanted(text))
    return wanted.select(
        _file_key().alias("file"),
        _is_license_file().alias("in_license_file"),
        inline(both),
    )


def _term_frequencies(text: Column) -> Column:
    """Each distinct ``term`` of a text, a word or two words in a row, with its dampened frequency ``tf``."""
    words = regexp_extract_all(
        _normalize_license_text(text), lit(r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"), 1
    )

    def sorted_terms(found: Column) -> Column:
        pairs = transform(
            found, lambda word, at: concat(word, lit(" "), get(found, at + 1))
        )
        return sort_array(concat(found, array_compact(pairs)))

    def counted(terms: Column) -> Column:
        def entry(end: Column, earlier_end: Column) -> Column:
            count = end - coalesce(earlier_end, lit(-1))
            return struct(terms[end].alias("term"), (1 + log(count)).alias("tf"))

        if_last = transform(
            terms, lambda term, at: when(~term.eqNullSafe(get(terms, at + 1)), at)
        )
        run_ends = array_compact(if_last)
        return bind_once(
            run_ends,
            lambda ends: transform(
                ends, lambda end, run: entry(end, get(ends, run - 1))
            ),
        )

    return bind_once(bind_once(words, sorted_terms), counted)


def _build_trie_pattern(terms: Iterable[str]) -> str:
    """A pattern for any of some terms, which branches letter by letter so that their number costs little."""
    ordered = sorted(terms)
    if "" in ordered:
        return ""
    branches = [
        (_WORD_SEPARATOR_PATTERN if first == " " else re.escape(first))
        + _build_trie_pattern(term[1:] for term in own)
        for first, own in groupby(ordered, lambda term: term[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


class TemplateIndex:
    """The terms of a table of ``license`` and ``text``, each with its ``idf`` and its postings.

    The searched collection is the set of licences, so a file's score does not depend on the other files.
    """

    def __init__(self, templates: DataFrame) -> None:
        templates = templates.select("license", "text").dropna().distinct()
        self._n_licenses = templates.select("license").distinct().count()
        template = xxhash64("license", "text").alias("template")
        weight = col("tf") * col("idf")
        whole = Window.partitionBy("template")
        version = regexp_extract("license", r"-(\d+(?:\.[1-9]\d*)?)", 1)
        self._postings = materialize(
            templates.select(
                template, "license", inline(_term_frequencies(col("text")))
            )
            .withColumn(
                "idf",
                self._idf(
                    size(collect_set("license").over(Window.partitionBy("term")))
                ),
            )
            .withColumn("weight", weight / sqrt(F.sum(weight * weight).over(whole)))
            .withColumn(
                "agrees",
                (col("term") == version) | ~bool_or(col("term") == version).over(whole),
            )
            .coalesce(1)
        )

    def _idf(self, n_holders: Column) -> Column:
        return 1 + log((1 + self._n_licenses) / (1 + n_holders))

    def telling_pattern(self, min_cosine: float) -> str:
        """A pattern for each template's longest terms, so many that the others alone stay below ``min_cosine``."""
        shortest_first = Window.partitionBy("template").orderBy(
            F.length("term"), "term"
        )
        so_far = F.sum(col("weight") * col("weight")).over(shortest_first)
        telling = self._postings.withColumn("so_far", so_far).filter(
            col("so_far") >= (min_cosine - 1e-6) ** 2
        )
        terms = [row.term for row in telling.select("term").distinct().collect()]
        # A word follows something that is no letter, and a number starts with such a thing. Most places fail at once.
        after_digit = _build_trie_pattern(
            term[1:] for term in terms if term[0].isdigit()
        )
        return rf"[^a-z](?:{_build_trie_pattern(term for term in terms if not term[0].isdigit())}|(?<=\d){after_digit})"

    def match(self, passages: DataFrame) -> DataFrame:
        """For each row of ``passage`` (a key) and ``text``: the ``license`` of the closest template and the ``cosine``.

        A template that names its licence's version only counts if the passage names it too. ``evidence`` is the length
        of the passage's vector along the template. Ties go to the first licence by name.
        """
        posting = struct("template", "license", "weight", "agrees")
        index = self._postings.groupBy("term", "idf").agg(
            collect_list(posting).alias("postings")
        )
        # A blank posting carries each term's part of the passage's own length.
        postings = array_append(coalesce("postings", array()), get("postings", -1))
        weight = col("tf") * coalesce("idf", self._idf(lit(0)))
        products = (
            passages.select("passage", inline(_term_frequencies(col("text"))))
            .join(materialize(index), "term", "left")
            .select("passage", weight.alias("own"), inline(postings))
            .groupBy("passage", "template", "license")
            .agg(
                F.sum(col("own") * coalesce("weight", "own")).alias("product"),
                F.max("agrees").alias("agrees"),
            )
        )
        ranked = struct((-F.round("product", 9)).alias("distance"), "license")
        length = sqrt(F.max(when(col("template").isNull(), col("product"))))
        evidence = -col("best.distance")
        cosine = F.round(evidence / col("length"), 6)
        return (
            products.groupBy("passage")
            .agg(
                F.min(when(col("agrees"), ranked)).alias("best"), length.alias("length")
            )
            .filter(col("best").isNotNull())
            .select(
                "passage",
                "best.license",
                cosine.alias("cosine"),
                evidence.alias("evidence"),
            )
        )


def _combine_spdx_expressions(licenses: Column) -> Column:
    """Some SPDX expressions as one."""
    distinct = sort_array(array_distinct(licenses))

    def bracketed(name: Column) -> Column:
        return when(
            (size(distinct) > 1) & name.rlike("(?i) OR "), format_string("(%s)", name)
        ).otherwise(name)

    return array_join(transform(distinct, bracketed), " AND ")


def _detect_file_licenses(
    files: DataFrame, templates: TemplateIndex, min_cosine: float
) -> DataFrame:
    """For each ``file`` that says anything about its licence, a ``finding`` with all that it says."""
    found = _extract_candidate_passages(files, templates.telling_pattern(min_cosine))
    passages = materialize(found.withColumn("passage", unhex(sha2("text", 256))))
    distinct = repartition_for_fan_out(
        passages.select("passage", "text").dropna().distinct(), "passage"
    )
    matched = passages.join(
        materialize(templates.match(distinct).filter(col("cosine") >= min_cosine)),
        "passage",
    )

    def declared(rows: DataFrame) -> DataFrame:
        return rows.filter(~col("in_license_file")).select(
            "file", explode(_extract_declarations(col("text")))
        )

    unrecognised = (
        declared(passages)
        .subtract(declared(matched))
        .select("file", lit(UNKNOWN_LICENSE))
    )
    stated = (
        passages.selectExpr("file", "tag license")
        .dropna(subset="license")
        .union(unrecognised)
    )
    granted = matched.filter(
        ~col("in_license_file") | (col("license") != RIGHTS_RESERVED)
    )
    notices = (
        granted.unionByName(stated, allowMissingColumns=True)
        .groupBy("file", "license")
        .agg(
            F.max(
                struct(col("text").isNull(), "evidence", "cosine", "license", "text")
            ).alias("notice")
        )
        .groupBy("file")
        .agg(collect_list("notice").alias("notices"))
    )

    def stands(notice: Column) -> Column:
        """Reserved rights yield to anything else, and a passage to one around it that matches at least as well."""

        def outweighs(other: Column) -> Column:
            encloses = (other["text"] != notice["text"]) & other["text"].contains(
                notice["text"]
            )
            return (encloses & (other["cosine"] >= notice["cosine"])).eqNullSafe(True)

        return ~exists("notices", outweighs) & (
            (notice["license"] != RIGHTS_RESERVED) | (size("notices") == 1)
        )

    standing = F.filter("notices", stands)
    finding = struct(
        _combine_spdx_expressions(standing["license"]).alias("license"),
        array_min(standing["cosine"]).alias("cosine"),
    )
    return materialize(notices.select("file", finding.alias("finding")))


def _resolve_inherited_licenses(files: DataFrame, own: DataFrame) -> DataFrame:
    """For each ``directory`` of a file, the ``finding`` of the nearest one with licence files, itself included."""
    license_files = files.filter(_is_license_file()).select(
        _file_key().alias("file"), _directory_key().alias("ancestor")
    )
    names = _combine_spdx_expressions(
        collect_set(coalesce("finding.license", lit(UNKNOWN_LICENSE)))
    )
    cosine = F.min("finding.cosine")
    path = F.min("file.path")
    finding = struct(names.alias("license"), cosine.alias("cosine"), path.alias("path"))
    declared = materialize(
        license_files.join(own, "file", "left")
        .groupBy("ancestor")
        .agg(finding.alias("finding"))
    )

    directories = files.select(_directory_key().alias("directory")).distinct()
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory.names")))
    )
    ancestor = col("directory").withField(
        "names", F.slice("directory.names", 1, col("depth"))
    )
    nearest = (
        depths.withColumn("ancestor", ancestor)
        .join(declared, "ancestor")
        .groupBy("directory")
    )
    return materialize(nearest.agg(max_by("finding", "depth").alias("finding")))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Add the licence of each file, given as ``repo``, ``path`` (with slashes) and ``text``.

    The columns are ``license``; ``license_origin``, which is ``own`` or ``inherited``; ``license_path``, the file in
    which it was found; and ``license_cosine``. All are null where no licence applies. An SPDX tag is taken at its
    word and has no cosine. Several licences in a file, or licence files in a directory, are joined by ``AND``, and any
    of them beats "all rights reserved". A licence file, tag or declaration that is not understood gives
    ``NOASSERTION``, and nothing is inherited past it.

    A null or empty text has no notice and inherits. A null path lies at the top of its repository, and the files of a
    null repository form one. Repeated rows, and rows that share a path, are each judged by their own text.

    Texts of any length are taken whole, and an empty table gives an empty result. A column that has the name of an
    added one is replaced, and all others pass through.
    """
    index = TemplateIndex(
        load_builtin_templates(files.sparkSession) if templates is None else templates
    )
    own = _detect_file_licenses(files, index, min_cosine)
    notice = unique_column_name(files, "notice")

    def verdict(above: Column) -> Column:
        def report(finding: Column, origin: str, path: Column) -> Column:
            fields = {
                "": finding["license"],
                "_origin": lit(origin),
                "_path": path,
                "_cosine": finding["cosine"],
            }
            named = (
                value.alias(f"license{suffix}") for suffix, value in fields.items()
            )
            return when(finding.isNotNull(), struct(*named))

        return coalesce(
            report(col(notice), "own", col("path")),
            report(above, "inherited", above["path"]),
        )

    noticed = join_lookup(
        files, _file_key(), own, lambda finding: struct(finding.alias(notice))
    )
    return join_lookup(
        noticed, _directory_key(), _resolve_inherited_licenses(files, own), verdict
    ).drop(notice)
