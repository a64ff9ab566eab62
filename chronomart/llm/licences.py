"""Recognising licence texts and notices by their word bigrams, in built-in expressions only.

A passage and a template are compared by the Dice coefficient of their sets of bigrams, 2c / (a + b). As
c is at most the smaller size, a coefficient of t needs sizes within a factor of (2 - t) / t. Passages
meet only the templates within that bound, through a join on a logarithmic size class. Licences that don't
fill a passage are found by `licence_windows`. A text with too few bigrams of every template can't hold
a match, and is dismissed where it is read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.documents import (
    evaluate_once,
    select_id_and_text,
    row_digest,
    text_or_empty,
)
from chronomart.llm.licence_templates import template_table
from chronomart.llm.licence_windows import find_candidates, window_matches
from chronomart.operators.joins import broadcast_if_small

SIZE_CLASS_RATIO = 1.25

# A dated copyright statement differs from one copy of a licence to the next, and is left out.
_COPYRIGHT_PATTERN = r"(?:(?:copyright|\(c\)|©) ?){1,2}\[?(?:\d{4}|yyyy|year)[^\n]*?(?=all rights reserved|\. |$|\n)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Spellings that don't change which licence is meant.
_REPLACEMENTS = {
    "licenc": "licens",
    "https:": "http:",
    " & ": " and ",
    "non-commercial": "noncommercial",
}
_BLANK_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licences(
    docs: DataFrame, templates: DataFrame | None = None, threshold: float = 0.85
) -> DataFrame:
    """One row for each row of `docs`: `doc_id`, its best `licence`, that one's `dice`, and all `licences`.

    `templates` has `licence` and `text`, any number of texts for a licence, and defaults to the built-in
    ones. Each line, each paragraph and the whole text is a passage, which is given to the closest
    template that reaches the threshold. Case, punctuation, comment marks and copyright holders don't
    count. Ties go to the longer template and then to the first name.

    Every window of words that is at least a template's size is scored too, so a licence is found across
    paragraphs and within a line. Words that several windows claim go to the licence that agrees with most
    of them. A window that lacks the very words that tell two licences apart names neither.

    Without a match, as for a null or empty text, `licence` and `dice` are null and `licences` is empty.
    Rows without an id and repeated rows are each judged by their own text. A template without a name or
    with fewer than two words matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    templates = template_table(docs.sparkSession) if templates is None else templates
    rows = select_id_and_text(docs).withColumn("digest", row_digest())
    normalised = rows.select(
        evaluate_once(digest=F.col("digest"), text=_normalise_text(F.col("text")))
    )
    bounded = _with_size_bounds(templates, threshold)
    promising = (
        find_candidates(_with_ordered_bigrams(normalised), bounded)
        .select("digest", "text")
        .distinct()
    )
    # Passages and windows share that shuffle as long as none of their filters is pushed below it.
    texts = promising.select(evaluate_once(digest=F.col("digest"), text=F.col("text")))
    common = F.size(F.array_intersect("bigrams", "expected"))
    closeness = F.struct(-F.col("dice"), -F.col("template_size"), "licence", "dice")
    in_passages = (
        _split_passages(texts)
        .join(broadcast_if_small(_explode_size_classes(bounded)), "size_class")
        .where(F.size("bigrams").between(F.col("least"), F.col("most")))
        .withColumn("dice", 2 * common / (F.size("bigrams") + F.size("expected")))
        .where(F.col("dice") >= threshold)
        .withColumn("template_size", F.size("expected"))
        .groupBy("digest", "number")
        .agg(F.min(closeness).alias("match"))
        .drop("number")
    )
    found = (
        window_matches(_with_ordered_bigrams(texts), bounded, threshold)
        .select("digest", closeness.alias("match"))
        .union(in_passages)
        .groupBy("digest")
        .agg(
            F.min("match").alias("best"),
            F.sort_array(F.collect_set("match.licence")).alias("licences"),
        )
    )
    return rows.join(found, "digest", "left").select(
        "doc_id",
        "best.licence",
        "best.dice",
        F.coalesce("licences", F.array()).alias("licences"),
    )


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, standard in _REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))
    dated = text.contains("copyright") | text.contains("(c)") | text.contains("©")
    return F.when(dated, F.regexp_replace(text, _COPYRIGHT_PATTERN, "")).otherwise(text)


def _with_bigrams(passages: DataFrame, distinct: bool = True) -> DataFrame:
    """Replace a normalised `passage` by the hashes of its word `bigrams`, the distinct ones or all."""
    worded = passages.select(
        "*",
        evaluate_once(words=F.regexp_extract_all("passage", F.lit(_WORD_PATTERN), 0)),
    )
    pairs = F.expr(
        "transform(sequence(1, size(words) - 1), at -> xxhash64(words[at - 1], words[at]))"
    )
    bigrams = F.array_distinct(pairs) if distinct else pairs
    paired = worded.where("size(words) > 1").select("*", evaluate_once(bigrams=bigrams))
    return paired.drop("passage", "words")


def _with_ordered_bigrams(texts: DataFrame) -> DataFrame:
    return _with_bigrams(texts.withColumn("passage", F.col("text")), distinct=False)


def _size_class(size: Column) -> Column:
    return F.floor(F.log(SIZE_CLASS_RATIO, size))


def _split_passages(texts: DataFrame) -> DataFrame:
    """The numbered lines, paragraphs and whole text of each row, as `bigrams` with their `size_class`."""
    parts = F.array_distinct(
        F.concat(
            F.split("text", "\n"), F.split("text", _BLANK_LINE_PATTERN), F.array("text")
        )
    )
    passages = _with_bigrams(
        texts.select("digest", F.posexplode(parts).alias("number", "passage"))
    )
    return passages.withColumn("size_class", _size_class(F.size("bigrams")))


def _with_size_bounds(templates: DataFrame, threshold: float) -> DataFrame:
    """Each template's `expected` bigrams, with the `least` and the `most` that a match can have."""
    named = templates.select(
        "licence", _normalise_text(text_or_empty()).alias("passage")
    ).dropna()
    factor = (2 - threshold) / threshold
    return _with_bigrams(named).select(
        "licence",
        F.col("bigrams").alias("expected"),
        F.ceil(F.size("bigrams") / factor - 1e-9).alias("least"),
        F.floor(F.size("bigrams") * factor + 1e-9).alias("most"),
    )


def _explode_size_classes(bounded: DataFrame) -> DataFrame:
    """Each template in all classes between its size bounds."""
    classes = F.sequence(_size_class(F.col("least")), _size_class(F.col("most")))
    return bounded.withColumn("size_class", F.explode(classes))
