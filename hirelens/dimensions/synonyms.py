"""Map candidates' free-text specialties to the campaign taxonomy.

Specialties found only on roles or recruiters are also match targets, flagged as outside the taxonomy.
Otherwise, a correctly spelled specialty that no campaign targets would be fuzzy-matched to a similar one.
Matching runs once per distinct input text and uses only equi-joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    forall,
    least,
    left,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
    zip_with,
)

from hirelens.dimensions.labels import SPECIALTY, value_counts
from hirelens.dimensions.variants import MIN_FUZZY_MATCH_LENGTH
from hirelens.operators.frames import union_by_name
from hirelens.operators.joins import lookup_join
from hirelens.runtime import materialize
from hirelens.sources.tables import Tables

FREE_TEXT_FIELD = "fact_candidate.primary_specialty"
TAXONOMY_FIELD = "dim_campaign.target_specialty"

# Placeholder values that mean "no specialty", normalized to match keys.
PLACEHOLDERS = ("", "NA", "NONE", "TBD", "UNKNOWN")

MIN_ABBREVIATION_LENGTH = 3

# A typo may delete, insert or substitute up to this many letters, in addition to transpositions.
MAX_DELETED_LETTERS = 2


def match_specialty_synonyms(tables: Tables) -> DataFrame:
    """Return one row per specialty in each distinct free-text label, numbered by `position`.

    `match_method` is exact, same_words, abbreviation or typo for a match, and placeholder or
    unmatched when `specialty` is null. `is_ambiguous` flags rows for review where another specialty
    matched by the same method at the same distance.
    """
    grouped = value_counts(tables, SPECIALTY.fields).groupBy(
        "source_field", upper("value").alias("label")
    )
    labels = materialize(grouped.agg(F.sum("row_count").alias("row_count")))
    is_free_text = col("source_field") == FREE_TEXT_FIELD
    terms = materialize(_build_taxonomy_terms(labels.filter(~is_free_text)))
    spans = materialize(_generate_candidate_spans(labels.filter(is_free_text), terms))
    matches = _find_best_matches(spans.select("key", "words").distinct(), terms)

    method = (
        when(col("fragment") == col("term.specialty"), "exact")
        .when(col("term").isNotNull(), col("method"))
        .when(col("key").isin(*PLACEHOLDERS), "placeholder")
        .otherwise("unmatched")
    )
    return _select_longest_spans(
        lookup_join(spans, matches, "words").withColumn("match_method", method)
    ).select(
        col("label").alias("typed_label"),
        col("row_count").alias("candidate_rows"),
        row_number()
        .over(Window.partitionBy("label").orderBy("first"))
        .alias("position"),
        "fragment",
        "term.specialty",
        coalesce("term.in_taxonomy", lit(False)).alias("in_campaign_taxonomy"),
        "match_method",
        coalesce("is_ambiguous", lit(False)).alias("is_ambiguous"),
    )


def _tokenize(text: Column | str) -> Column:
    """Extract alphanumeric tokens, ignoring the word AND and text in parentheses."""
    return regexp_extract_all(
        regexp_replace(text, r"\([^()]*\)|\bAND\b", " "), lit(r"[\p{L}\p{N}]+"), 0
    )


def _match_key(text: Column | str) -> Column:
    """Concatenate the tokens of `text` into a match key."""
    return array_join(_tokenize(text), "")


def _build_taxonomy_terms(labels: DataFrame) -> DataFrame:
    """Return the target specialties, one `term` struct per match key. Terms that sort higher are preferred."""
    usage_counts = labels.groupBy(col("label").alias("specialty")).agg(
        bool_or(col("source_field") == TAXONOMY_FIELD).alias("in_taxonomy"),
        F.sum("row_count").alias("uses"),
    )
    grouped = usage_counts.groupBy(_match_key("specialty").alias("term_key"))
    preferred_terms = grouped.agg(
        F.max(struct("in_taxonomy", "uses", "specialty")).alias("term")
    )
    return preferred_terms.filter(~col("term_key").isin(*PLACEHOLDERS))


def _generate_candidate_spans(labels: DataFrame, terms: DataFrame) -> DataFrame:
    """Split each label into entries and return every span (`first` to `last`) that could be one specialty.

    A name may contain a comma or slash, as in OB/GYN, so adjacent entries are also tried together.
    Span length is capped because a term cannot match a span with more entries than the term has words.
    """
    entries = F.filter(
        split("label", r"(?<=[/,;|])(?![^(]*\))"), lambda entry: _match_key(entry) != ""
    )
    max_words = terms.agg(
        coalesce(F.max(size(_tokenize("term.specialty"))), lit(1))
    ).scalar()
    split_labels = labels.withColumns(
        {
            "entries": when(size(entries) > 0, entries).otherwise(array("label")),
            "most_words": max_words,
        }
    )
    first, last = col("first"), col("last")
    spans = split_labels.withColumn(
        "first", explode(sequence(lit(1), size("entries")))
    ).withColumn(
        "last",
        explode(sequence(first, least(first + col("most_words") - 1, size("entries")))),
    )
    text = regexp_replace(
        array_join(F.slice("entries", first, last - first + 1), ""), "(?<=.)[/,;|]$", ""
    )
    return (
        spans.select(
            "label", "row_count", "first", "last", trim(text).alias("fragment")
        )
        .filter((first == last) | ~col("fragment").rlike("[;|]"))
        .withColumns({"key": _match_key("fragment"), "words": _tokenize("fragment")})
    )


def _select_longest_spans(spans: DataFrame) -> DataFrame:
    """Keep matched spans and single entries, unless they are contained in a longer matched span.

    Typo matches across a slash are rejected, so two names are not mistaken for one misspelled name.
    """
    method = col("match_method")
    is_valid_match = (method != "unmatched") & ~(
        (method == "typo") & col("fragment").contains("/")
    )
    eligible_spans = spans.filter(is_valid_match | (col("first") == col("last")))
    window = (
        Window.partitionBy("label")
        .orderBy("first", desc("last"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = coalesce(F.max("last").over(window), lit(0))
    return eligible_spans.withColumn("covered", max_previous_end).filter(
        col("last") > col("covered")
    )


def _find_best_matches(inputs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the best term for each sequence of `words`, ranked by method priority and then edit distance."""
    matches_by_priority = {
        "same_words": inputs.join(terms, col("key") == col("term_key")),
        "abbreviation": _match_abbreviations(inputs, terms),
        "typo": _match_typos(inputs, terms),
    }
    matches = union_by_name(
        *(
            df.withColumns({"method": lit(method), "doubt": lit(rank)})
            for rank, (method, df) in enumerate(matches_by_priority.items())
        )
    )
    # Break distance ties: typos rarely change the first letter, and omit or double letters more than substitute them.
    tiebreaker = struct(
        (substring("key", 1, 1) == substring("term_key", 1, 1)).alias("same_initial"),
        F.abs(length("key") - length("term_key")).alias("dropped_or_doubled"),
        "term",
    )
    tiers = matches.filter(~col("key").isin(*PLACEHOLDERS)).groupBy(
        "words", "doubt", "distance", "method"
    )
    best_per_tier = tiers.agg(
        F.max(tiebreaker).term.alias("term"), (count("*") > 1).alias("is_ambiguous")
    )
    best_match = F.min(struct("doubt", "distance", "method", "term", "is_ambiguous"))
    return (
        best_per_tier.groupBy("words")
        .agg(best_match.alias("best"))
        .select("words", "best.*")
    )


def _match_abbreviations(inputs: DataFrame, terms: DataFrame) -> DataFrame:
    """Join inputs to the terms they abbreviate by prefix (PSYCH), per-word prefix (INT MED) or acronym (ENT)."""

    def initials(words: Column | str) -> Column:
        return array_join(transform(words, lambda word: substring(word, 1, 1)), "")

    key = col("key")
    term_key = col("term_key")
    term_words = _tokenize("term.specialty")
    prefix_matches = zip_with(
        "words",
        term_words,
        lambda prefix, word: prefix.isNull() | word.startswith(prefix),
    )
    join_conditions = (
        (
            key.substr(1, MIN_ABBREVIATION_LENGTH)
            == term_key.substr(1, MIN_ABBREVIATION_LENGTH)
        )
        & term_key.startswith(key),
        (initials("words").substr(1, 2) == initials(term_words).substr(1, 2))
        & forall(prefix_matches, lambda x: x),
        key == initials(term_words),
    )
    eligible = inputs.filter(length(key) >= MIN_ABBREVIATION_LENGTH)
    return union_by_name(
        *(eligible.join(terms, condition) for condition in join_conditions)
    ).distinct()


def _match_typos(inputs: DataFrame, terms: DataFrame) -> DataFrame:
    """Join inputs to terms on deletion keys, keeping pairs with at most one edit per three term characters."""
    max_length = terms.agg(F.max(length("term_key")) + MAX_DELETED_LETTERS).scalar()
    eligible = inputs.filter(length("key").between(MIN_FUZZY_MATCH_LENGTH, max_length))
    pairs = (
        _explode_deletion_keys(eligible, "key")
        .join(_explode_deletion_keys(terms, "term_key"), "letters")
        .drop("letters")
        .distinct()
    )
    with_distance = pairs.withColumn("distance", levenshtein("key", "term_key"))
    return with_distance.filter(col("distance") * 3 <= length("term_key"))


def _explode_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode rows by blocking key: the sorted `letters` of `text_col`, with up to `MAX_DELETED_LETTERS` deleted."""

    def delete_letter_at(index: Column) -> Column:
        return concat(left("letters", index), substr("letters", index + 2))

    with_keys = df.withColumn(
        "letters", array_join(array_sort(split(text_col, "")), "")
    )
    for _ in range(MAX_DELETED_LETTERS):
        deletion_variants = transform(
            sequence(lit(0), length("letters")), delete_letter_at
        )
        with_keys = with_keys.withColumn(
            "letters", explode(array_distinct(deletion_variants))
        )
    return with_keys
