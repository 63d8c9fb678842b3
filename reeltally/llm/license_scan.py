"""Licence detection using the Dice coefficient over word bigrams, implemented with Spark built-in functions only."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reeltally.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    attach_metrics,
    document_key,
    sanitised_text,
)
from reeltally.llm.license_templates import default_templates

# Limit on the combined length of the templates, because they are broadcast.
MAX_TEMPLATE_CHARS = 10_000_000

# Splits a text into units (sentences or lines).
_UNIT_BOUNDARY_PATTERN = r"(?<=[.!?])\s+|\n"
_LOOKAHEADS = [2**power for power in range(1, 31)]
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect licences in each document by matching against `templates`, a sequence of (licence, text) pairs.

    A licence is only a small part of a page, so every segment of consecutive lines and sentences is compared, from a
    single one up to the whole text. A segment matches its most similar template if their bigram sets have a Dice
    coefficient of at least `min_similarity`. Matching ignores case, punctuation, whitespace and the licence/license
    spelling. Related licences share most of their text, so a match is dropped if higher-ranked matches of other
    licences overlap more than half of it.

    Adds `licenses`, an array of each detected `license` with its highest `similarity`, plus `license` and `similarity`
    columns for the first entry. The array is sorted by shared bigram count descending, and all ties are broken by
    licence name. If nothing matches (e.g. the text is null or has fewer than two words), the array is empty and the
    other two columns are null. Duplicate rows get the same result, and other columns pass through.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    templates_df = _build_template_table(
        docs.sparkSession,
        default_templates() if templates is None else templates,
        min_similarity,
    )
    template_sizes = templates_df.select(
        "template", explode(sequence("min_size", "max_size")).alias("size")
    )
    candidates = _find_candidate_segments(docs, templates_df, min_similarity).join(
        broadcast(template_sizes), "size"
    )
    candidates = candidates.join(broadcast(templates_df), "template")

    shared_count = F.size(array_intersect("bigrams", "wording"))
    scored = candidates.withColumn("shared", shared_count).withColumn(
        "similarity", 2 * col("shared") / (col("size") + F.size("wording"))
    )
    match = struct("license", "similarity", "shared", "template", "start", "end")
    best_match = min_by(
        match, struct(-col("similarity"), "license", "shared", "template")
    ).alias("match")
    matches = (
        scored.filter(col("similarity") >= min_similarity)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "start", "end")
        .agg(best_match)
    )
    per_license = (
        _resolve_overlapping_matches(matches)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "match.license")
        .agg(
            (-F.max("match.shared")).alias("order"),
            F.max("match.similarity").alias("similarity"),
        )
    )
    ranked = sort_array(collect_list(struct("order", "license", "similarity")))
    doc_licenses = per_license.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        transform(ranked, lambda entry: entry.dropFields("order")).alias("licenses")
    )
    scanned = attach_metrics(docs, doc_licenses, {"licenses": array()})
    return scanned.withColumns(
        {name: get("licenses", 0)[name] for name in ("license", "similarity")}
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so it is evaluated once rather than per reference."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def _words(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _pair_adjacent_words(words: Column) -> Column:
    return transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: concat(words[i], lit(" "), word),
    )


def _extract_bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalised `text`, including duplicates."""
    return _let(_words(text), _pair_adjacent_words)


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return each template's distinct bigrams (`wording`) and the range of bigram set sizes that could match it."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARS} characters in all."
        )
    names, texts = (
        lit([template[i] for template in templates]).cast("array<string>")
        for i in (0, 1)
    )
    texts_df = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )
    bigrams = array_distinct(_extract_bigrams(col("text")))
    templates_df = texts_df.select(
        "template", names[col("template")].alias("license"), bigrams.alias("wording")
    )
    size = F.size("wording")
    ratio = min_similarity / (2 - min_similarity)
    bounds = {
        "min_size": ceil(size * ratio - _EPSILON),
        "max_size": floor(size / ratio + _EPSILON),
    }
    return templates_df.filter(size > 0).withColumns(
        {name: bound.cast("int") for name, bound in bounds.items()}
    )


def _select_prefilter_bigrams(templates_df: DataFrame) -> list[str]:
    """Select bigrams for prefix filtering, such that every match contains at least one of them.

    A match shares at least `min_size` bigrams with its template, so all but `min_size - 1` of each template's bigrams
    are selected. Longer bigrams are preferred because they are likely to be rarer.
    """
    by_length = transform(
        "wording", lambda bigram: struct(-length(bigram), bigram.alias("bigram"))
    )
    prefix = F.slice(
        sort_array(by_length)["bigram"], 1, F.size("wording") - col("min_size") + 1
    )
    return sorted(
        {
            bigram
            for (bigrams,) in templates_df.select(prefix).collect()
            for bigram in bigrams
        }
    )


def _find_candidate_segments(
    docs: DataFrame, templates_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate segments with their `start` and `end` word offsets, distinct `bigrams` and bigram count (`size`).

    A match must contain a prefilter bigram, and a minimum fraction of its bigrams must appear in its template. Segment
    size is therefore bounded by the number of the text's bigrams that appear in any template.
    """
    prefilter_bigrams = _select_prefilter_bigrams(templates_df)
    templates = templates_df.select("wording", "max_size").collect()
    template_bigrams = sorted(
        {bigram for template in templates for bigram in template.wording}
    )
    max_size = max((template.max_size for template in templates), default=0)

    def may_match(bigrams: Column) -> Column:
        return exists(bigrams, lambda bigram: bigram.isin(prefilter_bigrams))

    def compute_size_limit(bigrams: Column) -> Column:
        shared_count = F.size(
            array_distinct(
                F.filter(bigrams, lambda bigram: bigram.isin(template_bigrams))
            )
        )
        return least(
            floor(shared_count * (2 / min_similarity - 1) + _EPSILON), lit(max_size)
        ).cast("int")

    def build_candidates(page: Column) -> Column:
        def build_per_unit(size_limit: Column) -> Column:
            unit_indices = sequence(lit(0), F.size(page["starts"]) - 2)
            return transform(
                unit_indices,
                lambda unit_index: _candidate_runs_from(
                    page, unit_index, size_limit, may_match
                ),
            )

        return _let(compute_size_limit(page["bigrams"]), build_per_unit)

    texts = docs.select(*document_key(), sanitised_text().alias("text")).filter(
        may_match(_extract_bigrams(col("text")))
    )
    candidates_by_start = texts.select(
        *DOCUMENT_KEY_COLUMNS, inline(_let(_parse_page(col("text")), build_candidates))
    )
    segments = candidates_by_start.select(
        *DOCUMENT_KEY_COLUMNS, "start", "bigrams", inline("cuts")
    )
    segments = segments.withColumn("bigrams", F.slice("bigrams", 1, col("size")))
    return segments.filter(col("size") <= compute_size_limit(col("bigrams")))


def _parse_page(text: Column) -> Column:
    """Parse `text` into a struct of `bigrams`, `unit_of` and `starts`.

    `unit_of` holds the unit index of each word. `starts` holds the word offset of each unit, followed by the end
    offset of the last unit.
    """

    def parse_units(units: Column) -> Column:
        def build_page_struct(unit_indices: Column) -> Column:
            positions = sequence(lit(0), F.size(unit_indices))
            starts = F.filter(
                positions,
                lambda i: ~get(unit_indices, i).eqNullSafe(get(unit_indices, i - 1)),
            )
            bigrams = _let(flatten(units), _pair_adjacent_words)
            return struct(
                bigrams.alias("bigrams"),
                unit_indices.alias("unit_of"),
                starts.alias("starts"),
            )

        return _let(
            flatten(transform(units, lambda words, i: array_repeat(i, F.size(words)))),
            build_page_struct,
        )

    return _let(
        F.filter(
            transform(split(text, _UNIT_BOUNDARY_PATTERN), _words),
            lambda words: F.size(words) > 0,
        ),
        parse_units,
    )


def _candidate_runs_from(
    page: Column,
    unit_index: Column,
    size_limit: Column,
    may_match: Callable[[Column], Column],
) -> Column:
    """Return the segments that start at `unit_index` and have at most `size_limit` distinct bigrams.

    `bigrams` lists the distinct bigrams from word offset `start` in order of first occurrence, so a segment's bigrams
    are the first `size` entries. `cuts` holds that `size` and the `end` offset for each unit that adds new bigrams.
    Returns null if no segment passes `may_match`.
    """
    starts = page["starts"]
    n_units = F.size(page["starts"]) - 1
    start = starts[unit_index]

    def slice_bigrams(lookahead: Column, offset: Column = start) -> Column:
        end = starts[least(unit_index + lookahead, n_units)]
        return F.slice(page["bigrams"], offset + 1, greatest(end - offset - 1, lit(0)))

    def is_lookahead_sufficient(lookahead: Column) -> Column:
        # Once the first unit contributes no unique bigrams, longer segments equal those starting at the next unit.
        # Stopping there keeps repeated lines cheap.
        full_size, tail_size = (
            F.size(array_distinct(slice_bigrams(lookahead, offset)))
            for offset in (start, starts[unit_index + 1])
        )
        return (unit_index + lookahead >= n_units) | _let(
            full_size, lambda size: (size > size_limit) | (size == tail_size)
        )

    def find_cut_points(ends: Column) -> Column:
        cut_points = transform(
            ends, lambda end, i: struct((i + 1).alias("size"), end.alias("end"))
        )
        return F.filter(
            cut_points,
            lambda cut: (cut["size"] <= size_limit)
            & ~cut["end"].eqNullSafe(get(ends, cut["size"])),
        )

    def build_segments(bigrams: Column) -> Column:
        def build_segments_struct(distinct_bigrams: Column) -> Column:
            second_word_offsets = transform(
                distinct_bigrams,
                lambda bigram: start + array_position(bigrams, bigram).cast("int"),
            )
            ends = transform(
                second_word_offsets, lambda offset: starts[page["unit_of"][offset] + 1]
            )
            segments = struct(
                start.alias("start"),
                distinct_bigrams.alias("bigrams"),
                _let(ends, find_cut_points).alias("cuts"),
            )
            return when(may_match(distinct_bigrams), segments)

        return _let(
            F.slice(array_distinct(bigrams), 1, size_limit + 1), build_segments_struct
        )

    def keep_first_sufficient(acc: Column, lookahead: Column) -> Column:
        return coalesce(acc, when(is_lookahead_sufficient(lookahead), lookahead))

    return _let(
        _let(
            aggregate(lit(_LOOKAHEADS), lit(None).cast("int"), keep_first_sufficient),
            slice_bigrams,
        ),
        build_segments,
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Resolve overlapping matches greedily, in descending order of similarity and then shared bigram count.

    Within a group of overlapping matches that involves several licences, a match is dropped if it overlaps an accepted
    match of the same template, or if accepted matches of other licences overlap more than half of it.
    """

    def accept_if_no_conflict(accepted: Column, match: Column) -> Column:
        def overlap(other: Column) -> Column:
            n_words = least(match["end"], other["end"]) - greatest(
                match["start"], other["start"]
            )
            return greatest(n_words, lit(0))

        is_duplicate = exists(
            accepted,
            lambda other: (other["template"] == match["template"])
            & (overlap(other) > 0),
        )
        other_license_matches = F.filter(
            accepted, lambda other: other["license"] != match["license"]
        )
        total_overlap = aggregate(
            other_license_matches, lit(0), lambda words, other: words + overlap(other)
        )
        is_rejected = is_duplicate | (2 * total_overlap > match["end"] - match["start"])
        return when(is_rejected, accepted).otherwise(concat(accepted, array(match)))

    position_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    labelled = matches.withColumn("apart", col("start") >= max_previous_end)
    labelled = labelled.withColumn("place", count_if("apart").over(position_window))
    sort_key = struct(-col("match.similarity"), -col("match.shared"), "match")
    overlap_groups = labelled.groupBy(*DOCUMENT_KEY_COLUMNS, "place").agg(
        sort_array(collect_list(sort_key))["match"].alias("ranked")
    )
    has_multiple_licenses = F.size(array_distinct("ranked.license")) > 1
    resolved = when(
        has_multiple_licenses,
        aggregate("ranked", F.slice("ranked", 1, 0), accept_if_no_conflict),
    ).otherwise(col("ranked"))
    return overlap_groups.select(
        *DOCUMENT_KEY_COLUMNS, explode(resolved).alias("match")
    )
