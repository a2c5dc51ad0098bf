"""License notice detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A notice is a small part of a document and may be line-wrapped, commented out or embedded in a sentence. Each template
is therefore compared with sliding windows of words, ignoring separators. Two lossless prefilters eliminate almost all
comparisons: a text must contain one of a few anchor words, and a window must contain enough of the template's bigrams.
The scan is a single column expression and needs no shuffle.
"""

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_remove,
    concat_ws,
    create_map,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    overlay,
    repeat,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from earshot.llm.expressions import let, stretch
from earshot.llm.license_templates import CONTAINED_IN, PROPRIETARY_LICENSE, TEMPLATES

_WORD = "[a-z0-9]+"
_WORD_SEPARATOR = "[^a-z0-9]+"
# Matches a sentence or line boundary.
_BREAK = r"[.!?]\s|\n"
# Templates are embedded in the query plan, which must stay small.
_MAX_TEMPLATE_BIGRAMS = 200_000
_TOLERANCE = 1e-9
_TEMPLATE_TABLE = (
    "array<struct<license: string, bigrams: array<string>, opening: string, closing: string,"
    " span: int, longest: int, needed: int>>"
)
_MATCHES = "array<struct<license: string, dice: double>>"


def license_matches(
    text: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> Column:
    """Return the licenses found anywhere in a text as an array of (license, dice), largest bigram overlap first.

    ``templates`` holds (license, template text) pairs. Texts are lowercased and tokenized into runs of a-z and 0-9.
    Window lengths range from the template's length up to the largest number of distinct bigrams that could still
    reach ``min_dice``. A shorter window is eligible only if both ends fall on a sentence, line or template boundary;
    otherwise "this work is licensed under the" would match regardless of what follows.

    Among windows with the same first shared bigram, the best is a hit if it reaches ``min_dice``. Hits are selected
    greedily by score, and each bigram in the text counts toward at most one. Ties are broken by larger overlap, then
    by identifier. Each license appears once with its best score, sorted by overlap descending, then by identifier.
    "All rights reserved" is reported only if no other license matches, and a license contained in another is omitted
    if that one also matches. Null, empty and unmatched texts return an empty array. Runtime is linear in the number
    of notices. Other columns and duplicate rows are unaffected.
    """
    tokenized = [
        (name, bigrams)
        for name, notice in templates
        if (bigrams := _template_bigrams(notice))
    ]
    if (
        not 0
        < sum(len(set(bigrams)) for _, bigrams in tokenized)
        <= _MAX_TEMPLATE_BIGRAMS
        or not 0 < min_dice <= 1
    ):
        raise ValueError(
            f"templates need 1 to {_MAX_TEMPLATE_BIGRAMS} bigrams, and min_dice must be in (0, 1]"
        )
    # To reach min_dice, the intersection must cover at least this fraction of each set.
    min_overlap_ratio = min_dice / (2 - min_dice) * (1 - _TOLERANCE)
    rows = [
        _template_row(name, bigrams, min_overlap_ratio) for name, bigrams in tokenized
    ]
    anchors = {
        bigram
        for row in rows
        for bigram in _anchor_bigrams(row["bigrams"], row["needed"])
    }
    anchor_words = sorted({max(bigram.split(), key=len) for bigram in anchors})
    vocab = sorted({bigram for row in rows for bigram in row["bigrams"]})
    template_table = from_json(lit(json.dumps(rows)), _TEMPLATE_TABLE)

    def match_licenses(bigrams: Column, separators: Column) -> Column:
        def find_hits(vocab_positions: Column) -> Column:
            def match_template(template: Column) -> Column:
                shared = F.filter(
                    vocab_positions,
                    lambda pos: array_contains(template.bigrams, bigrams[pos]),
                )
                return let(
                    shared,
                    lambda positions: _hits(
                        template, positions, bigrams, separators, min_dice
                    ),
                )

            return flatten(transform(template_table, match_template))

        vocab_positions = array_compact(
            transform(bigrams, lambda bigram, pos: when(bigram.isin(vocab), pos))
        )
        return _best_per_license(
            sort_array(let(vocab_positions, find_hits)), F.size(bigrams)
        )

    lower = F.lower(text)
    words = array_remove(split(lower, _WORD_SEPARATOR), "")
    matches = let(
        let(words, _bigrams),
        lambda bigrams: let(
            split(lower, _WORD), lambda seps: match_licenses(bigrams, seps)
        ),
    )
    has_anchor_word = exists(
        split(lower, _WORD_SEPARATOR), lambda word: word.isin(anchor_words)
    )
    return when(has_anchor_word, matches).otherwise(array().cast(_MATCHES))


def _template_bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(re.findall(_WORD, text.lower()))]


def _template_row(name: str, bigrams: list[str], min_overlap_ratio: float) -> dict:
    """Build a template record with its length, maximum window length and minimum bigram overlap."""
    return {
        "license": name,
        "bigrams": sorted(set(bigrams)),
        "opening": bigrams[0],
        "closing": bigrams[-1],
        "span": len(bigrams),
        "longest": min(math.floor(len(bigrams) / min_overlap_ratio), 1 << 30),
        "needed": math.ceil(min_overlap_ratio * len(set(bigrams))),
    }


def _anchor_bigrams(bigrams: list[str], min_overlap: int) -> list[str]:
    """Select enough template bigrams that every match must contain one, preferring long words as they are rarer."""
    return sorted(bigrams, key=lambda bigram: -max(map(len, bigram.split())))[
        : len(bigrams) - min_overlap + 1
    ]


def _bigrams(words: Column) -> Column:
    count = F.size(words) - 1
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def _hits(
    template: Column,
    positions: Column,
    bigrams: Column,
    separators: Column,
    min_dice: float,
) -> Column:
    """Return the best matching window for each position as (minus_dice, minus_shared, license, places).

    ``bigrams`` holds the text's bigrams in order, and ``positions`` indexes those shared with the template.
    ``separators`` holds the text before each word and after the last. Window bounds are inclusive bigram indices.
    """
    last_pos = F.size(bigrams) - 1

    def is_eligible(start: Column, end: Column) -> Column:
        valid_start = (
            (start == 0)
            | (bigrams[start] == template.opening)
            | separators[start].rlike(_BREAK)
        )
        valid_end = (
            (end == last_pos)
            | (bigrams[end] == template.closing)
            | separators[end + 2].rlike(_BREAK)
        )
        return (end - start + 1 >= template.span) | (valid_start & valid_end)

    def find_hit_at(pos: Column, index: Column) -> Column:
        min_end = get(positions, index + template.needed - 1)
        min_start = greatest(
            get(positions, index - 1) + 1, min_end - template.span + 1, lit(0)
        )

        def find_best_from(start: Column) -> Column:
            # A leading non-template bigram cannot improve a window that is longer than the template.
            max_end = least(
                start
                + when(start < pos, template.span).otherwise(template.longest)
                - 1,
                last_pos,
            )
            return _best_window(
                template,
                bigrams,
                start,
                (min_end, max_end),
                lambda end: is_eligible(start, end),
            )

        def build_hit(best: Column) -> Column:
            covered = F.filter(
                stretch(positions, index, index + best.end - pos),
                lambda other: other <= best.end,
            )
            scores = [best[name].alias(name) for name in ("minus_dice", "minus_shared")]
            hit = struct(
                *scores, template.license.alias("license"), covered.alias("places")
            )
            return when(-best.minus_dice >= min_dice, hit)

        best = array_min(
            transform(sequence(least(min_start, pos), pos), find_best_from)
        )
        return when(min_end - pos < template.longest, let(best, build_hit))

    return array_compact(transform(positions, find_hit_at))


def _best_window(
    template: Column,
    bigrams: Column,
    start: Column,
    ends: tuple[Column, Column],
    is_valid_end: Callable[[Column], Column],
) -> Column:
    """Return the best window from ``start`` that ends in the range ``ends``, as (minus_dice, minus_shared, end).

    A single pass suffices because array set operations preserve first-occurrence order: a bigram is new to the window,
    or newly shared with the template, if and only if it is next in the longest window's distinct set or intersection.
    """

    def make_window(minus_dice: Column, overlap: Column, end: Column) -> Column:
        return struct(
            minus_dice.alias("minus_dice"),
            (-overlap).alias("minus_shared"),
            end.alias("end"),
        )

    def make_state(size: Column, overlap: Column, best: Column) -> Column:
        return struct(size.alias("size"), overlap.alias("shared"), best.alias("best"))

    def with_sets(end: Column, func: Callable[[Column, Column], Column]) -> Column:
        unique = array_distinct(stretch(bigrams, start, end))
        return let(
            unique,
            lambda seen: let(
                array_intersect(seen, template.bigrams),
                lambda common: func(seen, common),
            ),
        )

    def update_best(size: Column, overlap: Column, end: Column, best: Column) -> Column:
        window = make_window(
            -2 * overlap / (size + F.size(template.bigrams)), overlap, end
        )
        return make_state(
            size,
            overlap,
            when(window >= best, best).when(is_valid_end(end), window).otherwise(best),
        )

    def scan_windows(unique: Column, common: Column) -> Column:
        def extend(acc: Column, end: Column) -> Column:
            size = acc.size + bigrams[end].eqNullSafe(get(unique, acc.size)).cast("int")
            overlap = acc.shared + bigrams[end].eqNullSafe(
                get(common, acc.shared)
            ).cast("int")
            return update_best(size, overlap, end, acc.best)

        no_match = make_window(lit(0.0), lit(0), start)
        initial = with_sets(
            ends[0],
            lambda seen, shared: make_state(F.size(seen), F.size(shared), no_match),
        )
        return when(
            F.size(common) >= template.needed,
            aggregate(sequence(*ends), initial, extend).best,
        )

    return with_sets(ends[1], scan_windows)


def _best_per_license(sorted_hits: Column, bigram_count: Column) -> Column:
    """Greedily select hits with disjoint positions and return the best per license, most shared bigrams first."""
    unused, used = lit("."), lit(b"x")

    def make_state(mask: Column, matches: Column) -> Column:
        return struct(mask.alias("marks"), matches.alias("found"))

    def add_hit(acc: Column, hit: Column) -> Column:
        has_conflict = exists(
            hit.places, lambda pos: substring(acc.marks, pos + 1, 1) == used
        )
        mask = aggregate(
            hit.places, acc.marks, lambda mask, pos: overlay(mask, used, pos + 1)
        )
        entry = struct(
            *[
                hit[name].alias(name)
                for name in ("minus_shared", "license", "minus_dice")
            ]
        )
        appended = array_append(acc.found, entry)
        matches = when(
            array_contains(acc.found.license, hit.license), acc.found
        ).otherwise(appended)
        return when(has_conflict, acc).otherwise(make_state(mask, matches))

    def finalize_matches(matches: Column) -> Column:
        contained_in = create_map(
            *[lit(name) for pair in CONTAINED_IN.items() for name in pair]
        )

        def should_report(best: Column) -> Column:
            is_contained = array_contains(
                matches.license, contained_in[best.license]
            ).eqNullSafe(True)
            return when(
                best.license == PROPRIETARY_LICENSE, F.size(matches) == 1
            ).otherwise(~is_contained)

        return transform(
            F.filter(matches, should_report),
            lambda best: struct(best.license, -best.minus_dice),
        )

    no_matches = array().cast(
        "array<struct<minus_shared: int, license: string, minus_dice: double>>"
    )
    initial = make_state(repeat(unused, bigram_count).cast("binary"), no_matches)
    return let(
        sort_array(aggregate(sorted_hits, initial, add_hit).found), finalize_matches
    ).cast(_MATCHES)
