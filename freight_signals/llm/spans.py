"""Matches of a pattern with their places in the text, as column expressions linear in the matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often a lambda inside ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of ints of 0 or more, each included, under a sum or a maximum; null for an empty or null array.

    Totals are made within blocks and then across blocks, so that an array of n
    numbers takes n * _BLOCK + (n / _BLOCK)^2 steps and no growing copies.
    """
    def all_of(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), combine)

    def within(block: Column) -> Column:
        return F.transform(block, lambda _, i: all_of(F.slice(block, F.lit(1), i + 1)))

    def across(blocks: Column) -> Column:
        return once(F.transform(blocks, lambda block: F.element_at(block, -1)), lambda ends: F.flatten(F.transform(
            blocks, lambda block, i: once(all_of(F.slice(ends, F.lit(1), i)), lambda before: F.transform(block, lambda total: combine(before, total))))))

    def total(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_numbers), F.lit(_BLOCK))
        return once(F.transform(starts, lambda start: within(F.slice(all_numbers, start, F.lit(_BLOCK)))), across)

    return F.when(F.size(numbers) > 0, once(numbers, total))


def running_totals(numbers: Column) -> Column:
    """Running sums of an array of ints; null for an empty or null array."""
    return running(numbers, lambda total, number: total + number)


def _counts_below(points: Column, limits: Column, inclusive: bool) -> Column:
    """For each of the ascending limits how many points lie below it, or at it as well."""
    def events(values: Column, limit: bool) -> Column:
        return F.transform(values, lambda at: F.struct(at.alias("at"), F.lit(limit == inclusive).alias("later"), F.lit(int(not limit)).alias("point")))

    def counted(merged: Column) -> Column:
        totals = running_totals(F.transform(merged, lambda event: event["point"]))
        placed = F.zip_with(merged, totals, lambda event, total: F.struct(event["point"].alias("point"), total.alias("total")))
        return F.transform(F.filter(placed, lambda event: event["point"] == 0), lambda event: event["total"])

    return once(F.array_sort(F.concat(events(points, False), events(limits, True))), counted)


def touching(spans: Column, others: Column) -> Column:
    """For each span of one pattern whether it overlaps any of the others, which may come in any order."""
    begun = _counts_below(F.transform(others, lambda o: o["start"]), F.transform(spans, lambda s: s["end"]), inclusive=False)
    ended = _counts_below(F.transform(others, lambda o: o["end"]), F.transform(spans, lambda s: s["start"]), inclusive=True)
    return F.zip_with(begun, ended, lambda b, e: b > e)


_PIECE = 4096


def text_pieces(text: Column) -> Column:
    """The text in pieces, from which ``part_of`` cuts without walking through all of it."""
    return F.transform(F.sequence(F.lit(0), F.char_length(text), F.lit(_PIECE)), lambda i: F.substring(text, i + 1, F.lit(_PIECE)))


def part_of(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` up to ``end`` of a text in pieces."""
    first = F.floor(start / _PIECE).cast("int")
    needed = F.slice(pieces, first + 1, F.floor(end / _PIECE).cast("int") - first + 1)
    return F.substring(F.array_join(needed, ""), start - first * _PIECE + 1, end - start)


def match_spans(text: Column, pattern: str) -> Column:
    """Non-overlapping matches from left to right as structs of start, end, value, gap and next; null if there are none.

    Positions count code points from 0, ends are exclusive.  ``gap`` is the text
    between the previous match and this one, ``next`` the text up to the next.
    """
    def placed(matches: Column) -> Column:
        def spans(gaps: Column) -> Column:
            lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, value: F.char_length(gap) + F.char_length(value))
            return once(running_totals(lengths), lambda ends: F.transform(matches, lambda value, i: F.struct(
                (ends[i] - F.char_length(value)).alias("start"), ends[i].alias("end"), value.alias("value"),
                gaps[i].alias("gap"), gaps[i + 1].alias("next"))))

        return F.when(F.size(matches) > 0, once(F.split(text, pattern, -1), spans))

    return F.when(text.rlike(pattern), once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed))
