"""Date phrases in free text, as column expressions returning ``array<string>``.

Four rules, each left to right over the text:

* explicit: every ``dddd-dd-dd`` substring (not range-checked);
* month-day range: ``<Month> d-d`` gives ``Y-MM-d1`` and ``Y-MM-d2`` where Y
  is the first stand-alone 19xx/20xx year of the text, else 1997;
* month-year: ``<Month> yyyy`` gives the first and last day of that month;
* season: ``<Season> ... yyyy`` (nearest 4 digits after white space on the
  same line) gives a fixed pair of dates per season.

Month and season words match in any case.  Digits are ASCII 0-9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.text import WS_CLASS

#: English month names, January to December.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

#: Year assumed for a month-day range when the text names no year.
DEFAULT_YEAR = "1997"

_MONTH_ALT = "|".join(MONTHS)
_WS = f"[{WS_CLASS}]"
_WORD = "[\\p{L}\\p{N}_]"

EXPLICIT_RE = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
MONTH_DAY_RE = f"(?i)({_MONTH_ALT}){_WS}+([0-9]{{1,2}})-([0-9]{{1,2}})"
MONTH_YEAR_RE = f"(?i)({_MONTH_ALT}){_WS}+([0-9]{{4}})"
YEAR_RE = f"(?<!{_WORD})(19[0-9]{{2}}|20[0-9]{{2}})(?!{_WORD})"
# ``(?d)``: only LF ends a line for ``.``, as in the rule's "same line".
SEASON_RE = f"(?id)(summer|winter|spring|fall|autumn){_WS}+(?:.*?{_WS}+)?([0-9]{{4}})"


def month_number(name: Column) -> Column:
    """Two-digit month number of an English month name (any case)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(name))
    return F.lpad(pos.cast("string"), 2, "0")


def explicit_dates(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(EXPLICIT_RE), 1)


def first_year(text: Column) -> Column:
    """First stand-alone 19xx/20xx year of the text, else the default year."""
    found = F.regexp_extract(text, YEAR_RE, 1)
    return F.when(found == F.lit(""), F.lit(DEFAULT_YEAR)).otherwise(found)


def _zip_groups(text: Column, pattern: str, groups: int) -> Column:
    arrays = [F.regexp_extract_all(text, F.lit(pattern), i) for i in range(1, groups + 1)]
    return F.arrays_zip(*arrays)


def month_day_range_dates(text: Column) -> Column:
    year = first_year(text)
    pairs = F.transform(
        _zip_groups(text, MONTH_DAY_RE, 3),
        lambda m: F.array(
            F.concat_ws("-", year, month_number(m["0"]), F.lpad(m["1"], 2, "0")),
            F.concat_ws("-", year, month_number(m["0"]), F.lpad(m["2"], 2, "0")),
        ),
    )
    return F.flatten(pairs)


def last_day_of(year: Column, month: Column) -> Column:
    """Last day of a month as two digits, by the Gregorian leap-year rule."""
    y = year.cast("int")
    leap = ((y % 4) == 0) & (((y % 100) != 0) | ((y % 400) == 0))
    return (
        F.when(month.isin("01", "03", "05", "07", "08", "10", "12"), F.lit("31"))
        .when(month.isin("04", "06", "09", "11"), F.lit("30"))
        .when(leap, F.lit("29"))
        .otherwise(F.lit("28"))
    )


def month_year_dates(text: Column) -> Column:
    pairs = F.transform(
        _zip_groups(text, MONTH_YEAR_RE, 2),
        lambda m: F.array(
            F.concat_ws("-", m["1"], month_number(m["0"]), F.lit("01")),
            F.concat_ws("-", m["1"], month_number(m["0"]), last_day_of(m["1"], month_number(m["0"]))),
        ),
    )
    return F.flatten(pairs)


def season_dates(text: Column, repair_winter: bool = False) -> Column:
    """Season pairs.  Winter without 'december' in the text ends on 02-28 of
    the same year; with ``repair_winter`` it ends on the last day of February
    of the following year instead."""
    lower = F.lower(text)
    has_june = F.contains(lower, F.lit("june"))
    has_december = F.contains(lower, F.lit("december"))

    def pair(m: Column) -> Column:
        season = F.lower(m["0"])
        y = m["1"]
        if repair_winter:
            next_y = F.lpad((y.cast("int") + 1).cast("string"), 4, "0")
            winter_end = F.concat_ws("-", next_y, F.lit("02"), last_day_of(next_y, F.lit("02")))
        else:
            winter_end = F.concat(y, F.lit("-02-28"))
        return (
            F.when(
                season == "summer",
                F.when(has_june, F.array(F.concat(y, F.lit("-06-01")), F.concat(y, F.lit("-06-30")))).otherwise(
                    F.array(F.concat(y, F.lit("-06-01")), F.concat(y, F.lit("-08-31")))
                ),
            )
            .when(
                season == "winter",
                F.when(has_december, F.array(F.concat(y, F.lit("-12-01")), F.concat(y, F.lit("-12-31")))).otherwise(
                    F.array(F.concat(y, F.lit("-12-01")), winter_end)
                ),
            )
            .when(season == "spring", F.array(F.concat(y, F.lit("-03-01")), F.concat(y, F.lit("-05-31"))))
            .otherwise(F.array(F.concat(y, F.lit("-09-01")), F.concat(y, F.lit("-11-30"))))
        )

    return F.flatten(F.transform(_zip_groups(text, SEASON_RE, 2), pair))


def all_dates(text: Column, repair_winter: bool = False) -> Column:
    """The four rules' dates concatenated in rule order."""
    return F.concat(
        explicit_dates(text),
        month_day_range_dates(text),
        month_year_dates(text),
        season_dates(text, repair_winter),
    )
