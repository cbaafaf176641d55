"""Column expressions that parse region descriptions and place names.

A region description is a ``;``-separated list such as ``01001; MA; Northfield; Elm County; Ashby``.
All parsing runs as native Spark expressions (higher-order array functions), so it
stays inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: USPS codes accepted as a state: the 50 states, DC, and the territories and freely
#: associated states PR, GU, VI, AS, MP, FM, MH and PW (59 codes).
STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC", "PR", "GU", "VI", "AS", "MP", "FM", "MH", "PW",
)

_OUTER_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def tokens(region: Column) -> Column:
    """The description split on ``;`` with each token stripped; empty tokens are kept."""
    return F.transform(F.split(region, ";"), strip_space)


def token_count(t: Column) -> Column:
    return F.size(t)


def _contains_county(c: Column) -> Column:
    return F.lower(c).contains("county")


def zip_of(region: Column) -> Column:
    """Leftmost run of five ASCII digits anywhere in the text; null when there is none."""
    return F.regexp_substr(region, F.lit("[0-9]{5}"))


def state_of(t: Column) -> Column:
    """First token that is, case-sensitively, one of :data:`STATE_CODES`."""
    return F.get(F.filter(t, lambda x: x.isin(*STATE_CODES)), 0)


def county_of(t: Column) -> Column:
    """First token containing ``county`` in any case; parishes, boroughs and the like give null."""
    return F.get(F.filter(t, _contains_county), 0)


def city_of(t: Column) -> Column:
    """The last token when there are four or five tokens, else null."""
    n = token_count(t)
    return F.when(n.isin(4, 5), F.get(t, n - 1))


def metro_of(t: Column) -> Column:
    """The third token when there are more than three and it is not a county, else null."""
    third = F.get(t, 2)
    return F.when((token_count(t) > 3) & ~_contains_county(third), third)


def metro_name_of(t: Column) -> Column:
    """For a metro description: the metro name is the first token."""
    return F.get(t, 0)


def metro_state_of(t: Column) -> Column:
    """For a metro description: the state is the second token, only when there are exactly two."""
    return F.when(token_count(t) == 2, F.get(t, 1))


def title_stem(title: Column) -> Column:
    """A metro-area title up to its first ``-`` or ``,`` (``Alder-Birch, MA`` gives ``Alder``)."""
    return F.regexp_extract(title, r"^[^,\-]*", 0)


def name_stem(name: Column) -> Column:
    """A metro name up to its first ``,``; the whole name when it has none."""
    return F.substring_index(name, ",", 1)


def parse_code_list(text: Column) -> Column:
    """List text such as ``['NY', 'NJ']`` or ``["NY"]`` as an array of strings; ``[]`` is empty."""
    return F.from_json(text, "array<string>", {"allowSingleQuotes": "true"})


def fips_code(state_fp: Column, county_fp: Column) -> Column:
    """Five-digit county code: the state code followed by the county code, as text."""
    return F.concat(state_fp, county_fp)


def zip_from_area_name(name: Column) -> Column:
    """The second space-separated word of a survey area name (``ZCTA5 01234`` gives ``01234``)."""
    return F.get(F.split(name, " "), 1)


def geo_label(zip_code: Column) -> Column:
    """A place label a map can geocode: the ZIP followed by ``, United States``."""
    return F.concat(zip_code, F.lit(", United States"))
