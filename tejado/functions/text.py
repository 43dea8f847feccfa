"""Cleaning rules for the text fields of a listing card.

Patterns are Java regular expressions. ``(?U)`` makes ``\\s`` and ``\\d``
Unicode-aware, as in Python's ``re``; ``(?d)`` makes ``\\n`` the only line end
for ``.``, also as in Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading comma of a type label and the whitespace after it.
TYPE_LEAD = r"(?U)^,\s*"
# Broker cut: text before the first hyphen (group 1), then the hyphen, the
# whitespace before it and the rest of its line.
BROKER_DASH = r"(?sU)^(.*?)\s*-[^\n]*"
# A '#' followed by digits, with the whitespace before it.
BROKER_NUM = r"(?U)\s*#\d+"
# A lower-case 'lic.' followed by optional whitespace and digits, with the whitespace before it.
BROKER_LIC = r"(?U)\s*lic\.\s*\d+"
# Bedrooms and bathrooms: '<n> Cuartos ... | <m> Baños' with a precomposed ñ.
ROOMS = "(?Ud)(\\d+)\\s+Cuartos.*\\|\\s*(\\d+)\\s+Baños"
# Outer Unicode whitespace.
STRIP = r"(?U)^\s+|\s+$"
# A price once '$' and ',' are gone and outer whitespace is stripped.
PRICE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Name of the listing site that brokers put in front of their logo text.
SITE_TOKEN = "ListadosOnline"

NO_BROKER = "No Broker"
MULTIPLE_SELLERS = "Multiple Sellers"
MULTIPLE_SELLERS_LINK = "MultipleSellers"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace (including no-break space)."""
    return F.regexp_replace(_col(c), STRIP, "")


def clean_type(c) -> Column:
    """Remove one leading comma and the whitespace run right after it; nothing else."""
    return F.regexp_replace(_col(c), TYPE_LEAD, "")


def combine_types(type1, type2, col_no=None, *, both_columns: bool = False) -> Column:
    """Listing type from the two type labels of a card.

    The second label is appended after a space when it exists (even when it is
    empty, which leaves a trailing space). In the final profile only right-hand
    cards (``col_no == 2``) append it; ``both_columns=True`` appends it on every card.
    """
    t1, t2 = _col(type1), _col(type2)
    add = t2.isNotNull() if both_columns else (t2.isNotNull() & (_col(col_no) == 2))
    return F.when(add, F.concat(t1, F.lit(" "), t2)).otherwise(t1)


def assign_broker(link, broker_alt) -> Column:
    """Broker text before cleaning: multiple-seller links, then logo text, then no broker."""
    multiple = F.coalesce(F.instr(_col(link), MULTIPLE_SELLERS_LINK) > 0, F.lit(False))
    return (
        F.when(multiple, F.lit(MULTIPLE_SELLERS))
        .when(_col(broker_alt).isNotNull(), _col(broker_alt))
        .otherwise(F.lit(NO_BROKER))
    )


def clean_broker(c, site_token: str = SITE_TOKEN) -> Column:
    """Reduce broker logo text to the agency name.

    In order: cut from the first hyphen to the end of its line, remove '#<digits>',
    remove lower-case 'lic. <digits>', strip, remove the site token, strip.
    Inner double spaces stay; NULL stays NULL.
    """
    s = F.regexp_replace(_col(c), BROKER_DASH, "$1")
    s = F.regexp_replace(s, BROKER_NUM, "")
    s = F.regexp_replace(s, BROKER_LIC, "")
    s = strip_unicode(s)
    s = F.replace(s, F.lit(site_token), F.lit(""))
    return strip_unicode(s)


def parse_rooms(c) -> tuple[Column, Column]:
    """(bedrooms, bathrooms) from the rooms text: both or neither; unknown is 0."""
    rooms = _col(c)
    beds = F.regexp_extract(rooms, ROOMS, 1).try_cast("int")
    baths = F.regexp_extract(rooms, ROOMS, 2).try_cast("int")
    known = beds.isNotNull() & baths.isNotNull()
    return (
        F.when(known, beds).otherwise(F.lit(0)),
        F.when(known, baths).otherwise(F.lit(0)),
    )


def split_location(c) -> tuple[Column, Column]:
    """(neighborhood, city): the location split at its first comma, both stripped.

    NULL location reads as ''. No comma gives a NULL city; later commas stay in the city.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",", 2)
    return strip_unicode(F.get(parts, 0)), strip_unicode(F.get(parts, 1))


def parse_price(c) -> Column:
    """Price text to decimal(18,2): '$' and ',' removed, outer whitespace ignored.

    Anything that is not a plain signed decimal number gives NULL; the value is
    rounded half-up to cents.
    """
    rest = strip_unicode(F.regexp_replace(_col(c), r"[$,]", ""))
    return F.when(rest.rlike(PRICE_NUMBER), rest.try_cast("decimal(18,2)"))


# Accented letters of Spanish place names and their plain forms, in matching order.
ACCENTED = "ÁÉÍÓÚÜÑáéíóúüñ"
PLAIN = "AEIOUUNaeiouun"


def place_key(c) -> Column:
    """A loose key for a place name: combining marks removed, accents folded, case and spacing ignored.

    Only for finding spellings of one place; summaries still group by exact code points.
    """
    s = F.regexp_replace(_col(c), r"\p{M}", "")
    s = F.translate(s, ACCENTED, PLAIN)
    s = F.regexp_replace(strip_unicode(s), r"(?U)\s+", " ")
    return F.lower(s)


def without_marks(c) -> Column:
    """Text in canonical decomposition without its nonspacing marks: accents go, however they were typed.

    Spark has no such function, so this is an Arrow step. Use it on distinct texts where they repeat much.
    """
    def plain(t: str) -> str:
        return t if t.isascii() else "".join(x for x in unicodedata.normalize("NFD", t) if unicodedata.category(x) != "Mn")

    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(plain, na_action="ignore")

    return F.pandas_udf(strip, "string")(_col(c))


def comparable(c) -> Column:
    """A text for comparing what people typed: no accents, lower case, stripped, white-space runs as one space."""
    return F.regexp_replace(strip_unicode(F.lower(without_marks(c))), r"(?U)\s+", " ")
