"""Text rules for profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_year(birth_day: Column) -> Column:
    """Text before the first '-', or the whole text when it has none.

    The date is not validated: "" stays "", 01/03/2001 stays whole.
    """
    return F.substring_index(birth_day, "-", 1)


def four_digit_year(text: Column) -> Column:
    """The text as an int when it is exactly four ASCII digits, else null."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.cast("int"))


def email_norm(email: Column) -> Column:
    """Email without surrounding spaces, tabs, CR and LF, lower-cased letter by letter.

    ``lower`` treats two letters by more than themselves: a sigma at the end of
    a word, and the dotted capital I, which becomes two characters.
    """
    trimmed = F.regexp_replace(email, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.lower(F.translate(trimmed, "Σİ", "σi"))


def birthday_format(birth_day: Column) -> Column:
    """Classify a birthday text: iso (a real yyyy-MM-dd date), slash, empty or other."""
    iso = birth_day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & \
        F.try_to_date(birth_day, "yyyy-MM-dd").isNotNull()
    slash = birth_day.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    return (F.when(iso, "iso").when(slash, "slash")
            .when(birth_day == "", "empty").otherwise("other"))
