"""Normalise region names, which are spelled inconsistently across sources."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Garbled names from crop sheets saved in the wrong encoding, mapped to their canonical spellings.
MOJIBAKE_NAMES = {"SŽdhiou": "Sédhiou", "Thi\u008fs": "Thiès", "KŽdougou": "Kédougou"}

# Names that appear without accents in the climate service, daily tables and streams.
UNACCENTED_NAMES = {"Kedougou": "Kédougou", "Sedhiou": "Sédhiou", "Thies": "Thiès"}


def _replace_whole_values(value: Column, replacements: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(value == old, new) for old, new in replacements.items()), value
    )


def repair_encoding(region: Column) -> Column:
    """Repair known mojibake in crop sheet region names, leaving other values unchanged."""
    return _replace_whole_values(region, MOJIBAKE_NAMES)


def restore_accents(region: Column) -> Column:
    """Map known unaccented names to their spelling in the regions table, leaving other values unchanged."""
    return _replace_whole_values(region, UNACCENTED_NAMES)


def region_key(region: Column | str = "region") -> Column:
    """Return the region grouping key for streams: lowercased, with accents and whitespace preserved."""
    return F.lower(region).alias("region_key")


@cache
def _base_letters() -> dict[str, str]:
    """Map letters of alphabetic scripts to their base letter, where the NFD form is one letter plus combining marks."""
    base_letters = {}
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x2200))):
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", letter)
            if unicodedata.category(c)[0] != "M"
        ]
        if len(base_chars) == 1 and base_chars[0] != letter:
            base_letters[letter] = base_chars[0]
    return base_letters


def normalize_name(region: Column | str) -> Column:
    """Trim, lowercase and strip accents so that spelling variants can be matched to a canonical name."""
    base_letters = _base_letters()
    unaccented = F.translate(
        F.lower(F.trim(region)), "".join(base_letters), "".join(base_letters.values())
    )
    return F.regexp_replace(unaccented, r"\p{M}", "")
