"""Display labels and flags derived from single rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.names import is_blank, unicode_trim
from sightline.schema import NEST_SITE_LABELS, NEST_TYPE_LABELS

# Mammal orders that get their own display class; all other mammals are "other".
SPLIT_MAMMAL_ORDERS = ("Chiroptera", "Monotremata")
UNDERSCORE = "_"
EN_DASH = " – "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_class(cls: Column | str = "class", order: Column | str = "order", sep: str = UNDERSCORE) -> Column:
    """Class label with mammals split by trimmed order: ``Mammalia<sep>Chiroptera``,
    ``Mammalia<sep>Monotremata`` or ``Mammalia<sep>other`` (null order included).
    Other classes are returned as stored."""
    cls, trimmed = _col(cls), unicode_trim(_col(order))
    mammal = F.when(trimmed.isin(*SPLIT_MAMMAL_ORDERS), F.concat(F.lit("Mammalia" + sep), trimmed)).otherwise(
        F.lit("Mammalia" + sep + "other")
    )
    return F.when(cls == "Mammalia", mammal).otherwise(cls)


def is_generalised(sensitive: Column | str = "sensitive") -> Column:
    """True where the sensitivity marker, trimmed and lower-cased, is ``alreadygeneralised``."""
    return F.coalesce(F.lower(unicode_trim(_col(sensitive))) == "alreadygeneralised", F.lit(False))


def generalised_flag(columns: list[str]) -> Column:
    """Row flag for withheld coordinates, chosen by which columns the table has.

    With a ``sensitive`` column the marker decides; without it, a non-blank
    ``dataGeneralizations`` does; without both, no row is flagged.
    """
    if "sensitive" in columns:
        return is_generalised("sensitive")
    if "dataGeneralizations" in columns:
        return ~is_blank("dataGeneralizations")
    return F.lit(False)


BURROW = "burrow"
TREE_HOLLOW = "tree hollow"


def habitat_tag(habitat: Column | str = "habitat") -> Column:
    """Per-row habitat tag from free text: ``burrow``, ``tree hollow`` (any ``hollow``),
    ``burrow; tree hollow`` when both occur, else null."""
    text = F.lower(_col(habitat))
    burrow, hollow = text.contains("burrow"), text.contains("hollow")
    return (
        F.when(burrow & hollow, F.lit(BURROW + "; " + TREE_HOLLOW))
        .when(burrow, F.lit(BURROW))
        .when(hollow, F.lit(TREE_HOLLOW))
    )


def habitat_tags(habitat: Column | str = "habitat") -> Column:
    """The row's tags as an array (0, 1 or 2 entries), for per-tag counting."""
    text = F.lower(_col(habitat))
    return F.filter(
        F.array(
            F.when(text.contains("burrow"), F.lit(BURROW)),
            F.when(text.contains("hollow"), F.lit(TREE_HOLLOW)),
        ),
        lambda t: t.isNotNull(),
    )


def decode_flags(columns: list[str], labels: list[tuple[str, str]], prefix: str, sep: str = ", ") -> Column:
    """Labels of indicator columns equal to 1, joined in declaration order; null when none.

    Indicator columns missing from ``columns`` count as not applying.
    """
    parts = [F.when(F.col(f"`{prefix}{code}`") == 1, F.lit(label)) for code, label in labels if f"{prefix}{code}" in columns]
    if not parts:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def nest_type(columns: list[str]) -> Column:
    return decode_flags(columns, NEST_TYPE_LABELS, "nest_type_")


def nest_site(columns: list[str]) -> Column:
    return decode_flags(columns, NEST_SITE_LABELS, "nest_sbs_")


LISTED_THREAT = ("Endangered", "Vulnerable")


def risk_status(aus: Column | str, nsw: Column | str, generalised: Column | str, habitat_flag: Column | str) -> Column:
    """'; '-joined reasons a taxon is at risk: national and state listing (Endangered or
    Vulnerable), generalised coordinates, habitat tags."""
    aus, nsw, gen, hab = _col(aus), _col(nsw), _col(generalised), _col(habitat_flag)
    return F.concat_ws(
        "; ",
        F.when(aus.isin(*LISTED_THREAT), F.concat(F.lit("Aus: "), aus)),
        F.when(nsw.isin(*LISTED_THREAT), F.concat(F.lit("NSW: "), nsw)),
        F.when(gen, F.lit("Sensitive (generalised GPS)")),
        F.when(F.coalesce(hab, F.lit("")) != "", F.concat(F.lit("Habitat: "), hab)),
    )


def yes_no(flag: Column | str) -> Column:
    return F.when(_col(flag), F.lit("Yes")).otherwise(F.lit("No"))
