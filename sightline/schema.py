"""Declared schemas of the input tables.

Tables are always read with these schemas, so a column binds by name and a
wide export can never be scrambled by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()

# Occurrence columns in export order, with their types.
OCCURRENCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_id", _L),
    ("dataResourceName", _S),
    ("basisOfRecord", _S),
    ("scientificName", _S),
    ("species", _S),
    ("vernacularName", _S),
    ("kingdom", _S),
    ("phylum", _S),
    ("class", _S),
    ("order", _S),
    ("family", _S),
    ("genus", _S),
    ("taxonRank", _S),
    ("establishmentMeans", _S),
    ("eventDate", _S),
    ("year", _I),
    ("month", _I),
    ("day", _I),
    ("decimalLatitude", _D),
    ("decimalLongitude", _D),
    ("sensitive", _S),
    ("dataGeneralizations", _S),
    ("habitat", _S),
    ("recordedBy", _S),
    ("samplingProtocol", _S),
    ("locality", _S),
    ("verbatimLocality", _S),
    ("occurrenceRemarks", _S),
    ("individualCount", _I),
    ("identificationVerificationStatus", _S),
]

OCCURRENCE_COLUMNS = [name for name, _ in OCCURRENCE_FIELDS]

OCCURRENCES = T.StructType([T.StructField(n, t, True) for n, t in OCCURRENCE_FIELDS])

OCCURRENCE_UPDATES = T.StructType(
    [T.StructField("record_id", _L, True), T.StructField("exported_at", T.TimestampType(), True)]
    + [T.StructField(n, t, True) for n, t in OCCURRENCE_FIELDS[1:]]
)

BIRD_TRAITS = T.StructType(
    [
        T.StructField("scientific_name", _S),
        T.StructField("iucn_status", _S),
        T.StructField("average_mass_g", _D),
        T.StructField("primary_habitat", _S),
        T.StructField("primary_diet", _S),
        T.StructField("migratory", _D),
    ]
)

# Nest sheet indicator codes and their labels, in the sheet's declaration order.
NEST_TYPE_LABELS: list[tuple[str, str]] = [
    ("bu", "Burrow"),
    ("cp", "Cup / bowl"),
    ("cr", "Crevice"),
    ("cv", "Cavity (tree)"),
    ("dm", "Dome / oven"),
    ("hc", "Half cup / shallow"),
    ("no", "No nest"),
    ("o", "Other bird's nest"),
    ("pl", "Platform"),
    ("pn", "Pendant / bag / purse"),
    ("sa", "Saucer"),
    ("sc", "Scrape"),
    ("sp", "Sphere / globular"),
    ("m", "Mound"),
]

NEST_SITE_LABELS: list[tuple[str, str]] = [
    ("a", "Bamboo"),
    ("b", "Building"),
    ("c", "Stump"),
    ("g", "Ground"),
    ("k", "Cactus"),
    ("n", "Nest"),
    ("p", "Pole"),
    ("r", "Rock"),
    ("s", "Shrub / bush / vine"),
    ("t", "Tree"),
    ("w", "Water"),
    ("z", "Grass"),
]

NEST_DETAILS = T.StructType(
    [T.StructField("latin_name", _S)]
    + [T.StructField(f"nest_type_{c}", _D) for c, _ in NEST_TYPE_LABELS]
    + [T.StructField(f"nest_sbs_{c}", _D) for c, _ in NEST_SITE_LABELS]
)

CONSERVATION_STATUS = T.StructType(
    [T.StructField("scientific_name", _S), T.StructField("aus_status", _S), T.StructField("nsw_status", _S)]
)

WATCHLIST = T.StructType([T.StructField("scientific_name", _S)])

INTRODUCED_TAXA = T.StructType([T.StructField("name", _S), T.StructField("rank", _S)])

CLASS_LABELS = T.StructType([T.StructField("class_display", _S), T.StructField("class_description", _S)])

POINT = T.StructType([T.StructField("lon", _D), T.StructField("lat", _D)])

BOUNDARIES = T.StructType(
    [T.StructField("boundary_id", _S), T.StructField("name", _S), T.StructField("ring", T.ArrayType(POINT))]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "occurrences": OCCURRENCES,
    "occurrence_updates": OCCURRENCE_UPDATES,
    "bird_traits": BIRD_TRAITS,
    "nest_details": NEST_DETAILS,
    "conservation_status": CONSERVATION_STATUS,
    "watchlist": WATCHLIST,
    "introduced_taxa": INTRODUCED_TAXA,
    "class_labels": CLASS_LABELS,
    "boundaries": BOUNDARIES,
}
