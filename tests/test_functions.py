"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from sightline.functions import dates, labels, names
from sightline.session import use_utc


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_three_name_cleaners(spark):
    raw = ["Aus (Bus) cus", "Aus(Bus)cus", "Aus () cus", "Aus  cus", " Aus cus\t", None, " Aus (Group 4) "]
    assert _one(spark, names.clean_collapse("s"), raw) == ["Aus cus", "Auscus", "Aus cus", "Aus cus", "Aus cus", None, "Aus"]
    assert _one(spark, names.clean_drop("s"), raw) == ["Aus cus", "Auscus", "Aus cus", "Aus  cus", "Aus cus", None, "Aus"]
    assert _one(spark, names.clean_spaced("s"), raw) == ["Aus cus", "Aus cus", "Aus () cus", "Aus  cus", "Aus cus", None, "Aus"]


def test_cleaners_leave_tidy_text_alone(spark):
    tidy = ["Aus cus", "Aus cus-bus", "A. c.", "", "x) y"]
    spaces = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    odd = [f"{chr(k)}Aus{chr(k)}cus{chr(k)}" for k in spaces]
    for clean in (names.unicode_trim, names.clean_collapse, names.clean_drop, names.clean_spaced):
        assert str(clean(F.col("s"))).startswith("Column<'CASE WHEN rlike(s, "), "replacements must wait for a look at the text"
        assert _one(spark, clean("s"), tidy) == tidy
        inner = [" " if clean is names.clean_collapse else chr(k) for k in spaces]
        assert _one(spark, clean("s"), odd) == [f"Aus{k}cus" for k in inner]


def test_times_without_seconds(spark):
    use_utc(spark)
    raw = ["2025-01-01T05:07", "2025-01-01 05:07Z", "2025-01-01T05:07+10:00", "2025-01-01T05:07:09-01:30", "2025-01-01", "2025-01-01T05:0"]
    text = lambda t: F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    assert "regexp_replace" not in str(dates.utc_time("s"))
    assert _one(spark, text(dates.utc_time("s")), raw) == [
        "2025-01-01 05:07:00", "2025-01-01 05:07:00", "2024-12-31 19:07:00", "2025-01-01 06:37:09", "2025-01-01 00:00:00", None]
    assert _one(spark, text(dates.local_time("s")), raw) == [
        "2025-01-01 05:07:00", "2025-01-01 05:07:00", "2025-01-01 05:07:00", "2025-01-01 05:07:09", "2025-01-01 00:00:00", None]


def test_event_time_shapes(spark):
    use_utc(spark)
    raw = [
        "2025-03-01T05:00:00+10:00", "2025-01-01", "2025-01-01T05:00Z", "2025-01-01 05:00:00", "2025-01-01T05:00:00.123Z",
        "2025", "01/02/2025", " ", "unknown", None, "2025-02-30", "2025-01-01T24:00:00Z",
    ]
    got = _one(spark, dates.date_text(dates.utc_time("s")), raw)
    assert got == ["2025-02-28", "2025-01-01", "2025-01-01", "2025-01-01", "2025-01-01", None, None, None, None, None, None, None]
    local = _one(spark, dates.local_date_text("s"), raw[:3])
    assert local == ["2025-03-01", "2025-01-01", "2025-01-01"]


def test_rebuilt_time(spark):
    use_utc(spark)
    df = spark.createDataFrame([(1994, None, None), (1994, 2, 30), (None, 1, 1), (2000, 2, 29)], "year int, month int, day int")
    got = [r[0] for r in df.select(dates.date_text(dates.rebuilt_time())).collect()]
    assert got == ["1994-06-15", None, None, "2000-02-29"]


def test_months_cutoff_clamps_to_month_end(spark):
    use_utc(spark)
    got = spark.range(1).select(dates.months_before("2025-08-31", 6)).first()[0]
    assert got == dt.datetime(2025, 2, 28, 0, 0)


def test_display_class_and_en_dash(spark):
    df = spark.createDataFrame(
        [("Mammalia", "Chiroptera "), ("Mammalia", None), ("Mammalia", "Rodentia"), ("Aves", "X"), (None, "Y")], "class string, order string"
    )
    assert [r[0] for r in df.select(labels.display_class()).collect()] == [
        "Mammalia_Chiroptera", "Mammalia_other", "Mammalia_other", "Aves", None,
    ]
    assert df.select(labels.display_class(sep=labels.EN_DASH)).first()[0] == "Mammalia – Chiroptera"


def test_habitat_tags_and_risk_status(spark):
    raw = ["Active BURROW", "tree hollow", "burrow under a hollow log", "open forest", None, "treehollow"]
    assert _one(spark, labels.habitat_tag("s"), raw) == ["burrow", "tree hollow", "burrow; tree hollow", None, None, "tree hollow"]
    df = spark.createDataFrame([("Endangered", "Not listed", True, ""), ("Critically Endangered", "Vulnerable", False, "burrow")], "a string, n string, g boolean, h string")
    assert [r[0] for r in df.select(labels.risk_status("a", "n", "g", "h")).collect()] == [
        "Aus: Endangered; Sensitive (generalised GPS)",
        "NSW: Vulnerable; Habitat: burrow",
    ]


def test_generalised_marker(spark):
    raw = [" alreadyGeneralised ", "ALREADYGENERALISED", None, "no"]
    assert _one(spark, labels.is_generalised("s"), raw) == [True, True, False, False]


def test_decode_flags_only_one_counts(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 0.0), (1.0, 1.0)], "nest_type_bu double, nest_type_cp double")
    got = [r[0] for r in df.select(labels.nest_type(df.columns)).collect()]
    assert got == ["Burrow", None, "Burrow, Cup / bowl"]
