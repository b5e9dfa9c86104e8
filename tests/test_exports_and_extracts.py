"""From CSV exports to reports, and ordered extracts in several files."""

import csv

from helpers import same_rows
from sightline.__main__ import main
from sightline.plans import reports
from sightline.sources.tables import read_table

ABSENT = ("establishmentMeans", "sensitive", "habitat", "samplingProtocol")


def test_command_line_ingests_an_export(spark, sf001, tmp_path):
    export, table = str(tmp_path / "export"), str(tmp_path / "occurrences.parquet")
    occ = read_table(spark, sf001, "occurrences").limit(50)
    occ.write.option("header", True).option("escape", '"').option("nullValue", "NA").csv(export)
    assert main(["ingest", export, table]) == 0
    assert same_rows(spark.read.parquet(table).select("record_id").collect(), occ.select("record_id").collect())
