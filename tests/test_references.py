"""References of feed units, read in one pass over them."""

from __future__ import annotations

from regloom import jobs

FEED = "id bigint, company_no string, vat_refs array<bigint>, paye_refs array<string>"


def test_shared_references_read_the_units_once(spark, tmp_path, capsys):
    """The references are made up for the test."""
    spark.createDataFrame([
        (1, "C1", [5, 5, None], ["P1", " "]), (2, "C1", [5], None), (3, " ", None, ["P1", None, ""]),
        (4, None, [6], [" "]), (4, None, [6], [" "]), (5, " ", [7], ["P2"]),
    ], FEED).write.parquet(f"{tmp_path}/unit_feed.parquet")
    shared = jobs.shared_references(spark, str(tmp_path))
    found = {(r.ref_type, r.ref, r.ubrn, r.holders) for r in shared.collect()}
    assert found == {("CH", "C1", "1", 2), ("CH", "C1", "2", 2), ("VAT", "5", "1", 2), ("VAT", "5", "2", 2),
                     ("PAYE", "P1", "1", 2), ("PAYE", "P1", "3", 2)}
    shared.explain()
    assert "Union" not in capsys.readouterr().out
