"""A small period assembled end to end, with figures worked out by hand.

Nine stored legal units in five enterprises and two new ones. The VAT groups
are one held by a single enterprise, one shared by three of which one holds
two references, and one with nobody but its representative. All names,
postcodes, references and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regloom.operators.geography import RegionLookup
from regloom.plans.period import PeriodPlan

BAKER, TWINS, QUARRY, FERRY, MILL = (f"17000{n}0{n}" for n in ("01", "02", "03", "04", "05"))

FEED = [
    # id, name, legal_status, postcode, company_no, paye_refs, vat_refs
    (501, "Ostler Bread", "2", "QH3 4AB", None, ["411/QA01"], [201000001000]),
    (502, "Twin Looms", "3", "QJ12 9CD", "07000502", ["411/QA02", "411/QA03"], [302000002000]),
    (503, "Twin Dyes", "3", "QJ12 9CD", "07000503", ["411/QA04"], [302000002001, 302000002002]),
    (504, "Grey Quarry", "1", "QK7 1EF", None, ["411/QA05"], [403000003000, 403000003001]),
    (505, "Sound Ferry", "1", "QL5 5GH", "07000505", ["411/QA06"], [403000003002]),
    (506, "Sound Ferry Cafe", "1", "QL5 5GH", "07000506", [], [504000004000]),
    (507, "Tide Mill", "2", "QM9 2JK", "07000507", ["411/QA07"], [403000003003]),
    (508, "Tide Mill Shop", "2", "QM9 2JK", None, None, [605000005000]),
    (509, "Tide Mill Tours", "2", "QM9 2JK", None, ["411/QA08"], None),
    (610, "Kite Repairs", "2", "QH3 4AB", "07000610", ["411/QA09"], [706000006000]),
    (611, "Hedge and Daughter", "3", "QJ12 9CD", None, None, None),
]

PARENT = {501: BAKER, 502: TWINS, 503: TWINS, 504: QUARRY, 505: FERRY, 506: FERRY,
          507: MILL, 508: MILL, 509: MILL}

PAYE = [("411/QA01", "3", "4", "4", "6"),
        # Twins: 34 + 5 + 29 = 68 jobs over the year, 17 employees; truncated apart they'd be 16.
        ("411/QA02", "10", "11", None, "13"), ("411/QA03", "1", "", "2", "2"),
        ("411/QA04", "7", "7", "7", "8"),
        ("411/QA05", "20", "21", "22", "24"), ("411/QA06", "9", "9", "10", "11"),
        # Mill: 11 + 21 = 32, 8 employees; truncated apart they'd be 7.
        ("411/QA07", "2", "3", "3", "3"), ("411/QA08", "5", "5", "5", "6"),
        ("411/QA09", " ", "1", "1", "2")]

VAT = [("201000001000", "72", "0"), ("302000002000", "900", "1"), ("302000002001", "140", "3"),
       ("302000002002", "60", "3"), ("403000003000", "3000", "1"), ("403000003001", "70", "3"),
       ("403000003002", "80", "3"), ("403000003003", "90", "3"), ("504000004000", "33", "0"),
       ("605000005000", "12", "0"), ("706000006000", "48", "1")]

ENTERPRISES = {  # ern: (postcode, legal_status, working_props, local units)
    BAKER: ("QH3 4AB", "2", "1", 1), TWINS: ("QJ12 9CD", "3", "2", 2),
    QUARRY: ("QK7 1EF", "1", "0", 1), FERRY: ("QL5 5GH", "1", "0", 3), MILL: ("QM9 2JK", "2", "1", 0),
}

# Expected measures: paye_empees, paye_jobs, std, cntd, grp, app, ent, employment.
# The shared group's 3000 are split by 21, 9 and 8 employees.
EXPECTED = {
    BAKER: (4, 6, 72, None, None, None, 72, 5),
    TWINS: (17, 23, None, 900, None, None, 900, 19),
    QUARRY: (21, 24, None, None, 3000, 1657, 1657, 21),
    FERRY: (9, 11, 33, None, 3000, 710, 743, 9),
    MILL: (8, 9, 12, None, 3000, 631, 643, 9),
    "610": (1, 2, None, 48, None, None, 48, 2),
    "611": (None, None, None, None, None, None, None, 2),
}


def _feed(spark):
    rows = [(i, n, "12345", ls, "1 Test Street", None, None, None, None, pc, "A", "X", "B",
             None, crn, paye, vat) for i, n, ls, pc, crn, paye, vat in FEED]
    schema = ("id bigint, business_name string, industry_code string, legal_status string, "
              "address1 string, address2 string, address3 string, address4 string, "
              "address5 string, post_code string, trading_status string, turnover string, "
              "employment_bands string, uprn bigint, company_no string, "
              "paye_refs array<string>, vat_refs array<bigint>")
    return spark.createDataFrame(rows, schema)


def _register(spark):
    ts = dt.datetime(2024, 5, 3, 2, 0)
    text = "string"
    ent_cols = ["row_key", "ern", "prn", "entref", "name", "trading_style", "address1",
                "address2", "address3", "address4", "address5", "postcode", "region", "sic07",
                "legal_status", "paye_empees", "paye_jobs", "cntd_turnover", "app_turnover",
                "std_turnover", "grp_turnover", "ent_turnover", "working_props", "employment"]
    ents = [(e[::-1], e, "0.5", None, f"Stored {e}", None, "1 Test Street", None, None, None,
             None, pc, "OLD", "12345", ls, "1", "1", None, None, None, None, None, wp, "1")
            for e, (pc, ls, wp, _) in ENTERPRISES.items()]
    leu_cols = ["row_key", "ubrn", "crn", "name", "trading_style", "address1", "address2",
                "address3", "address4", "address5", "postcode", "sic07", "paye_jobs", "turnover",
                "legal_status", "trading_status", "birth_date", "death_date", "death_code",
                "uprn", "prn"]
    leus = [(f"{e[::-1]}~{u}", str(u), None, "Stored unit", None, "1 Test Street", None, None,
             None, None, "QH3 4AB", "12345", "1", "A", "1", "A", "01/01/2000", None, None,
             None, "0.1") for u, e in PARENT.items()]
    ru_cols = ["row_key", "rurn", "ruref", "ern", "prn", "name", "entref", "trading_style",
               "legal_status", "address1", "address2", "address3", "address4", "address5",
               "postcode", "region", "sic07", "employees", "employment", "turnover"]
    rus = [(f"{e[::-1]}~{e}9", f"{e}9", None, e, "0.2", "Stored ru", None, None, "1",
            "1 Test Street", None, None, None, None, pc, "OLD", "12345", "1", "1", "")
           for e, (pc, _, _, _) in ENTERPRISES.items()]
    lu_cols = ["row_key", "lurn", "luref", "ern", "prn", "rurn", "ruref", "name", "entref",
               "trading_style", "address1", "address2", "address3", "address4", "address5",
               "postcode", "region", "sic07", "employees", "employment"]
    lus = [(f"{e[::-1]}~{e}{k}", f"{e}{k}", None, e, "0.3", f"{e}9", None, "Stored lu", None,
            None, "1 Test Street", None, None, None, None, pc, "OLD", "12345", "1", "1")
           for e, (pc, _, _, n) in ENTERPRISES.items() for k in range(n)]
    links = [(f"LEU~{u}", "p_ENT", e, ts) for u, e in PARENT.items()]
    mk = spark.createDataFrame
    return {
        "enterprise_register": mk(ents, ", ".join(f"{c} {text}" for c in ent_cols)),
        "legal_unit_register": mk(leus, ", ".join(f"{c} {text}" for c in leu_cols)),
        "reporting_unit_register": mk(rus, ", ".join(f"{c} {text}" for c in ru_cols)),
        "local_unit_register": mk(lus, ", ".join(f"{c} {text}" for c in lu_cols)),
        "link_cells": mk(links, "row_key string, qualifier string, value string, ts timestamp"),
    }


@pytest.fixture(scope="module")
def plan(spark):
    tables = _register(spark)
    tables["unit_feed"] = _feed(spark)
    tables["paye_extract"] = spark.createDataFrame(
        PAYE, "payeref string, mar_jobs string, june_jobs string, sept_jobs string, dec_jobs string")
    tables["vat_extract"] = spark.createDataFrame(
        VAT, "vatref string, turnover string, record_type string")
    tables["postcode_regions"] = spark.createDataFrame(
        [("QH3 4AB", "R11"), ("QK7 1EF", "R13"), ("QK7 1EF", "R13"), ("QK7 1EF", "R12"),
         ("QL5 5GH", "R16"), ("QL5 5GH", "null")], "pcds string, rgn string")
    tables["outward_regions"] = spark.createDataFrame(
        [("QJ12", "R12"), ("QH3", "R10")], "pcds string, rgn string")
    return PeriodPlan(tables, "202406", reuse="none")


def _by_founder(plan):
    """Enterprises by ern, new ones by the unit that founded them."""
    return {r.founder_ubrn or r.ern: r for r in plan.all_enterprises.collect()}


def test_measures_match_hand_figures(plan):
    got = {key: (r.paye_empees, r.paye_jobs, r.std_turnover, r.cntd_turnover, r.grp_turnover,
                 r.app_turnover, r.ent_turnover, r.employment)
           for key, r in _by_founder(plan).items()}
    assert got == EXPECTED


def test_regions_by_full_then_outward_code(plan):
    assert {key: r.region for key, r in _by_founder(plan).items()} == {
        BAKER: "R11", TWINS: "R12", QUARRY: "R13", FERRY: "R16", MILL: "", "610": "R11", "611": "R12"}


def test_unit_counts_after_assembly(plan):
    counts = {name: df.count() for name, df in plan.outputs().items() if name != "links"}
    # The mill's reporting unit and both new enterprises get a local unit.
    assert counts == {"enterprise": 7, "legal_unit": 11, "reporting_unit": 7, "local_unit": 10}


def test_new_units_belong_to_their_new_enterprise(plan):
    new = {key: r for key, r in _by_founder(plan).items() if r.founder_ubrn}
    assert set(new) == {"610", "611"}
    for r in new.values():
        assert len(r.ern) == 18 and r.ern[0] == "N" and r.ern[1:].isalnum()
        assert r.prn.startswith("0.") and len(r.prn) == 11
    assert {(r.ubrn, r.ern, r.paye_jobs) for r in plan.new_legal_units.collect()} == {
        ("610", new["610"].ern, 2), ("611", new["611"].ern, None)}
    assert {(r.ern, r.employment, r.turnover) for r in plan.missing_reporting_units.collect()} == {
        (new["610"].ern, 2, None), (new["611"].ern, 2, None)}


def test_link_graph(plan):
    by_kind = {(r.parent_type, r.child_type): r["count"]
               for r in plan.edges.groupBy("parent_type", "child_type").count().collect()}
    assert by_kind == {("ENT", "LEU"): 11, ("LEU", "CH"): 6, ("LEU", "VAT"): 11, ("LEU", "PAYE"): 9,
                       ("ENT", "REU"): 7, ("REU", "LOU"): 10, ("ENT", "LOU"): 10}
    cells, collisions = plan.link_cells
    assert cells.count() == 2 * sum(by_kind.values())
    assert collisions.count() == 0


def test_older_outward_rule_takes_first_four_characters(spark, plan):
    units = spark.createDataFrame([("a", "QJ12 7ZZ"), ("b", "QK7 1EF"), ("c", "QH3X")],
                                  "ubrn string, postcode string")
    lookup = RegionLookup.build(plan.t["postcode_regions"], plan.t["outward_regions"],
                                outward_rule="first4")
    got = {r.ubrn: (r.region, r.tier) for r in lookup.assign(units, tier="tier").collect()}
    assert got == {"a": ("R12", "outward"), "b": ("R13", "full"), "c": ("", "none")}


def test_new_reporting_unit_can_inherit_turnover(plan):
    from regloom.operators.units import missing_reporting_units
    units = missing_reporting_units(plan.all_enterprises, plan.stored_reporting_units, "202406",
                                    inherit_turnover=True).collect()
    assert {r.turnover for r in units} == {48, None}
