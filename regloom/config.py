"""Register-wide constants: defaults, unit types and column layouts."""

from __future__ import annotations

#: Postcode given to a legal unit whose feed record has none.
DEFAULT_POSTCODE = "XZ9 9XX"

#: The seven node types of the link graph.
UNIT_TYPES = ("ENT", "LEU", "REU", "LOU", "CH", "VAT", "PAYE")

#: Administrative measures, in the order the enterprise table stores them.
MEASURES = ("paye_empees", "paye_jobs", "cntd_turnover", "app_turnover",
            "std_turnover", "grp_turnover", "ent_turnover")

ADDRESS = ("address1", "address2", "address3", "address4", "address5")

#: Stored enterprise, as assembly reads it (14 columns after the row key).
ENTERPRISE_READ = ("ern", "prn", "entref", "name", "trading_style", *ADDRESS,
                   "postcode", "sic07", "legal_status", "working_props")

#: Enterprise table of a period.
ENTERPRISE = ("ern", "prn", "entref", "name", "trading_style", *ADDRESS, "postcode",
              "region", "sic07", "legal_status", *MEASURES, "working_props", "employment")

LEGAL_UNIT = ("ubrn", "ern", "prn", "crn", "name", "trading_style", *ADDRESS, "postcode",
              "sic07", "paye_jobs", "turnover", "legal_status", "trading_status",
              "birth_date", "death_date", "death_code", "uprn")

REPORTING_UNIT = ("rurn", "ern", "name", "entref", "ruref", "trading_style", "legal_status",
                  *ADDRESS, "postcode", "sic07", "employees", "turnover", "prn", "region",
                  "employment")

LOCAL_UNIT = ("lurn", "luref", "ern", "prn", "rurn", "ruref", "name", "entref",
              "trading_style", *ADDRESS, "postcode", "region", "sic07", "employees",
              "employment")

EDGE = ("parent_type", "parent_id", "child_type", "child_id")

#: The normalised feed that matching and measures read.
FEED = ("ubrn", "ern", "name", "industry_code", "legal_status", *ADDRESS, "postcode",
        "trading_status", "turnover", "crn", "uprn", "payerefs", "vatrefs")

#: Input tables of one period, by name.
INPUT_TABLES = ("unit_feed", "paye_extract", "vat_extract", "postcode_regions",
                "outward_regions", "enterprise_register", "legal_unit_register",
                "reporting_unit_register", "local_unit_register", "link_cells")

#: Published table names, in publishing order.
PUBLISHED_TABLES = ("enterprise", "legal_unit", "reporting_unit", "local_unit", "links")
