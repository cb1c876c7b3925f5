"""DuckDB SQL stating the expected result of jobs whose output is fully fixed.

Each statement lives in a ``.sql`` file beside the code of the job it
checks, named after that job, and reads the input tables as views named
after them.  Tests run a job and its statement over the same Parquet files
and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


_ALL = _load()

#: Jobs with open columns, and those columns.  A column marked 'minted' is
#: null in the SQL where the job mints an id ('N' + 17 characters); one
#: marked 'any' is not stated by the SQL at all; one marked 'minted_row' is
#: not stated on rows the period creates (those with a founder_ubrn), and one
#: marked 'if_minted:<column>' is not stated where that column is minted,
#: and one marked 'when:<column>' is not stated where that flag is true.
#: '*': 'drop_rows_naming_minted' means the SQL leaves out every row whose
#: text names a minted id.
#: Tests blank those values in the job's output and compare the rest.
OPEN_COLUMNS = {
    "admin_measures": {"ern": "minted"},
    "enterprise_measures": {"ern": "minted"},
    "new_enterprises": {"ern": "minted", "prn": "any"},
    "new_legal_units": {"ern": "minted", "prn": "any"},
    "all_enterprises": {"ern": "minted", "prn": "minted_row"},
    "missing_reporting_units": {"rurn": "any", "ern": "minted", "prn": "any"},
    "all_reporting_units": {"rurn": "minted", "ern": "minted", "prn": "if_minted:rurn"},
    "missing_local_units": {"lurn": "any", "rurn": "minted", "ern": "minted", "prn": "any"},
    "all_local_units": {"lurn": "minted", "rurn": "minted", "ern": "minted",
                        "prn": "if_minted:lurn"},
    "reporting_unit_edges": {"parent_id": "minted", "child_id": "minted"},
    "local_unit_edges": {"parent_id": "minted", "child_id": "minted"},
    "legal_unit_edges": {"parent_id": "minted"},
    "assign_ids": {"ern": "minted"},
    "assign_prn": {"prn": "when:is_new"},
    "link_cell_export": {"*": "drop_rows_naming_minted"},
    "all_legal_units": {"ern": "minted", "prn": "any"},
}

PARTIAL_SQL = {name: _ALL[name] for name in OPEN_COLUMNS if name in _ALL}

#: Job name -> SQL text, for jobs whose whole output the SQL states.
ORACLE_SQL = {name: sql for name, sql in _ALL.items() if name not in PARTIAL_SQL}
