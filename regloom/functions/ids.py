"""Reproducible identifiers for units created in a period.

A new enterprise, reporting or local unit id is 'N' followed by 17 upper-case
letters or digits, hashed from the unit type, the period and the key of the
unit that causes the creation.  The same inputs give the same ids on every
run and on every recomputation of a lost partition, so no id table has to be
cached or shipped around.  With 84 bits of SHA-256 per id, two ids colliding
is not a practical concern; ``integrity.id_uniqueness_check`` still verifies it
before a publish.

A permanent random number (prn) is '0.' plus nine digits, spread evenly over
[0, 1), hashed the same way under a different seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regloom.functions.text import col


def mint_id(kind: str, period: str, key: str | Column) -> Column:
    """'N' + 17 characters from SHA-256 of kind~period~key (null key gives null)."""
    h = F.sha2(F.concat(F.lit(f"{kind}~{period}~"), col(key)), 256)
    head = F.lpad(F.conv(F.substring(h, 1, 15), 16, 36), 12, "0")   # 60 bits
    tail = F.lpad(F.conv(F.substring(h, 16, 6), 16, 36), 5, "0")    # 24 bits
    return F.concat(F.lit("N"), F.upper(F.concat(head, tail)))


def mint_prn(kind: str, period: str, key: str | Column) -> Column:
    """'0.' + nine digits, uniform over [0, 1), from a hash of kind~period~key."""
    h = F.sha2(F.concat(F.lit(f"PRN~{kind}~{period}~"), col(key)), 256)
    n = F.pmod(F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(20,0)"),
               F.lit(1000000000)).cast("bigint")
    return F.concat(F.lit("0."), F.lpad(n.cast("string"), 9, "0"))
