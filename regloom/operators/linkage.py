"""Finding the stored legal unit that a new record really is.

Records are compared by name, address and postcode. Candidates share a place
(the postcode or the first address line) and a name that differs by one
character at most, or share both parts of a place that few units have. The odds
of a pair follow from how rare the values are on which it agrees, and from how
often true matches agree, which is learned from the candidates themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.config import DEFAULT_POSTCODE
from regloom.sources.tables import written_step

#: Characters of a name that candidates are found by; all of it is compared.
KEY_LETTERS = 60
#: A place shared by more units says too little to link differing names.
FEW_UNITS = 20
LEARNING_ROUNDS = 4
#: How often true matches agree, before anything is learned.
FIRST_GUESS = {"same_name": 0.6, "near_name": 0.35, "address": 0.9, "postcode": 0.9}


def _clean(c: str) -> Column:
    text = F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(text != "", text)


def comparable(units: DataFrame, unit_id: str, name: str, address: str, postcode: str) -> DataFrame:
    """(unit_id, name, address, postcode) without case and surplus spaces; blanks and the
    placeholder postcode are null."""
    code = F.upper(F.regexp_replace(postcode, r"\s", ""))
    return units.select(
        F.col(unit_id).alias("unit_id"), _clean(name).alias("name"), _clean(address).alias("address"),
        F.when(~code.isin("", DEFAULT_POSTCODE.replace(" ", "")), code).alias("postcode"))


def _name_keys(units: DataFrame) -> DataFrame:
    """(unit, key): the name, whole and without each one of its characters, at either part of the place.

    Names one edit apart share at least one of these. ``unit`` is a hash of the
    unit_id, which keeps these many rows short.
    """
    name = F.substring("name", 1, KEY_LETTERS)
    spellings = F.concat(F.array(name), F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.lit(KEY_LETTERS)))))
    places = F.array_compact(F.array(F.concat(F.lit("A"), "address"), F.concat(F.lit("P"), "postcode")))
    return (units.where("name is not null").select("unit_id", F.explode(F.array_distinct(spellings)).alias("spelling"),
                                                   places.alias("places"))
            .select("unit_id", F.explode("places").alias("place"), "spelling")
            .select(F.xxhash64("unit_id").alias("unit"), F.xxhash64("place", "spelling").alias("key")))


def candidate_pairs(new: DataFrame, stored: DataFrame) -> DataFrame:
    """(new_id, stored_id) of records that can be the same unit."""
    def pairs(a: DataFrame, b: DataFrame, *on: str) -> DataFrame:
        return a.withColumnRenamed("unit_id", "new_id").join(b.withColumnRenamed("unit_id", "stored_id"), list(on)).select(
            "new_id", "stored_id")

    def ids(units: DataFrame, side: str) -> DataFrame:
        return units.select(F.xxhash64("unit_id").alias(side), F.col("unit_id").alias(f"{side}_id"))

    # A unit has dozens of keys. Estimates from the size of the stored records miss
    # that and would broadcast them, so the join is told to shuffle.
    near = (_name_keys(new).withColumnRenamed("unit", "new")
            .join(_name_keys(stored).withColumnRenamed("unit", "stored").hint("merge"), "key")
            .select("new", "stored").distinct())
    place = ("address", "postcode")
    few = stored.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= FEW_UNITS)
    return near.join(ids(new, "new"), "new").join(ids(stored, "stored"), "stored").select("new_id", "stored_id").union(
        pairs(new.select("unit_id", *place), stored.select("unit_id", *place).join(few, list(place), "left_semi"),
              *place)).distinct()


def compared(pairs: DataFrame, new: DataFrame, stored: DataFrame) -> DataFrame:
    """Each pair's agreement, and how many stored units have the values it agrees on.

    name is 'same', 'near', 'other' or null; address and postcode are true, false or
    null. name_n counts stored units of that name, place_n those with all
    parts of the place that agree.
    """
    def renamed(df: DataFrame, side: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{side}_{c.removeprefix('unit_')}") for c in df.columns])

    def counts(*columns: str) -> DataFrame:
        return stored.groupBy(*columns).agg(F.count(F.lit(1)).alias(f"{'_'.join(columns)}_n"))

    known = stored
    for columns in (("name",), ("address",), ("postcode",), ("address", "postcode")):
        known = known.join(counts(*columns), list(columns), "left")
    both = pairs.join(renamed(new, "new"), "new_id").join(renamed(known, "stored"), "stored_id")
    # The threshold keeps the comparison of long names short.
    name = (F.when(F.col("new_name") == F.col("stored_name"), "same")
            .when(F.levenshtein("new_name", "stored_name", 1) == 1, "near")
            .when(F.col("new_name").isNotNull() & F.col("stored_name").isNotNull(), "other"))
    address, postcode = (F.col(f"new_{c}") == F.col(f"stored_{c}") for c in ("address", "postcode"))
    return both.select(
        "new_id", "stored_id", name.alias("name"), address.alias("address"), postcode.alias("postcode"),
        F.col("stored_name_n").alias("name_n"),
        F.when(address & postcode, F.col("stored_address_postcode_n")).when(address, F.col("stored_address_n"))
        .when(postcode, F.col("stored_postcode_n")).alias("place_n"))


def match_probability(rates: dict[str, float], stored_units: int) -> Column:
    """The probability that a compared pair is one unit.

    ``rates`` says how often true matches agree. A chance agreement is as likely
    as the value is common, and a stored unit is any given record with odds of one
    to ``stored_units``.
    """
    n = F.lit(float(stored_units))
    name = (F.when(F.col("name") == "same", rates["same_name"] * n / F.col("name_n"))
            .when(F.col("name") == "near", rates["near_name"] * n / F.col("name_n"))
            .when(F.col("name") == "other", 1 - rates["same_name"] - rates["near_name"]).otherwise(1.0))

    def part(c: str) -> Column:
        return F.when(F.col(c), rates[c]).when(~F.col(c), 1 - rates[c]).otherwise(1.0)

    odds = name * part("address") * part("postcode") * F.coalesce(n / F.col("place_n"), F.lit(1.0)) / n
    return odds / (1 + odds)


def learned_rates(pairs: DataFrame, stored_units: int) -> dict[str, float]:
    """How often true matches agree, by expectation maximisation over the compared ``pairs``."""
    patterns = pairs.groupBy("name", "address", "postcode", "name_n", "place_n").agg(F.count(F.lit(1)).alias("pairs"))
    patterns, rates = written_step(patterns, "agreement-patterns"), dict(FIRST_GUESS)
    for _ in range(LEARNING_ROUNDS):
        weight = match_probability(rates, stored_units) * F.col("pairs")

        def share(agrees: Column, known: str) -> Column:
            return F.sum(F.when(agrees, weight)) / F.sum(F.when(F.col(known).isNotNull(), weight))

        found = patterns.agg(share(F.col("name") == "same", "name").alias("same_name"),
                             share(F.col("name") == "near", "name").alias("near_name"),
                             share(F.col("address"), "address").alias("address"),
                             share(F.col("postcode"), "postcode").alias("postcode")).first()
        # Nothing is ever certain: a hundredth stays for what wasn't seen.
        rates = {k: 0.01 + 0.97 * found[k] if found[k] is not None else v for k, v in rates.items()}
        names = rates["same_name"] + rates["near_name"]
        rates |= {k: rates[k] * min(1, 0.99 / names) for k in ("same_name", "near_name")}
    return rates


def one_to_one(scored: DataFrame) -> DataFrame:
    """The pairs (new_id, stored_id, score) that are each other's best, then the best of what is left."""
    chosen, left = None, written_step(scored, "scored-pairs")
    while not left.isEmpty():
        ranked = F.struct("score", F.col("stored_id").alias("a"), F.col("new_id").alias("b"))
        best_new = left.groupBy("new_id").agg(F.max(ranked).alias("best")).select("best.*")
        best_stored = left.groupBy("stored_id").agg(F.max(ranked).alias("best")).select("best.*")
        mutual = written_step(best_new.join(best_stored, ["score", "a", "b"]).select(
            F.col("b").alias("new_id"), F.col("a").alias("stored_id"), "score"), "matches")
        chosen = mutual if chosen is None else chosen.union(mutual)
        left = written_step(left.join(mutual.select("new_id"), "new_id", "left_anti")
                            .join(mutual.select("stored_id"), "stored_id", "left_anti"), "unmatched-pairs")
    return scored.limit(0) if chosen is None else chosen


def link_units(new: DataFrame, stored: DataFrame, least: float = 0.5) -> DataFrame:
    """Each new record with the stored unit it is, or null: unit_id, match_id, score.

    Both frames come from ``comparable`` and have unique unit_ids. A stored unit is
    matched once at most. ``score`` is the learned probability of the match, and
    pairs below ``least`` are none.
    """
    new, stored = written_step(new, "new-records"), written_step(stored, "stored-records")
    pairs = written_step(compared(candidate_pairs(new, stored), new, stored), "compared-pairs")
    total = max(stored.count(), 1)
    score = match_probability(learned_rates(pairs, total), total)
    matches = one_to_one(pairs.select("new_id", "stored_id", score.alias("score")).where(F.col("score") >= least))
    return new.select(F.col("unit_id").alias("new_id")).join(matches, "new_id", "left").select(
        F.col("new_id").alias("unit_id"), F.col("stored_id").alias("match_id"), "score")
