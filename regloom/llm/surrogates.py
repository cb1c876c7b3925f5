"""Personal data in documents, replaced by surrogates of the same kind.

Every detected entity gets a surrogate derived from its value with a secret
key: the same value has the same surrogate in all documents, and different
values have different ones. Spacing and punctuation of numbers and the case of
addresses don't matter, and each word of a name has its own surrogate, so that
'Mr Adam Smith', 'Mr Smith' and a plain 'Smith' beside them stay one person.
Digits stay digits, names keep title, script and gender. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regloom.llm.frames import written

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Г-жа|Госпожа|Κυρία)"
MALE = r"(?:Mr|Herr|Monsieur|Sr|Señor|Г-н|Господин|Κύριος)"
EITHER = r"(?:Professor|Prof|Doctor|Dra|Dr)"
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{EITHER})\.? ){{1,3}}+"
GROUP = "[0-9A-Fa-f]{1,4}"
# Mail domains: all labels at once, or as many as end in letters. Only the first
# way can be long, as the matcher keeps a stack frame for each label it may give back.
DOMAIN = (r"(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?<=\.[A-Za-z]{2,63})"
          r"|(?:[A-Za-z0-9-]+\.){1,126}[A-Za-z]{2,})")
# Kinds of entities, in the order in which they are tried.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@" + DOMAIN,
    # Short forms start with a group of three digits or more, unlike slices in code.
    "ipv6": r"(?<![\p{L}\p{N}:.])(?:" + f"(?:{GROUP}:){{7}}{GROUP}"
            + f"|[0-9A-Fa-f]{{3,4}}(?::{GROUP}){{0,6}}::(?:{GROUP}(?::{GROUP}){{0,5}})?" + r")(?![\p{L}\p{N}:])",
    "ip": WORD_START + r"(?<!\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
             # National numbers; groups out of a longer row of numbers are none.
             + "|" + WORD_START + r"(?<!\d[ ./,-])(?:(?:1[.-])?[2-9]\d{2}(?:-[2-9]\d{2}-|\.[2-9]\d{2}\.)\d{4}"
             r"|[2-9]\d{2} [2-9]\d{2} \d{4}"
             r"|0[1-9]\d{0,3}[ /-]\d{3,4}[ -]?\d{3,5}|0[1-9](?:[ .]\d{2}){4})" + WORD_END + r"(?![ ./,-]\d)",
    "iban": WORD_START + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}" + WORD_END,
    # Card numbers; four groups out of a longer row of numbers are none.
    "number": WORD_START + r"\d{16}" + WORD_END
              + "|" + r"(?<!\d[ -])" + WORD_START + r"(?:\d{4}[ -]){3}\d{4}(?![ -]?\d)" + WORD_END
              + "|" + WORD_START + r"\d{3}-\d{2}-\d{4}" + WORD_END,
    "name": WORD_START + TITLES + r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?" + WORD_END,
}
# The first character is looked at before the costlier patterns are tried.
ENTITY = KINDS["email"] + "|" + KINDS["ipv6"] + r"|(?=[\d+(\p{Lu}])(?:" + "|".join(
    pattern for kind, pattern in KINDS.items() if kind not in ("email", "ipv6")) + ")"
NAME_WORD = r"\p{Lu}\p{Ll}+"
# Entities, and words that can be names mentioned without a title.
MENTION = ENTITY + "|" + WORD_START + NAME_WORD + WORD_END
COUNTRY_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Syllables of invented names, one for each hexadecimal digit.
SYLLABLES = {
    "latin": "ba be da do fa ka la le ma mo na ra ro sa ta vi",
    "cyrillic": "ба бе да до фа ка ла ле ма мо на ра ро са та ви",
    "greek": "βα βε δα δο φα κα λα λε μα μο να ρα ρο σα τα βι",
}
# Last syllables for a man and a woman.
ENDINGS = {"latin": ("ron", "rina"), "cyrillic": ("нов", "нова"), "greek": ("ρος", "ρινα")}


def _hex(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 out of a hexadecimal digest."""
    start = (F.lit(at) if isinstance(at, int) else at) * 4 % 124 + 1
    return F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int")


def _same_format(value: Column, digest: Column) -> Column:
    """Each digit and letter replaced by another of its class."""
    def char(c: Column, i: Column) -> Column:
        def pick(letters: str) -> Column:
            return F.substring(F.lit(letters), _hex(digest, i) % len(letters) + 1, F.lit(1))
        return (F.when(c.rlike(r"\d"), pick("0123456789"))
                .when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz")).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), char), "")


def _name(value: Column, digest: Column, turn: Column) -> Column:
    """An invented name for a man, in the script of the word ``value``."""
    def word(script: str) -> Column:
        names = F.array(*map(F.lit, SYLLABLES[script].split()))
        parts = [F.element_at(names, _hex(digest, i) % 16 + 1) for i in range(10)]
        # Longer names where short ones ran out.
        more = F.when(turn > 0, F.concat(*parts[5:])).otherwise("")
        return F.initcap(F.concat(*parts[:5], more, F.lit(ENDINGS[script][0])))

    return (F.when(value.rlike(r"^\p{IsCyrillic}"), word("cyrillic"))
            .when(value.rlike(r"^\p{IsGreek}"), word("greek")).otherwise(word("latin")))


def _for_woman(name: Column) -> Column:
    for man, woman in ENDINGS.values():
        name = F.regexp_replace(name, f"{man}$", woman)
    return name


def _titled(value: Column) -> Column:
    return value.rlike(f"^{TITLES}{NAME_WORD}")


def _title(value: Column) -> Column:
    return F.regexp_extract(value, f"^{TITLES}", 0)


def _has(title: Column, titles: str) -> Column:
    return title.rlike(rf"(?:^| ){titles}\.? ")


def _words(value: Column) -> Column:
    return F.split(F.regexp_replace(value, f"^{TITLES}", ""), " ")


def _fixed(value: Column) -> Column:
    """Whether the surrogate is written as it is: mail and network addresses."""
    return value.rlike(r"[@:]|^\d+(?:\.\d+){3}$")


def _normal(value: Column) -> Column:
    """An address in lower case, a number without spacing and punctuation."""
    return F.when(_fixed(value), F.lower(value)).otherwise(F.regexp_replace(value, r"[^\p{L}\p{N}+]", ""))


def _laid_out(value: Column, new: Column) -> Column:
    """The characters of ``new`` with the spacing and punctuation of ``value``."""
    def char(c: Column, i: Column) -> Column:
        before = F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"[^\p{L}\p{N}+]", "")
        return F.when(c.rlike(r"[\p{L}\p{N}+]"), F.substring(new, F.length(before), F.lit(1))).otherwise(c)
    return F.when(_fixed(value), new).otherwise(F.array_join(F.transform(F.split(value, ""), char), ""))


def _replaced(value: Column, names: Column, women: Column) -> Column:
    """A mention with its surrogate; null for a word that is no name here."""
    def name(word: Column, title: Column) -> Column:
        woman = _has(title, FEMALE) | (~_has(title, MALE) & F.array_contains(women, word))
        new = F.element_at(names, word)
        return F.when(woman, _for_woman(new)).otherwise(new)
    title = _title(value)
    return (F.when(value.rlike(f"^{NAME_WORD}$"), name(value, F.lit("")))
            .when(_titled(value), F.concat(title, F.array_join(F.transform(_words(value), lambda w: name(w, title)), " ")))
            .otherwise(_laid_out(value, F.element_at(names, _normal(value)))))


def surrogate(value: Column, key: str, turn: Column) -> Column:
    """The surrogate of a name word or normal form; ``turn`` counts the collisions so far."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn, value), 512)
    # Reserved domains, and a mark where short addresses ran out.
    mark = F.when(turn > 0, F.substring(digest, 1, 8)).otherwise("")
    mail = F.concat(_same_format(F.substring_index(value, "@", 1), digest), mark, F.lit("@example."),
                    F.element_at(F.array(*map(F.lit, ("com", "net", "org"))), _hex(digest, 30) % 3 + 1))
    octets = [(_hex(digest, i) % (223 if i == 0 else 256) + int(i == 0)).cast("string") for i in range(4)]
    # Addresses from the range that is reserved for documentation.
    groups = [F.substring(digest, 4 * i + 1, 4) for i in range(6)]
    prefix = F.regexp_extract(value, f"^(?:{COUNTRY_CODE}|[A-Z]{{2}}(?=\\d))?", 0)
    rest = F.substring(value, F.length(prefix) + 1, F.length(value))
    return (F.when(value.contains("@"), mail)
            .when(value.contains(":"), F.concat_ws(":", F.lit("2001:db8"), *groups))
            .when(value.rlike(r"^\d+(?:\.\d+){3}$"), F.concat_ws(".", *octets))
            .when(value.rlike(f"^{NAME_WORD}$"), _name(value, digest, turn))
            .otherwise(F.concat(prefix, _same_format(rest, digest))))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """value and surrogate of distinct ``values`` (value).

    Surrogates that meet each other or a real value are drawn again until all
    differ; of those that meet, the smallest value keeps its own.
    """
    named = values.withColumn("turn", F.lit(0))
    while True:
        named = written(named.select("value", "turn", surrogate(F.col("value"), key, F.col("turn"))
                                     .alias("surrogate")), "surrogates")
        owners = named.groupBy("surrogate").agg(F.min("value").alias("owner"))
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = named.join(owners, "surrogate").join(real, "surrogate", "left").select(
            "value", "turn", (F.coalesce("real", F.lit(False)) | (F.col("owner") != F.col("value"))).alias("again"))
        checked = written(checked, "surrogate-checks")
        if checked.where("again").isEmpty():
            return named.select("value", "surrogate")
        named = checked.select("value", (F.col("turn") + F.col("again").cast("int")).alias("turn"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Documents with surrogates: doc_id, text, n_entities.

    ``docs`` needs doc_id and text; other columns are ignored. Texts without
    entities come back unchanged, null ones as null with 0 entities. Rows that
    share a doc_id keep a row each. Names found with a title are also replaced
    where the same document has them without one, and count there too.
    """
    found = docs.select("doc_id", "text", F.coalesce(
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>")).alias("found"))
    # Few documents hold entities: only they are written and joined.
    hits = written(found.where(F.size("found") > 0), "documents-with-entities")
    uses = hits.select("doc_id", F.explode(F.flatten(F.transform("found", lambda x: F.when(
        _titled(x), _words(x)).otherwise(F.array(_normal(x)))))).alias("value")).distinct()
    uses = written(uses, "entity-uses")
    table = surrogate_table(written(uses.select("value").distinct(), "entities"), key)
    maps = uses.join(table, "value").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("names")
    ).withColumnRenamed("doc_id", "id")
    women = F.flatten(F.transform(F.filter("found", lambda x: _titled(x) & _has(_title(x), FEMALE)), _words))
    mentions = hits.join(maps, hits.doc_id.eqNullSafe(maps.id)).withColumn("women", women).select(
        "doc_id", "text", F.transform(F.regexp_extract_all("text", F.lit(MENTION), F.lit(0)), lambda x: F.struct(
            x.alias("old"), _replaced(x, F.col("names"), F.col("women")).alias("new"))).alias("mentions"))
    pieces = F.zip_with(F.split("text", MENTION, -1), "mentions", lambda text, x: F.concat(
        text, F.coalesce(x["new"], x["old"], F.lit(""))))
    replaced = mentions.select("doc_id", F.array_join(pieces, "").alias("text"), F.size(
        F.filter("mentions", lambda x: x["new"].isNotNull())).cast("long").alias("n_entities"))
    return found.where(F.size("found") == 0).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_entities")).union(replaced)
