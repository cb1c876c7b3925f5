"""Licence texts and notices, found by the digest of their canonical form.

Case, punctuation, titles, copyright lines and spelling variants don't change
a licence. Whole texts, and each line on its own, are brought to one canonical
form and hash-joined to the digests of known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short names of licences as notices write them, and their SPDX ids.
NAMES = {
    "MIT License": "MIT", "ISC License": "ISC", "zlib License": "Zlib",
    "BSD 2-Clause License": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause",
    "Apache License, Version 2.0": "Apache-2.0", "Mozilla Public License, version 2.0": "MPL-2.0",
    "GNU General Public License, version 2": "GPL-2.0-only",
    "GNU General Public License, version 3": "GPL-3.0-only",
    "GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "CC BY 4.0": "CC-BY-4.0", "CC BY-SA 4.0": "CC-BY-SA-4.0", "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "CC BY-ND 4.0": "CC-BY-ND-4.0", "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
}
NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}",
           "This work is licensed under {}", "This software is licensed under {}")
# Spellings that licences use for the same word.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non infringement": "noninfringement", "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment", "organisation": "organization", "favour": "favor",
    "per cent": "percent", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "https": "http",
}
COPYRIGHT_LINE = r"(?mi)^[^\p{L}\p{N}(©\n]*+(copyright\b(?! (holder|owner|notice))|\(c\)|©).*$"
RIGHTS_LINE = r"(?mi)^[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$"
# What stands above a licence's text, in canonical form.
TITLE = (r"^(?:the )?(?:(?:mit|expat|isc|zlib|zlib libpng|apache|mozilla public|gnu (?:lesser |affero )?general public"
         r"|(?:(?:new|revised|modified|simplified) )?bsd(?: [23] clause)?(?: (?:new|revised|modified|simplified)){0,3}"
         r"|[23] clause bsd) license|attribution sharealike 4 0 international)"
         r"(?: (?:mit|expat|isc|zlib))?(?: version \d| \d 0)?(?: (?:\d\d? )?(?:january|june|november) \d{4})?"
         r"(?: http www apache org licenses)? (?=\S)")
# Parts of a text that differ from copy to copy: who is not to be named as an
# endorser, and the address of the Free Software Foundation.
NAMED = r" neither the names? of .{1,200}? nor the names of (?:its |their |the |any )?contributors "
ADDRESS = r" (?:51 franklin st|59 temple pl|675 mass ave)\w*(?: \w+){1,9}? usa "
TEXT_END = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without title and copyright lines.

    A title or 'All rights reserved' with nothing else stays.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, " ")
    rest = F.regexp_replace(text, RIGHTS_LINE, " ")
    text = F.when(rest.rlike(r"[\p{L}\p{N}]"), rest).otherwise(text)
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {usual} "))
    text = F.regexp_replace(text, r" (?:version|v) ?(\d+)(?: 0)?(?= )", " version $1")
    text = F.regexp_replace(text, NAMED, " neither the name of the copyright holder nor the names of its contributors ")
    return F.trim(F.regexp_replace(F.trim(F.regexp_replace(text, ADDRESS, " ")), TITLE, ""))


def known_licences(spark: SparkSession) -> DataFrame:
    """licence_id and text: full texts beside this module and usual notices.

    Further wordings of a licence are files with ``_`` and a number after its
    id. Texts with an appendix on how to apply them are known without it too.
    """
    texts = [(p.stem.partition("_")[0], p.read_text("utf-8"))
             for p in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]
    texts += [(spdx, "".join(text.partition(TEXT_END)[:2])) for spdx, text in texts if TEXT_END in text]
    notices = [(spdx, form.format(article + name)) for name, spdx in NAMES.items()
               for form in NOTICES for article in ("", "the ")]
    return spark.createDataFrame([*texts, *notices, ("all-rights-reserved", "All rights reserved.")],
                                 "licence_id string, text string")


def telling_words(forms: list[str]) -> str:
    """A pattern for words such that each canonical form holds one of them.

    A text without any of them can't be a known licence, which spares most
    texts the canonical form. Spelling variants count as the word itself.
    """
    loose = {w for k, v in SPELLINGS.items() if " " in k + v for w in f"{k} {v}".split()}
    chosen = {max((w for w in form.split() if w not in loose), key=len, default="") for form in forms}
    variants = {k for k, v in SPELLINGS.items() if v in chosen}
    return "|".join(sorted(chosen | variants))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences in documents: doc_id, line (0 for the whole text), licence_id.

    ``docs`` needs doc_id and text, ``known`` licence_id and text. A text of
    one line counts as a whole text only. Null, empty and unknown texts give
    no rows; a licence that occurs on several lines gives one row for each.
    The catalogue is broadcast: it holds licences, not documents.
    """
    forms = known.select("licence_id", canonical(F.col("text")).alias("form")).where("form <> ''")
    digests = forms.select("licence_id", F.sha2("form", 256).alias("digest")).distinct()
    words = telling_words([r.form for r in forms.collect()])
    lines = F.split("text", "\n")
    units = docs.where(F.lower("text").rlike(words)).select("doc_id", F.posexplode(
        F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    ).alias("line", "unit"))
    return (units.where(F.lower("unit").rlike(words)).select("doc_id", "line", F.sha2(canonical(F.col("unit")), 256).alias("digest"))
            .join(F.broadcast(digests), "digest").select("doc_id", "line", "licence_id"))
