"""Licence lookup by the digest of a text's canonical form.

Two texts have one canonical form if they differ only in case, punctuation, white space,
copyright lines or spellings listed as equivalent.  The digest of the whole form is joined to
the digests of known texts, so the work does not grow with the number of licences.  Besides
the whole text, each of its lines is looked up, which finds notices inside documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.license_texts import KNOWN

# Spellings that licence comparison treats as one, after lower-casing.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense",
    "merchantibility": "merchantability", "favour": "favor", "organisation": "organization",
    "acknowledgement": "acknowledgment", "whilst": "while", "wilful": "willful",
    "fulfil": "fulfill", "centre": "center", "programme": "program",
}
# Words after "copyright" that belong to a licence's own sentences, wherever its lines break.
_PROSE = ("notices?|holders?|owners?|ownership|laws?|licenses?|patents?|statements?|disclaimers?|lines?|"
          "interests?|permissions?|treaty|doctrines|protection|infringement|the (software|library)|and|or|of|"
          "on|in|is|are|if|also|like|those|resulting")
_COPYRIGHT_LINE = (rf"^(portions )?(copyright (?!({_PROSE})( |$))|c (year|[12][0-9]{{3}})( |$))"
                   "|^all rights reserved$")


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in canonical form, without empty and copyright lines: lower case,
    equivalent spellings merged, and one space between words."""
    marked = F.lower(F.replace(text, F.lit("©"), F.lit("(c)")))
    words = F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " ")
    words = F.concat(F.lit(" "), F.replace(words, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for old, new in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {old} "), F.lit(f" {new} "))
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(_COPYRIGHT_LINE))


def canonical(lines: Column) -> Column:
    """The whole text's canonical form, which does not depend on its line breaks."""
    return F.concat_ws(" ", lines)


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """What licences each document is or names: (id, digest, license, notices), a row per row.

    ``known`` lists licences and their texts.  ``digest`` is of the whole text's canonical
    form, and ``license`` the known licence with that digest, or null.  ``notices`` lists the
    distinct licences whose whole text is one line of the document.  A null text, or one
    without letters or digits, has a null digest and no notices.
    """
    session = df.sparkSession
    form = canonical(canonical_lines(F.col("text")))
    digests = (session.createDataFrame(known, "license string, text string")
               .select("license", F.length(form).alias("length"), F.sha2(form, 256).alias("digest"))
               .groupBy("digest", "length").agg(F.min("license").alias("license")))
    # One entry per licence text that the caller lists, so this stays small.
    listed = digests.collect()
    digests = session.createDataFrame(listed, digests.schema)
    by_digest = F.create_map(*[F.lit(x) for r in listed for x in (r["digest"], r["license"])])
    lengths = [r["length"] for r in listed]

    lines = F.coalesce(canonical_lines(F.col(text_col)), F.array().cast("array<string>"))
    scanned = df.select(F.col(id_col), lines.alias("_lines")).select(
        id_col, F.when(F.size("_lines") > 0, F.sha2(canonical(F.col("_lines")), 256)).alias("digest"),
        F.transform(F.filter("_lines", lambda x: F.length(x).isin(lengths)),
                    lambda x: F.try_element_at(by_digest, F.sha2(x, 256))).alias("_found"))
    return (scanned.join(F.broadcast(digests.select("digest", "license")), "digest", "left")
            .select(id_col, "digest", "license",
                    F.array_sort(F.array_distinct(F.array_compact("_found"))).alias("notices")))
