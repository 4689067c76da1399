"""Licences recognised by the digest of a canonical text.

Copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling.  With
those differences removed equal licences have equal digests, and finding them is a hash join.  The
whole text of a document is looked up, and so is each of its lines that could be a licence notice.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A line is a notice if a sign or "copyright" is followed by a year or a further sign.  Notices whose year and
# owner are placeholders may stand anywhere.  A sentence that breaks before "copyright" or "(c)" is no notice.
COPYRIGHT_NOTICE = (r"copyright\s*(?:©|\(c\))?\s*[<\[{](?:year|yyyy)[>\]}]\s*[<\[{][^>\]}]*[>\]}]"
                    r"|(?m:^[^\p{L}\p{N}©(\n]*(?:copyright[ \t]*(?:©|\(c\)|(?:19|20)\d\d)|(?:©|\(c\))[ \t]*(?:copyright\b|(?:19|20)\d\d)).*$)")
# Spellings that licence matching treats as equal.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "colour": "color", "favour": "favor", "fulfilment": "fulfillment", "initialise": "initialize",
    "licence": "license", "licenced": "licensed", "licences": "licenses", "non commercial": "noncommercial",
    "organisation": "organization", "organisations": "organizations", "programme": "program",
    "recognise": "recognize", "sub license": "sublicense", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful", "http": "https",
}
NOTICE = r"licen[cs]e|released under"


def canonical(text: Column) -> Column:
    """Lower case without copyright notices, punctuation and spelling variants; NULL counts as empty."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_NOTICE, " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    variants = r"\b(?:" + "|".join(sorted(SPELLINGS, key=len, reverse=True)) + r")\b"

    def usual_spelling(plain: Column) -> Column:
        fixed = plain
        for variant, usual in SPELLINGS.items():
            fixed = F.regexp_replace(fixed, rf"\b{variant}\b", usual)
        return F.when(plain.rlike(variants), fixed).otherwise(plain)  # hardly any text has a variant

    return F.transform(F.array(out), usual_spelling)[0]  # inside the array, ``out`` is computed once


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """Digests of the licence texts and notice lines that ship with the library: (licence, digest)."""
    folder = files(__package__) / "licences"
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir()
             if f.name.endswith(".txt") and f.name != "notices.txt"]
    notices = [tuple(line.split("|", 1)) for line in (folder / "notices.txt").read_text("utf-8").splitlines() if line]
    rows = spark.createDataFrame(sorted(texts) + notices, "licence string, text string")
    return rows.select("licence", digest(F.col("text")).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: its canonical digest, the licence its whole text is, and the licences
    that single lines of it name.

    ``licence`` is NULL where the text is no known licence, ``notices`` a sorted array, empty where
    no line matches.  NULL and blank texts have the digest of the empty text and match nothing.
    Repeated rows and rows without an id are kept.
    """
    named = known.select(F.col("digest").alias("known_digest"), F.col("licence").alias("known_licence"))
    # The list ships with the library, so its size is known; for single lines it is at hand as a map.
    entries = [F.lit(value) for row in known.select("digest", "licence").collect() for value in row]
    lookup = F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.lower(line).rlike(NOTICE))
    notices = F.array_sort(F.array_distinct(F.array_compact(F.transform(lines, lambda line: lookup[digest(line)]))))
    return (docs.select("doc_id", digest(F.col("text")).alias("digest"), notices.alias("notices"))
            .join(F.broadcast(named), F.col("digest") == F.col("known_digest"), "left")
            .select("doc_id", "digest", F.col("known_licence").alias("licence"), "notices"))
