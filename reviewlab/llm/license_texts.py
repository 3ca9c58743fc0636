"""Documents that are the text of a known licence, found by the digest of a canonical form.

The canonical form is the same for copies that differ in case, punctuation, line breaks,
copyright lines, numbering marks or equivalent spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.known_licenses import license_variants

# Spellings that mean the same in a licence: each is read as the second.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "centre": "center",
    "defence": "defense",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "modelled": "modeled",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


# A line that starts, after marks such as # or *, with a copyright sign or the word and what it
# names; not a sentence that happens to break before the word.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*"
                  r"(?:copyright\s*(?:\(c\)|©|[\d<\[{]|by\b|holders?:)|\(c\)|©).*$")


def canonical_text(text: Column) -> Column:
    """The words of a text without copyright lines, in lower case and one spelling.

    Words stand between two spaces, so that replacing one leaves its neighbours whole.
    """
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", "  ")
    text = F.concat(F.lit(" "), F.trim(text), F.lit(" "))
    for word, same in EQUIVALENT_WORDS.items():
        text = F.replace(text, F.lit(f" {word.replace(' ', '  ')} "), F.lit(f" {same} "))
    return F.trim(text)


def license_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for null and for a text without words."""
    canonical = canonical_text(text)
    return F.sha2(F.nullif(canonical, F.lit("")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licences that come with the library, one row for each variant."""
    return spark.createDataFrame(license_variants(), "license_id string, text string")


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, license_id of the licence it is a copy of, or null.

    Only whole texts are compared: a document that merely holds a licence is no copy. Null and
    wordless texts have a null digest and match nothing. Licences that share a canonical
    form count as the one with the smallest id. Repeated documents each keep their row, and
    other columns are ignored.
    """
    known = (licenses.select(license_digest(F.col("text")).alias("digest"), "license_id")
             .where("digest IS NOT NULL")
             .groupBy("digest").agg(F.min("license_id").alias("license_id")))
    return (docs.select("doc_id", license_digest(F.col("text")).alias("digest"))
            .join(known, "digest", "left").select("doc_id", "digest", "license_id"))
