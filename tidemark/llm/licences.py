"""Recognising known licence texts by the digest of their canonical form.

A text's canonical form has lower case, no punctuation, no copyright lines and
one spelling for words that licences write in several ways.  Two copies of a
licence that differ only there have one digest, so recognition is a hash join
with the digests of known licences.  The whole text is looked up, and so is each of its lines, which
finds the one-line notice that a longer document carries.  Licences that disclaim a warranty, and the
Lesser GPL, are also searched for within the text, however its lines are wrapped and whatever stands around them.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, and the one that stands for both.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "organisations": "organizations", "authorisation": "authorization",
    "authorised": "authorized", "acknowledgement": "acknowledgment", "merchantibility": "merchantability",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "copyright owners": "copyright holders",
    "favour": "favor", "honour": "honor", "judgement": "judgment", "per cent": "percent", "sub license": "sublicense",
    "https": "http",
}
#: Passages that differ between copies of one licence, in canonical form, and what stands for each.
FILLED_IN = {
    r" (?:51 franklin|59 temple|675 mass) [\p{L}\p{N} ]{1,80}? usa ": " ",
    r" neither the names? of .{1,120}? nor the names of (?:its |the |any |other )*contributors ":
        " neither the name of the copyright holder nor the names of its contributors ",
    r" software is provided by .{1,120}? as is ": " software is provided by the copyright holders and contributors as is ",
    r" as is and .{1,120}? disclaims? all ": " as is and the author disclaims all ",
    r" in no event shall .{1,120}? be liable ": " in no event shall the copyright holder or contributors be liable ",
    r" (?:[1-4a-d] )(redistributions |neither the name )": " $1",
}
#: Titles that files put above the short licences.
TITLES = {"MIT": "The MIT Expat License (MIT)", "ISC": "The ISC License (ISC)", "0BSD": "The BSD Zero Clause License (0BSD)",
          "BSD-2-Clause": "The BSD 2-Clause \"Simplified\" or \"FreeBSD\" License (BSD-2-Clause)"}
#: Every licence that is searched for within texts has one of these.
DISCLAIMER = r"(?i)warrant|lesser\s+general"
#: Lines that name a holder or reserve rights differ between copies of one licence.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright|©)[^\n]*(?:\d{4}|yyyy)[^\n]*$|^[^\p{L}\n]*copyright *(?:\(c\)|©)[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"


def full_texts() -> dict[str, tuple[str, str, str]]:
    """Title, terms and closing advice of each licence that has a file of its own, by name."""
    found = {}
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        title, terms, advice = file.read_text(encoding="utf-8").split("\n%%%%\n")
        found[file.name.removesuffix(".txt")] = (title, terms, advice)
    return found


def known_licences() -> list[tuple[str, str]]:
    """``(name, text)`` of the licence texts, without titles, and notices that come with this module."""
    found = [(name, terms) for name, (_, terms, _) in full_texts().items()]
    for block in files(__package__).joinpath("licences.txt").read_text(encoding="utf-8").split("\n["):
        name, _, text = block.lstrip("[").partition("]\n")
        found.append((name, text))
    return found


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits between single blanks; lines stay apart."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _plain(text: Column) -> Column:
    """The words of a text without its copyright lines."""
    return _words(F.when(text.rlike("(?i)copyright|©|rights reserved"), F.regexp_replace(text, COPYRIGHT_LINE, "")).otherwise(text))


def _one_spelling(words: Column) -> Column:
    padded = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    for spelling, stands in SPELLINGS.items():
        padded = F.replace(padded, F.lit(f" {spelling} "), F.lit(f" {stands} "))
    for pattern, stands in FILLED_IN.items():
        padded = F.regexp_replace(padded, pattern, stands)
    return F.trim(padded)


def _joined(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\s+", " "))


def canonical(text: Column) -> Column:
    """The canonical form of a whole text."""
    return _one_spelling(_joined(_plain(text)))


def licence_digests(spark: SparkSession, licences: list[tuple[str, str]]) -> DataFrame:
    """``(digest, licence, form)`` of each known text, once per digest."""
    rows = spark.createDataFrame(licences, "licence string, text string").withColumn("form", canonical(F.col("text")))
    return (rows.where("form <> ''").groupBy(F.sha2("form", 256).alias("digest"))
            .agg(F.min("licence").alias("licence"), F.first("form").alias("form")))


def _first_words(forms: list[str]) -> list[str]:
    """Every word that a text with one of these canonical forms can begin with."""
    first = {form.split(" ")[0] for form in forms}
    return sorted(first | {spelling.split(" ")[0] for spelling, stands in SPELLINGS.items() if stands.split(" ")[0] in first})


def _passages(documents: DataFrame, known: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(doc_id, licence, entire)`` of every longer licence that a text holds somewhere.

    The advice that closes a licence quotes the notice of another one and is not searched.
    Only a title, copyright lines and that advice may surround a licence that is the entire text.
    """
    texts = full_texts()
    around = documents.sparkSession.createDataFrame(
        [(name, title) for name, title in (TITLES | {n: f"{t} END OF TERMS AND CONDITIONS" for n, (t, _, _) in texts.items()}).items()], "licence string, title string")
    sought = (known.where(F.col("form").rlike(DISCLAIMER)).join(F.broadcast(around), "licence", "left")
              .select("licence", F.concat(F.lit(" "), "form", F.lit(" ")).alias("form"),
                      F.split(canonical(F.coalesce("title", F.lit(""))), " ").alias("title")))
    advice = [r.form for r in documents.sparkSession.createDataFrame([(a,) for _, _, a in texts.values() if a.strip()], "text string")
              .select(_one_spelling(_joined(_words(F.col("text")))).alias("form"), canonical(F.col("text")).alias("bare")).distinct()
              .select(F.explode(F.array("form", "bare")).alias("form")).distinct().collect()]  # two per licence at most

    def searched(words: Column) -> Column:
        found = F.concat(F.lit(" "), _one_spelling(_joined(words)), F.lit(" "))
        for form in sorted(advice, key=len, reverse=True):
            found = F.replace(found, F.lit(f" {form} "), F.lit(" "))
        return found

    text = F.col("text")
    rows = (documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .where(text.rlike(DISCLAIMER)).withColumn("words", searched(_words(text))))
    rest = F.filter(F.split(F.replace(searched(_plain(text)), F.col("form"), F.lit(" ")), " "), lambda word: word != "")
    return (rows.join(F.broadcast(sought), F.contains("words", "form"))
            .select("doc_id", "licence", (F.size(F.array_except(rest, "title")) == 0).alias("entire")))


def scan(documents: DataFrame, licences: list[tuple[str, str]] | None = None,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, licence, entire_text, n_lines)``: a row per document and licence found in it.

    ``entire_text`` tells that the document is the licence and nothing else,
    ``n_lines`` how many of its lines are; it is 0 for a licence wrapped over several
    lines.  A title, copyright lines and closing advice may surround an entire text.  Documents without a known licence, null
    and empty texts return no row.  Rows that repeat an id count as one document.
    """
    known = licence_digests(documents.sparkSession, known_licences() if licences is None else licences)
    forms = [r.form for r in known.collect()]  # one row per known licence
    longest, first_words = 2 * max(map(len, forms), default=0), _first_words(forms)  # no spelling is twice as long as what stands for it

    def hopeful(words: Column) -> Column:
        return F.length(words).between(1, longest) & F.substring_index(words, " ", 1).isin(first_words)

    def units(plain: Column) -> Column:
        lines = F.transform(F.filter(F.transform(F.split(plain, "\n"), F.trim), hopeful),
                            lambda line: F.struct(line.alias("words"), F.lit(False).alias("entire")))
        begins = F.regexp_extract(plain, r"^\s*(\S*)", 1).isin(first_words)
        whole = F.filter(F.array(F.when(begins & (F.length(plain) <= 2 * longest), _joined(plain))), hopeful)
        return F.concat(F.transform(whole, lambda text: F.struct(text.alias("words"), F.lit(True).alias("entire"))), lines)

    once = F.transform(F.array(_plain(F.col(text_column))), units)[0]  # the text is rewritten once, not per use
    rows = (documents.select(F.col(id_column).alias("doc_id"), F.explode_outer(once).alias("unit")).where("unit IS NOT NULL")
            .select("doc_id", "unit.entire", F.sha2(_one_spelling(F.col("unit.words")), 256).alias("digest")))
    looked_up = rows.join(F.broadcast(known.drop("form")), "digest").select("doc_id", "licence", "entire", (~F.col("entire")).alias("line"))
    held = _passages(documents, known, id_column, text_column).withColumn("line", F.lit(False))
    return (looked_up.unionByName(held).groupBy("doc_id", "licence")
            .agg(F.max("entire").alias("entire_text"), F.count_if("line").alias("n_lines")))
