"""Recognise licence texts and notices by the digest of their normalised text."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
SAME_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "noninfringement": "non infringement",
    "sub licence": "sublicense",
    "sub license": "sublicense",
    "v2 0": "version 2 0",
    "v3": "version 3",
    "https": "http",
}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

#: Short licences and the notices that refer to one.  The longer licences are files in
#: ``licence_texts``, each named after its licence.
KNOWN = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. """
        + _WARRANTY,
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
]


#: Lines that differ between copies of one licence, and the marks of lists.
_OWN_LINES = (
    r"(?m)^\W*(copyright\b.*(\(c\)|©|\d{4}|yyyy).*|all rights reserved\W*"
    r"|(the )?((new|modified|simplified) )?(mit|isc|bsd([ -][23][ -]clause)?( \W?(new|revised|simplified)\W{1,3})?) licen[cs]e( \(mit\))?\W*)$"
    r"|^\W*(\d{1,2}|[a-z])[.)](?=\s)"
)
#: Where a licence names its holder.
_HOLDER = r" (neither the names? of|software is provided by|in no event shall) .{1,200}? (nor the names? of|as is|be liable) "

_END_OF_TERMS = re.compile(r"\bEND OF TERMS AND CONDITIONS\b")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licences and notices known here.  What follows the terms
    of a licence, such as advice on its use, is often left out, so such a licence is also
    known without it."""
    known = list(KNOWN)
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text, name = file.read_text("utf-8"), file.name.removesuffix(".txt")
        known.append((name, text))
        if end := _END_OF_TERMS.search(text):
            known += [(name, text[: end.start()]), (name, text[: end.end()])]
    return spark.createDataFrame(known, "licence string, text string")


def normalised(text: Column) -> Column:
    """Lower-case words without copyright lines, licence titles, list marks and names of
    holders, in one spelling."""
    text = F.regexp_replace(F.lower(text), _OWN_LINES, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for word, same in SAME_WORDS.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {same} "))
    return F.trim(F.regexp_replace(text, _HOLDER, " $1 $2 "))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Documents that are a known licence text as a whole, or have a line that is one.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id,
    licence, line`` with the 0-based line, or null for a whole text of several
    lines.  Null and empty texts match nothing; a notice given twice is two rows.
    ``known`` (``licence``, ``text``) replaces the texts of ``known_licences``.
    """
    known = (
        (known_licences(docs.sparkSession) if known is None else known)
        .select("licence", normalised(F.col("text")).alias("text"))
        .where("text <> ''")
        .select("licence", F.sha2("text", 256).alias("digest"))
        .distinct()
    )
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    whole = docs.where(F.contains("text", F.lit("\n"))).select("doc_id", F.lit(None).cast("int").alias("line"), "text")
    return (
        lines.union(whole)
        .select("doc_id", "line", F.sha2(normalised(F.col("text")), 256).alias("digest"))
        .join(F.broadcast(known), "digest")
        .select("doc_id", "licence", "line")
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in, or given as, the documents of a folder."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
