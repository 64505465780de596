"""Finding known licence texts by the digest of their canonical form.

Two copies of a licence rarely agree to the letter: case, line breaks, quotes
and the copyright statement differ. The canonical form drops these differences, so
one hash join finds every copy. Whole documents are looked up, and each of
their lines, since short notices stand on a line of their own.
"""

from __future__ import annotations

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.tables import read_table

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# Short licence texts and common one-line notices, by SPDX identifier. Long texts are files in ``license_texts``.
KNOWN_TEXTS = [
    ("MIT", _MIT_TERMS),
    ("MIT", "MIT License " + _MIT_TERMS),
    ("MIT", "The MIT License (MIT) " + _MIT_TERMS),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. "
            + _ISC_DISCLAIMER),
    ("ISC", f"ISC License {_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in "
            f"all copies. {_ISC_DISCLAIMER}"),
    ("0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-2-Clause", "BSD 2-Clause License " + _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "BSD 3-Clause License " + _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    *((name, f"{opening} {title}") for opening in
      ("Released under the", "Licensed under the", "Distributed under the", "This work is licensed under the",
       "This project is licensed under the", "This software is licensed under the")
      for name, title in (
          ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
          ("BSD-3-Clause", "BSD 3-Clause License"), ("Apache-2.0", "Apache License, Version 2.0"),
          ("MPL-2.0", "Mozilla Public License, version 2.0"), ("GPL-2.0", "GNU General Public License, version 2"),
          ("GPL-3.0", "GNU General Public License, version 3"),
          ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
          ("AGPL-3.0", "GNU Affero General Public License, version 3"))),
    *((f"CC-{terms}-4.0", f"{opening} CC {terms} 4.0") for opening in
      ("Released under", "Licensed under", "This work is licensed under")
      for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")),
]

# Long texts are also found without what follows this line: advice on how to apply them.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Spellings that mean the same, after lower case and without punctuation.
SPELLINGS = [("https ", "http "), ("licence", "license"), ("sub license", "sublicense"),
             ("non infringement", "noninfringement"), ("merchantibility", "merchantability"), (" and or ", " or ")]


# A copyright statement: the word with a sign, a year or a blank to fill in, or with a name in capitals.
_STATEMENT = (r"(?:\bportions\s+)?(?:(?:\(c\)|©)\s*)?\bcopyright\b[\s:,]*(?:\(c\)|©|[0-9]{4}|[\[<{](?:yyyy|year))"
              r"|(?:\(c\)|©)\s*[0-9]{4}"
              r"|(?-i:\bCopyright\s+(?:by\s+)?(?!Licen[sc]e|Notice|Holder|Owner|Law|Act\b|And\b)\p{Lu})")
# What may follow a statement on its line: the opening of a licence or notice, or a new sentence.
_OPENING = (r"\b(?:permission\s+(?:is\s+hereby|to\s+use)|redistribution\s+and\s+use|everyone\s+is\s+permitted"
            r"|all\s+rights\s+reserved|(?:this\s+\w+\s+is\s+)?(?:licensed|released|distributed)\s+under)\b")
_SENTENCE = r"(?<=[\p{L}\p{N})>]{2}\.)(?<!\b(?:jr|sr|dr|st|mr|ms)\.)\s+(?-i:\p{Lu})"
COPYRIGHT = rf"(?i)(?:{_STATEMENT})[^\r\n]*?(?={_OPENING}|{_SENTENCE}|[\r\n]|\z)|\ball\s+rights\s+reserved\b"


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright statements, in
    one spelling. Null stays null."""
    # Few texts need the slower patterns; a plain search tells which.
    lower = F.lower(text)
    stated = lower.contains("copyright") | lower.contains("©") | lower.contains("(c)") | lower.contains("reserved")
    text = F.when(stated, F.regexp_replace(text, COPYRIGHT, " ")).otherwise(text)
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for written, meant in SPELLINGS:
        text = F.replace(text, F.lit(written), F.lit(meant))
    # The publisher of the GNU licences has moved; copies give any of its addresses.
    address = "(?:51 franklin|59 temple|675 mass) [a-z0-9 ]{0,60}?usa"
    return F.when(lower.contains("usa"), F.regexp_replace(text, address, "gnu address")).otherwise(text)


def known_texts(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of all texts that come with this module."""
    known = list(KNOWN_TEXTS)
    for file in resources.files("cellwatch.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        known += [(name, text), (name, terms + end)]
    names, texts = zip(*known)
    return spark.createDataFrame(pa.table({"license": names, "text": texts}))


def known_digests(known: DataFrame) -> DataFrame:
    """Digest and licence of each text of ``known``, with its line breaks and
    without them, since a copyright statement may end with its line. Texts
    without words are left out."""
    forms = F.explode(F.array("text", F.regexp_replace("text", r"\s+", " "))).alias("text")
    return (known.select("license", forms).select("license", canonical(F.col("text")).alias("text")).where("text != ''")
            .groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license")))


def scan_licenses(documents: DataFrame, further: DataFrame | None = None) -> DataFrame:
    """One row per document and licence found in it.

    ``whole_text`` tells that the document is the licence and nothing else;
    ``n_lines`` counts the lines that are a notice of it. Documents without a
    known licence, and null texts, have no row. Repeated rows of a document
    count together. Only ``doc_id`` and ``text`` are read.

    ``further`` is a table of texts to find besides those of
    :func:`known_texts`, with columns ``license`` and ``text``.
    """
    parts = documents.select("doc_id", F.posexplode(F.concat(F.array("text"), F.split("text", "\r?\n"))))
    digests = parts.select("doc_id", (F.col("pos") == 0).alias("whole"),
                           F.sha2(canonical(F.col("col")), 256).alias("digest"))
    known = known_texts(documents.sparkSession)
    known = (F.broadcast(known_digests(known)) if further is None
             else known_digests(known.unionByName(further.select("license", "text"))))
    return (digests.join(known, "digest").groupBy("doc_id", "license")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
