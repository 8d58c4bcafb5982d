"""Looking up whole texts among known licences by canonical digests.

Texts are normalised so that harmless differences vanish: letter case,
punctuation, white space, copyright lines and equivalent spellings.  The
digest of the whole normalised text is then joined with those of the known
licences.  Each line is looked up in the same way among the one-line notices
that name a licence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What is left out of canonical texts: punctuation and white space, and the parts by which equivalent spellings differ
#: (favour and favor, copyright owner and copyright holders, http and https).
_LEFT_OUT = r"[^\p{L}\p{N}]+|(?<=o)u(?=r)|(?<=http)s|(?:holder|owner)s?"
#: What follows the word copyright where a sentence of a licence is wrapped before it, also the end of the line.
_SENTENCE = (r"[^\p{L}\n]*(?:$|(?:also|and|are|as|by|disclaimers?|doctrines|for|holders?|if|in|interests?|is|laws?|licen[sc]es?|like|line|notices?|"
             r"on|or|owners?|ownership|patents?|permissions?|rights?|statements?|the software|those|to|treaty)(?!\p{L}))")
#: Lines of a copyright statement, with a year or only with a sign or name.
_COPYRIGHT = (r"(?m)^[^\p{L}\n]*(?:(?:copyright(?![^\p{L}\n]*treaty)|©|\(c\))[^\n]*[0-9]{4}[^\n]*|"
              rf"(?:©|(?:\(c\)[^\p{{L}}\n]*)?copyright(?!\p{{L}}|{_SENTENCE}))[^\n]*|all rights reserved\W*)$")

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Wordings that differ between editions of the same licence.
_EDITIONS = [
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
    ("www.gnu.org/licenses/why-not-lgpl.html", "www.gnu.org/philosophy/why-not-lgpl.html"),
]


def _shipped_texts() -> Iterator[tuple[str, str]]:
    """The texts in ``licence_texts``, in each edition, with and without what follows the terms."""
    for file in sorted((resources.files("txnrisk.llm") / "licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        for edition in {text, *(text.replace(new, old) for new, old in _EDITIONS)}:
            terms, end, _ = edition.partition("END OF TERMS AND CONDITIONS")
            for whole in {edition, terms + end, terms}:
                yield file.name.removesuffix(".txt"), whole


#: Whole licence texts by SPDX identifier; copyright lines don't count.
LICENCES = [
    ("MIT", _MIT_GRANT), ("MIT", f"MIT License\n\n{_MIT_GRANT}"), ("MIT", f"The MIT License (MIT)\n\n{_MIT_GRANT}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_WARRANTY}"),
    ("ISC", f"ISC License\n\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
            f"{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"), ("0BSD", f"BSD Zero Clause License\n\n{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_TERMS}\n\n{_BSD_WARRANTY}"), ("BSD-2-Clause", f"BSD 2-Clause License\n\n{_BSD_TERMS}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_TERMS}\n\n{_BSD_THIRD}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n\n{_BSD_TERMS}\n\n{_BSD_THIRD}\n\n{_BSD_WARRANTY}"),
    *_shipped_texts(),
]
#: One-line notices that put a work under a licence.
NOTICES = [(name, start + title) for name, titles in {
    "MIT": ["the MIT License"], "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"], "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"], "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-3-Clause": ["the BSD 3-Clause License"], "CC0-1.0": ["CC0 1.0"], "CC-BY-4.0": ["CC BY 4.0"], "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"], "CC-BY-ND-4.0": ["CC BY-ND 4.0"], "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
}.items() for title in titles for start in ("Licensed under ", "Released under ", "This work is licensed under ",
                                            "This software is licensed under ")]


def canonical(text: Column) -> Column:
    """The small letters and digits of the text without copyright lines; c, s and z count as equal (licence, authorise)."""
    return F.translate(F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, " "), _LEFT_OUT, ""), "cz", "ss")


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """Digests of known texts with their licences."""
    return spark.createDataFrame(texts, "licence string, text string").select("licence", digest(F.col("text")).alias("digest")).distinct()


def _telling_words(notices: list[str]) -> str:
    """A pattern of few and long words, one of which each notice holds; c, s and z count as equal in it."""
    left, chosen = [set(re.findall(r"[^\W_]+", notice.lower())) for notice in notices], []
    while left := [words for words in left if words and not words & set(chosen)]:
        times = Counter(word for words in left for word in words)
        chosen.append(max(times, key=lambda word: (times[word] * len(word), word)))
    return "(?i)" + "|".join(re.sub("[csz]", "[csz]", word) for word in chosen)


def licence_scan(docs: DataFrame, licences: list[tuple[str, str]] | None = None, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Name the licence that a text is, and those that its lines declare.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    for every row, repeated ones too, ``doc_id``, ``digest`` (of the whole
    canonical text; null texts count as empty), ``licence`` (null if the text
    is no known licence) and ``notices`` (the licences named by lines that
    are known notices, sorted, without repeats; empty if there are none).
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    known = known_digests(spark, licences or LICENCES).withColumnRenamed("digest", "known")
    named = {r["digest"]: r["licence"] for r in known_digests(spark, notices or NOTICES).collect()}  # as many as there are notices
    # Most lines hold no telling word of any notice and need no digest.
    telling = _telling_words([notice for _, notice in notices or NOTICES])
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(telling))
    found = F.transform(lines, lambda line: F.element_at(F.create_map(*(F.lit(x) for pair in named.items() for x in pair)), digest(line)))
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(text).alias("digest"),
                          F.array_sort(F.array_distinct(F.filter(found, lambda x: x.isNotNull()))).alias("notices"))
    return (scanned.join(F.broadcast(known), F.col("digest") == F.col("known"), "left")  # a row for each known licence text
            .select("doc_id", "digest", "licence", "notices"))
