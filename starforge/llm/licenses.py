"""Recognise licence texts by digests of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings don't matter to what a
licence says. Texts are brought to a canonical form without them, and whole texts are looked
up among the digests of known licences. Single lines are looked up in the same way, which finds
the notices that documents carry.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.tables import read_parquet

_PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
    "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Licence texts and notices by SPDX identifier, without titles and copyright lines.
KNOWN_LICENSES = (
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    )),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("0BSD", f"{_PERMISSION}. {_ISC_DISCLAIMER}"),
    ("ISC", (
        f"{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies. "
        f"{_ISC_DISCLAIMER}"
    )),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", (
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written permission. "
        f"{_BSD_DISCLAIMER}"
    )),
    ("Apache-2.0", (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    )),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
)

# Titles that short licences are given above their text.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD 0-Clause License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "BSD-2-Clause": (
        "BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License",
        'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
        'BSD 3-Clause "New" or "Revised" License', "Modified BSD License", "BSD License", "The BSD License",
    ),
}
# Ends the terms of long licences; advice on applying them follows, which many copies leave out.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Spellings that mean the same in a licence, in canonical form.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
    ("and or", "or"),
)

_COPYRIGHT_LINE = r"^\W*(copyright\W*(\(c\)|©|\d{4}|<|\[)|\(c\)\W*\d{4}|©|all rights reserved\W*$)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty and copyright lines."""
    lines = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\r\n?|\n", -1), lambda x: ~x.rlike(_COPYRIGHT_LINE))
    return F.filter(F.transform(lines, _canonical), lambda line: line != "")


def _canonical(line: Column) -> Column:
    return F.btrim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))


def canonical_digest(lines: Column) -> Column:
    """The digest of canonical lines as one text; line breaks don't matter."""
    joined = F.array_join(lines, " ")
    for spelling, usual in EQUIVALENT_SPELLINGS:
        joined = F.replace(joined, F.lit(spelling), F.lit(usual))
    return F.sha2(joined, 256)


def license_texts() -> Iterator[tuple[str, str]]:
    """All known texts by SPDX identifier, with and without their titles and closing advice."""
    for name, text in KNOWN_LICENSES:
        # Conditions are numbered or have bullets, which the canonical form drops.
        bulleted = text.replace(" 1. ", " ").replace(" 2. ", " ").replace(" 3. ", " ")
        for form in {text, bulleted}:
            yield name, form
            yield from ((name, f"{title}\n{form}") for title in TITLES.get(name, ()))
    for file in files(__package__).joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8").strip()
        terms, end, _ = text.partition(_END_OF_TERMS)
        for form in {text, terms + end, terms}:
            lines = form.split("\n")
            title_lines = next(i for i, line in enumerate(lines) if not line.strip())
            yield from ((name, "\n".join(lines[i:])) for i in range(title_lines + 1))


def known_digests(spark: SparkSession) -> DataFrame:
    """A table of (digest, license_id), one row per known text."""
    table = spark.createDataFrame(list(license_texts()), "license_id string, text string")
    return table.select(canonical_digest(canonical_lines(F.col("text"))).alias("digest"), "license_id").distinct()


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Return (doc_id, digest, license_id, notices), one row per document.

    ``license_id`` names the licence that the whole text is, else NULL. ``notices`` lists the
    licences that single lines name, in order, without repeats. ``known`` has one row per known
    licence text, which bounds its size. NULL and empty texts match nothing.
    """
    entries = known.agg(F.map_from_entries(F.collect_list(F.struct("digest", "license_id"))).alias("_notices"))
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))

    def noticed(lines: Column) -> Column:
        found = F.transform(lines, lambda line: F.element_at("_notices", canonical_digest(F.array(line))))
        return F.array_sort(F.array_distinct(F.filter(found, lambda x: x.isNotNull())))

    scanned = lines.crossJoin(F.broadcast(entries)).select(
        "doc_id", canonical_digest(F.col("lines")).alias("digest"), noticed(F.col("lines")).alias("notices")
    )
    return scanned.join(F.broadcast(known), "digest", "left").select("doc_id", "digest", "license_id", "notices")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and notices of every document."""
    return scan_licenses(read_parquet(spark, f"{folder}/documents.parquet"), known_digests(spark))
