"""Licence scans by canonical digest.

Texts are brought to one form (case, punctuation, titles, copyright
lines and spellings don't matter), and the digest of the whole form is looked up among
those of known licences and notices.
"""

from __future__ import annotations

import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices and short licences, by SPDX identifier.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
            "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
            "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
            "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
            "IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
            "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
            "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
            "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
            "USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
             "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
             "following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you "
             "wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
             "would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not "
             "be misrepresented as being the original software. 3. This notice may not be removed or altered from any source "
             "distribution."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                  "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
                  "purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the "
                  "author or authors of this software dedicate any and all copyright interest in the software to the public "
                  "domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and "
                  "successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and "
                  "future rights to this software under copyright law. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
                  "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
                  "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
                  "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
                  "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to "
                  "<https://unlicense.org>"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

#: The notice above source files under a GNU licence, for each name, version and kind of work.
GNU_NOTICE = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
              "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
              "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
              "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")
GNU_LICENSES = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
                ("AGPL-3.0", "Affero General Public License", "3")]


def full_texts() -> list[tuple[str, str]]:
    """The licences in ``license_texts``, also without the appendix on how to
    apply them and, for the short ones, without numbers before the conditions."""
    found = []
    for file in sorted(files("rivulet.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(name, text), (name, terms + end), (name, terms)] if end else [(name, text)]
        if name.startswith("BSD"):
            found.append((name, re.sub(r"(?m)^\d\. ", "", text)))
    return found


KNOWN_TEXTS += full_texts()
KNOWN_TEXTS += [(license, GNU_NOTICE.format(name=name, version=version, work=work))
                for license, name, version in GNU_LICENSES for work in ("program", "library", "software")]
#: Lines that name a holder or a year, not those of a wrapped sentence about copyright.
COPYRIGHT_LINE = (r"(?im)^[ \t#*/;-]*+(copyright\b(?![ \t]+(notices?|holders?|owners?|laws?|licen[cs]es?|licensed|statements?|interests?|disclaimers?|"
                  r"treaty|permission|and|or|in|on|to|the software|is|of|for|by|as|can|will|doctrines?|status|resulting|rights?)\b)(?=[ \t]*[^\s.,;])|"
                  r"\(c\)(?![ \t]+(you|under)\b)|©|all rights reserved)[^\n]*$")
#: Titles above texts that don't hold one themselves.
TITLE_LINE = (r"(?im)^[ \t#*/;-]*+(the )?(mit|isc|((new|modified|revised|simplified) )?bsd|(bsd )?[23][- ]clause( bsd)?) licen[cs]e"
              r"( \((mit|isc|mit/x11)\))?:?[ \t\r]*$")
#: Spellings that mean the same.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("non infringement", "noninfringement"), ("https", "http"), ("merchantibility", "merchantability")]


#: So many words at the start of a block tell which licences it may begin.
START_WORDS = 3


def _words(text: Column) -> Column:
    """Lower-case words, one space between, without copyright lines and titles."""
    kept = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, " "), TITLE_LINE, " ")
    return F.trim(F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " "))


def _spelled(words: Column) -> Column:
    for spelling, common in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(common))
    return words


def canonical(text: Column) -> Column:
    """The form of a text in which equal licences are equal."""
    return _spelled(_words(text))


def _beginnings(forms: list[str]) -> Column:
    """A map from the first words of the known ``forms`` to their lengths in
    characters and words."""
    lengths: dict[str, set[tuple[int, int]]] = {}
    for form in forms:
        words = form.split(" ")
        lengths.setdefault(" ".join(words[:START_WORDS]), set()).add((len(form), len(words)))
    entries = [(F.lit(start), F.array(*[F.struct(F.lit(c).alias("chars"), F.lit(w).alias("words")) for c, w in sorted(found)]))
               for start, found in sorted(lengths.items())]
    return F.create_map(*[column for entry in entries for column in entry])


def licensed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(id, license, scope)``: the known licences that stand in ``docs`` as a
    ``text`` of their own, as a ``line`` of one or as a ``block``: whole paragraphs
    in a row, however wrapped or commented out. Empty, copyright and title lines
    part paragraphs.

    Each licence is listed once for each id and scope. Null texts, and texts
    of which nothing is left in canonical form, have none; a text of one line
    counts as all three. ``known`` pairs names with texts in any spelling.
    """
    names, texts = zip(*(KNOWN_TEXTS if known is None else known))
    listed = docs.sparkSession.createDataFrame(pa.table({"license": list(names), "text": list(texts)}))
    forms = [tuple(r) for r in listed.select("license", canonical(F.col("text")).alias("form")).where("form <> ''").distinct().collect()]
    digests = docs.sparkSession.createDataFrame(forms, "license string, form string").select("license", F.sha2("form", 256).alias("digest"))
    beginnings = _beginnings([form for _, form in forms]) if forms else None

    def unit(scope: str, form: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), F.sha2(form, 256).alias("digest"))

    def from_block(blocks: Column, at: Column, length: Column) -> Column:
        """The known length from a block on, null unless a block ends there."""
        rest = F.array_join(F.slice(blocks, at + 1, length["words"]), "\n")
        after = F.substring(rest, length["chars"] + 1, F.lit(1))
        return F.when(after.isin("", "\n"), F.translate(F.substring(rest, F.lit(1), length["chars"]), "\n", " "))

    def block_units(blocks: Column) -> Column:
        def begun(block: Column, at: Column) -> Column:
            lengths = F.coalesce(F.try_element_at(beginnings, F.substring_index(block, " ", START_WORDS)), F.array())
            return F.transform(lengths, lambda length: unit("block", from_block(blocks, at, length)))
        return F.flatten(F.transform(blocks, begun))

    def units(lines: Column) -> Column:
        """Digests of the text, its lines and blocks, from the words of each line."""
        whole = _spelled(F.array_join(F.filter(lines, lambda line: line != ""), " "))
        paragraphs = F.filter(F.split(F.array_join(lines, "\n"), r"\n\n+"), lambda p: F.trim(F.translate(p, "\n", " ")) != "")
        blocks = F.transform(paragraphs, lambda p: _spelled(F.trim(F.translate(p, "\n", " "))))
        return F.concat(F.array(unit("text", whole)), F.transform(F.array_distinct(lines), lambda line: unit("line", _spelled(line))),
                        F.flatten(F.transform(F.array(blocks), block_units)))

    text = F.col(text_column)
    if beginnings is None:
        return docs.select(F.col(id_column).alias("id"), F.lit("").alias("license"), F.lit("").alias("scope")).where(F.lit(False))
    # One-element arrays bind what is used several times, so that it is made once for each text.
    lines = F.transform(F.split(text, "\n"), _words)
    found = docs.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.inline(F.flatten(F.transform(F.array(lines), units))))
    return found.join(F.broadcast(digests), "digest").select("id", "license", "scope").distinct()
