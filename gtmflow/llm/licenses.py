"""Licence notices and licence texts in documents, by the Dice coefficient of word bigrams.

The normalised text (lower case, words of letters and digits) is compared with the templates in
stretches that may start at any word and run across lines. Only places where enough of a
template's bigrams lie close together can reach the threshold, and only there are stretches cut
out and compared. Everything is built from SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS
IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

# Identifier and wording of common licence notices and texts. The longest texts are known by
# their titles and by the notice that they ask for.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Proprietary", "All rights reserved."),
    ("MIT", MIT),
    ("ISC", ISC),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
    ("GPL-2.0", GNU.format("General Public", "2")),
    ("GPL-3.0", GNU.format("General Public", "3")),
    ("LGPL-2.1", GNU.format("Lesser General Public", "2.1")),
    ("LGPL-3.0", GNU.format("Lesser General Public", "3")),
    ("AGPL-3.0", GNU.format("Affero General Public", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
SEPARATOR = r"[^\p{L}\p{N}\n]+"


def bigrams(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def find_licenses(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str]] = NOTICES, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: the id, ``notices`` and ``license``.

    notices lists the stretches that resemble a template with a Dice coefficient of at least
    ``percent`` / 100: the number of the line where it starts, from 1, the template's licence and
    the coefficient. A stretch starts at a bigram of the template and is at most as long as the
    template, or ends with its line. Of stretches that overlap, the one with the highest product
    of coefficient and shared bigrams is listed (ties: the earlier, then the first template), so
    that a whole licence outweighs a phrase inside it. license is that of the highest product of
    all. A text without such a stretch, an empty or a null text gives an empty list and null.
    Repeated rows and null ids are scanned like any other; other columns are not looked at."""
    lists = [bigrams(text) for _, text in notices]
    # Two sets of n and m bigrams share at most min(n, m): size bounds for stretches and hits.
    templates = F.array(*[
        F.struct(
            F.lit(i).alias("number"), F.lit(name).alias("license"), F.lit(len(x)).alias("size"), F.lit(len(x) * (200 - percent) // percent).alias("most"),
            F.lit(-(-len(set(x)) * percent // (200 - percent))).alias("least"), F.array(*map(F.lit, sorted(set(x)))).alias("pairs"),
        ) for i, ((name, _), x) in enumerate(zip(notices, lists, strict=True))
    ])
    rows = docs.select(F.col(id_col).alias("id"), F.lower(F.regexp_replace(F.coalesce(text_col, F.lit("")), SEPARATOR, " ")).alias("text"))
    rows = rows.withColumn("words", F.split(F.btrim("text", F.lit(" \n")), "[ \n]+"))

    def pair(i):
        return F.concat(F.get("words", i), F.lit(" "), F.get("words", i + 1))

    known = sorted({p for x in lists for p in x})
    rows = rows.withColumn("hits", F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: pair(i).isin(known)))
    rows = rows.withColumn("hits", F.transform("hits", lambda i: F.struct(i.alias("at"), pair(i).alias("pair"))))
    rows = rows.withColumn("near", F.filter(templates, lambda t: (F.size("hits") >= t["least"]) & (
        F.size(F.array_intersect(F.col("hits")["pair"], t["pairs"])) >= t["least"]
    )))
    rows = rows.withColumn("near", F.transform("near", lambda t: F.struct(
        *[t[c].alias(c) for c in ("number", "size", "most", "least")],
        F.filter("hits", lambda h: F.array_contains(t["pairs"], h["pair"]))["at"].alias("places"),
    )))
    # The line of every word, where it is needed.
    rows = rows.withColumn("lines", F.when(F.size("near") > 0, F.expr(
        "flatten(transform(split(text, '\\n'), (x, i) -> array_repeat(i + 1, size(filter(split(x, ' '), w -> w != '')))))"
    )))
    rows = rows.withColumn("cuts", F.expr("""
        flatten(flatten(transform(near, t -> transform(
            filter(transform(t.places, (p, j) -> struct(p AS at, j AS j)), p -> get(t.places, p.j + t.least - 1) < p.at + t.most),
            p -> transform(
                array_distinct(array(
                    array_max(filter(slice(t.places, p.j + 1, t.size), q -> q < p.at + t.size)) - p.at + 1,
                    size(filter(slice(lines, p.at + 1, t.most + 1), x -> x = get(lines, p.at))) - 1
                )),
                n -> struct(t.number AS number, p.at AS at, n AS n)
            )
        ))))"""))
    rows = rows.withColumn("cuts", F.expr("""
        transform(filter(cuts, x -> x.n > 0), x -> struct(x.number, x.at, x.n, array_distinct(
            transform(slice(words, x.at + 1, x.n), (w, k) -> concat(w, ' ', get(words, x.at + k + 1)))) AS pairs))"""))

    def compared(x):
        template = F.get(templates, x["number"])
        shared = F.size(F.array_intersect(x["pairs"], template["pairs"]))
        dice = 2 * shared / (F.size(x["pairs"]) + F.size(template["pairs"]))
        return F.struct(
            (-dice * shared).alias("rank"), x["at"].alias("at"), x["number"].alias("number"), (x["at"] + x["n"]).alias("last"),
            F.get("lines", x["at"]).alias("line"), template["license"].alias("license"), dice.alias("dice"),
        )

    rows = rows.withColumn("found", F.array_sort(F.filter(F.transform("cuts", compared), lambda x: x["dice"] >= percent / 100)))
    # Best first, each is taken unless it shares a word with one taken before.
    rows = rows.withColumn("found", F.expr(
        "aggregate(found, slice(found, 1, 0), (a, x) -> CASE WHEN exists(a, y -> x.at <= y.last AND y.at <= x.last) THEN a ELSE concat(a, array(x)) END)"
    ))
    listed = F.expr("transform(array_sort(transform(found, x -> struct(x.at, x))), y -> struct(y.x.line AS line, y.x.license AS license, y.x.dice AS dice))")
    # Generated rather than projected, so that later filters do not scan the texts again.
    rows = rows.select("id", F.inline(F.array(F.struct(listed.alias("notices"), F.get("found", F.lit(0))["license"].alias("license")))))
    return rows.select(F.col("id").alias(id_col), "notices", "license")
