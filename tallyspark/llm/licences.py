"""Find licence notices and licence texts in documents, using built-in Spark expressions only.

Texts are normalised (lower case, only letters and digits) and compared with licence templates by
the Dice coefficient of their word bigrams. Every line, every paragraph and the whole text of a
document is compared, and so are runs of a template's length, laid wherever a document has one of
the template's telling words: they find notices that share a line or paragraph with other words.
Documents without any telling word are dropped first, and sizes that cannot reach the threshold
with a template are not compared with it.

Licences that differ in one word can forbid what the other allows, so likeness is not enough: a
match must name its template's version and may not add a restriction or a negation to it. Lines
with an SPDX identifier are read as they stand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import groupby
from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "licence_texts"
# Templates with more bigrams are whole licences; they are placed by words they have only once.
LONG = 400
PLACING_WORDS = 30
# Words that notices and licences have and most other texts lack.
NAMING = ("license", "licence", "licensed", "copyright")
# Words that make another licence of a notice, and words that turn it round.
RESTRICTING = {"noncommercial", "nc", "noderivatives", "noderivs", "nd", "sharealike", "sa", "affero", "lesser", "library"}
NEGATING = {"not", "never", "isn", "neither", "nor", "longer"}
NEGATED_BEFORE = r"(?i)\b(not|never|isn.t|neither|nor|no longer)\b[^.!?\n]*$"
# Templates with fewer words are plain notices, which have no negation of their own.
NOTICE_WORDS = 25
VERSION_AFTER = {"version", "v", "license", "bsd", "apache", "attribution", "by", *RESTRICTING}
SPDX_LINE = (r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+\)?"
             r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*)")


def gnu_header(name: str, version: str, later: bool = True) -> str:
    """The notice that the GNU licences ask to put into each file."""
    which = (f"either version {version} of the License, or (at your option) any later version." if later else
             f"version {version} of the License.")
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, {which} This program is distributed in the hope that it "
            "will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS "
            f"FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")


def one_liners(*names: str) -> list[str]:
    """The usual short notices for each name of a licence."""
    return [form.format(name) for name in names for form in (
        "Licensed under the {}.", "Released under the {}.", "This project is licensed under the {}.",
        "Distributed under the terms of the {}.")]


def creative_commons() -> dict[str, list[str]]:
    """The notices of all Creative Commons licences that ask for attribution."""
    names = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    kinds = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
    return {f"CC-{kind}-{version}": [
        f"Licensed under CC {kind} {version}.",
        f"This work is licensed under a Creative Commons {'-'.join(names[part] for part in kind.split('-'))} {version} "
        f"{area} License."] for kind in kinds for version, area in (("4.0", "International"), ("3.0", "Unported"))}


PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions:")
AS_IS = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
BSD_3 = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")

# Notices and texts by SPDX identifier, as their publishers word them.
TEMPLATES = {
    "Apache-2.0": [
        *one_liners("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "MIT": [
        *one_liners("MIT License"),
        PERMISSION,
        PERMISSION + " The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "BSD-2-Clause": [*one_liners("BSD 2-Clause License", "Simplified BSD License"), BSD_2 + AS_IS],
    "BSD-3-Clause": [*one_liners("BSD 3-Clause License", "New BSD License"), BSD_2 + BSD_3 + AS_IS],
    "ISC": [
        *one_liners("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.",
                     *one_liners("GNU General Public License v2.0"),
                     gnu_header("General Public License", "2", later=False)],
    "GPL-2.0-or-later": [gnu_header("General Public License", "2")],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     *one_liners("GNU General Public License v3.0"),
                     gnu_header("General Public License", "3", later=False)],
    "GPL-3.0-or-later": [gnu_header("General Public License", "3")],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3.",
                      *one_liners("GNU Affero General Public License v3.0")],
    "AGPL-3.0-or-later": [gnu_header("Affero General Public License", "3")],
    "LGPL-2.1-or-later": [gnu_header("Lesser General Public License", "2.1")],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                      *one_liners("GNU Lesser General Public License v3.0")],
    "LGPL-3.0-or-later": [gnu_header("Lesser General Public License", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        *one_liners("Mozilla Public License 2.0"),
    ],
    **creative_commons(),
}


def normalised_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; ``words`` must be a stored column, not an expression."""
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
        lambda a, b: F.concat_ws(" ", a, b)))


def full_texts() -> dict[str, list[str]]:
    """Whole licences by SPDX identifier."""
    return {path.stem: [path.read_text(encoding="utf-8")] for path in sorted(TEXTS.glob("*.txt"))}


def template_table(spark, templates: list[tuple[str, str]]) -> list[tuple[str, list[str], list[str]]]:
    """The templates as (licence, words, bigrams), normalised by the same expressions as the documents."""
    table = (spark.createDataFrame(templates, "licence string, text string")
             .withColumn("words", normalised_words(F.col("text"))))
    return [(r["licence"], r["words"], sorted(r["pairs"])) for r in
            table.where(F.size("words") > 1).select("licence", "words", bigrams(F.col("words")).alias("pairs")).collect()]


def telling_words(pairs: list[str], threshold: float) -> set[str]:
    """Words of which every unit similar to the template has one.

    A similar unit shares at least ``threshold / (2 - threshold)`` of the template's bigrams, so it
    has one of any larger rest. Naming words, then the longest are taken until their bigrams are such
    a rest. A whole licence would need hundreds of everyday words for that; it is expected to have
    one of its naming words.
    """
    words = {w for pair in pairs for w in pair.split(" ")}
    if len(pairs) > LONG and not words.isdisjoint(NAMING):
        return words.intersection(NAMING)
    spare = len(pairs) - ceil(len(pairs) * threshold / (2 - threshold))
    chosen: set[str] = set()
    for word in sorted(words, key=lambda w: (w not in NAMING, -len(w), w)):
        if sum(not chosen.isdisjoint(pair.split(" ")) for pair in pairs) > spare:
            break
        chosen.add(word)
    return chosen


def any_word(words: set[str]) -> str:
    """An expression that finds any of the words in lower-case text, as a whole word.

    It tries words only where one begins, and first letters before the rest: most texts have none of
    them, and there every place is tried.
    """
    letters = (f"{first}(?:{'|'.join(word[1:] for word in own)})" for first, own in groupby(sorted(words), lambda w: w[:1]))
    return rf"(?:^|[^\p{{L}}\p{{N}}])(?:{'|'.join(letters)})(?![\p{{L}}\p{{N}}])"


def placing_words(words: list[str], pairs: list[str], threshold: float) -> dict[str, list[int]]:
    """Words by which runs of the template's length are laid over a document, with their places in the template."""
    if len(pairs) > LONG:
        once = [w for w, n in Counter(words).items() if n == 1]
        chosen = set(sorted(once, key=lambda w: (-len(w), w))[:PLACING_WORDS])
    else:
        chosen = telling_words(pairs, threshold)
    return {w: [at for at, word in enumerate(words) if word == w] for w in chosen}


def version_pairs(words: list[str]) -> list[str]:
    """The neighbouring words that state the version, such as "version 2" and "2 1", where it is named first."""
    for at in range(1, len(words)):
        if (words[at][0].isdigit() and words[at - 1] in VERSION_AFTER) or (words[at][0] == "v" and words[at][1:].isdigit()):
            end = at + 1
            while end < len(words) and words[end].isdigit():
                end += 1
            return [f"{a} {b}" for a, b in zip(words[at - 1:end], words[at:end])]
    return []


def contrary_words(words: list[str]) -> list[str]:
    """Words that a text under the template's licence doesn't have."""
    return sorted((RESTRICTING | NEGATING if len(words) < NOTICE_WORDS else RESTRICTING).difference(words))


def strings(values: list[str]) -> Column:
    return F.split(F.lit("|".join(values)), r"\|") if values else F.array().cast("array<string>")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.8,
                  text: str = "text") -> DataFrame:
    """One row per part of a document that matches a licence: its columns without the text, and the match.

    Adds ``licence`` (the most similar template's, ties by name), ``dice`` and ``matched_text``.
    A match states its template's version and has no restricting or negating word that the template
    lacks; whole licences are exempt. With the built-in templates, SPDX lines are reported too, with
    their expression as ``licence`` and a ``dice`` of 1.
    Matching lines, paragraphs and whole texts are reported as they stand, and other runs of words
    where no such match holds them; of runs that overlap, the one with most in common counts. Equal
    parts of one document are reported once. NULL and empty texts match nothing, an empty
    table gives an empty result, and repeated rows are reported once each. Columns of the input
    named like an added one are replaced. The templates travel inside the plan, so keep them to
    some hundreds.
    """
    sources = [TEMPLATES, full_texts()] if templates is None else [templates]
    known = template_table(docs.sparkSession, [(licence, own) for source in sources
                                               for licence, texts in source.items() for own in texts])
    added = ["licence", "dice", "matched_text"]
    if not known:
        known = [("", [""], [""])]
    # 2 * min(a, b) / (a + b) bounds the coefficient, so sizes outside this range cannot match.
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    least, most = min(len(p) for *_, p in known) * low, max(len(p) for *_, p in known) * high
    table = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(len(pairs)).alias("size"), F.lit(len(words)).alias("words"),
                               strings(pairs).alias("pairs"),
                               strings(version_pairs(words) if len(pairs) <= LONG else []).alias("version"),
                               strings(contrary_words(words) if len(pairs) <= LONG else []).alias("contrary"))
                      for licence, words, pairs in known])
    places: dict[str, list[tuple[int, int]]] = {}
    for number, (_, words, pairs) in enumerate(known):
        for word, offsets in placing_words(words, pairs, threshold).items():
            places.setdefault(word, []).extend((number, at) for at in offsets)
    offsets = F.expr("map(" + ", ".join(
        f"'{word}', array(" + ", ".join(f"named_struct('template', {n}, 'at', {at})" for n, at in own) + ")"
        for word, own in places.items()) + ")")
    telling = any_word(set().union(*(telling_words(pairs, threshold) for _, _, pairs in known)))

    def score(pairs: Column, template: Column) -> Column:
        return 2 * F.size(F.array_intersect(pairs, template["pairs"])) / (F.size(pairs) + template["size"])

    def agreed(words: Column, pairs: Column, template: Column) -> Column:
        """The score, or NULL if it is too low or the words contradict the template."""
        return bound(score(pairs, template), lambda dice: F.when(
            (dice >= threshold) & (F.size(F.array_except(template["version"], pairs)) == 0)
            & ~F.arrays_overlap(words, template["contrary"]), dice))

    def fits(size: Column, template: Column) -> Column:
        return size.between(template["size"] * low, template["size"] * high)

    def best(words: Column, pairs: Column) -> Column:
        return F.array_max(F.transform(F.filter(table, lambda t: fits(F.size(pairs), t)), lambda t: F.struct(
            agreed(words, pairs, t).alias("dice"), t["licence"].alias("licence"))))

    def judged(unit: Column) -> Column:
        # Repeated bigrams shrink a unit's set, so a long unit of few distinct words may still match:
        # the upper bound is checked on the set, the lower one already on the word count.
        match = bound(normalised_words(unit), lambda words: F.when(F.size(words) - 1 >= least, bound(
            bigrams(words), lambda pairs: F.when(F.size(pairs) <= most, best(words, pairs)))))
        return bound(match, lambda m: F.struct(m["licence"].alias("licence"), m["dice"].alias("dice"),
                                               F.trim(unit).alias("matched_text")))

    def laid(place: Column) -> Column:
        """The run of words at a place, compared with the template it was laid for."""
        template = F.get(table, place["template"])
        start, length = F.greatest(place["start"], F.lit(0)), template["words"] + F.least(place["start"], F.lit(0))
        return bound(F.slice("_words", start + 1, F.greatest(length, F.lit(0))), lambda words: bound(
            bigrams_or_none(words), lambda own: F.struct(
                F.when(fits(F.size(own), template), agreed(words, own, template)).alias("dice"),
                template["licence"].alias("licence"), start.alias("start"), (start + length).alias("end"),
                (F.size(own) + template["size"]).alias("both"))))

    def negated(run: Column) -> Column:
        """Whether one of the four words before a run turns it round within its sentence."""
        before = F.least(run["start"], F.lit(4))
        return F.array_join(F.slice("_tokens", run["start"] - before + 1, before), "").rlike(NEGATED_BEFORE)

    def bigrams_or_none(words: Column) -> Column:
        return F.when(F.size(words) > 1, bigrams(words))

    units = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    # Every token is a word and what follows it, so both lists have the same places.
    word, token = r"[\p{L}\p{N}]+", r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"
    hits = F.filter(F.transform("_words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
                    lambda hit: hit["word"].isin(*places))
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda hit: F.transform(
        F.element_at(offsets, hit["word"]),
        lambda o: F.struct(o["template"].alias("template"), (hit["at"] - o["at"]).alias("start"))))))
    # Sorted by what they have in common less what they have not, the first of overlapping runs is the best.
    ranked = F.reverse(F.array_sort(F.transform(F.filter("_laid", lambda r: (r["dice"] >= threshold) & ~negated(r)), lambda r: F.struct(
        (r["both"] * (1.5 * r["dice"] - 1)).alias("weight"), r["dice"].alias("dice"), r["licence"].alias("licence"),
        r["start"].alias("start"), r["end"].alias("end")))))
    apart = F.aggregate(ranked, F.slice(ranked, 1, 0), lambda taken, run: F.when(
        F.exists(taken, lambda t: (t["start"] < run["end"]) & (run["start"] < t["end"])), taken)
        .otherwise(F.concat(taken, F.array(run))))
    runs = F.transform("_apart", lambda r: F.struct(
        r["licence"].alias("licence"), r["dice"].alias("dice"),
        F.regexp_replace(F.array_join(F.slice("_tokens", r["start"] + 1, r["end"] - r["start"]), ""), r"\s+$", "")
        .alias("matched_text")))
    # Identifiers belong to the built-in licences; other templates are matched alone.
    identifiers = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)) if templates is None else strings([])
    named = F.transform(identifiers, lambda name: F.struct(
        name.alias("licence"), F.lit(1.0).alias("dice"), F.concat(F.lit("SPDX-License-Identifier: "), name).alias("matched_text")))
    found = (docs.where(F.lower(text).rlike(telling))
             .withColumn("_units", F.filter(F.transform(F.filter(units, lambda u: F.lower(u).rlike(telling)), judged),
                                            lambda m: m["dice"] >= threshold))
             .withColumn("_tokens", F.regexp_extract_all(text, F.lit(token), F.lit(0)))
             .withColumn("_words", F.transform(F.regexp_extract_all(text, F.lit(word), F.lit(0)), F.lower))
             .withColumn("_laid", F.transform(starts, laid)).withColumn("_apart", apart).withColumn("_runs", runs)
             .withColumn("_match", F.explode(F.array_distinct(F.concat(named, "_units", F.filter("_runs", lambda r: ~F.exists(
                 "_units", lambda u: F.contains(u["matched_text"], r["matched_text"]))))))))
    return found.select(*[c for c in docs.columns if c not in [*added, text]], *[F.col(f"_match.{c}").alias(c) for c in added])
