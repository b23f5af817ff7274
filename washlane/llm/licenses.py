"""Find licence texts and notices in documents, in built-in Spark functions alone.

Texts are compared by runs of five words. Runs that no licence text has cannot
count towards a match, so they are left out first. What is left is hashed window
by window into ``BANDS`` minimum hashes; each window overlaps the next by half,
and short windows catch the notices that stand within a longer licence text. A
window that shares the fraction s of its runs with a window of a licence text
shares a minimum hash with probability 1 - (1 - s) ** BANDS: over 0.99 for
s = 1/4. Each licence retrieved this way is then checked exactly.

Notices of related licences differ in a word or a digit only. So a document must
also have the phrases that tell a licence from its relatives, as far apart as in
the licence text: the name from one notice and the version from another do not
make a third licence.

Notices of fewer than five words, such as ``SPDX-License-Identifier: MIT`` or
"GPLv3 or later", have no runs. They are looked for next to the words that make
a licence's name a notice.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 5
WINDOWS = (4, 64)  # runs of words
BANDS = 16
LEAST_SHARE = 0.8  # of a licence text's runs that a document must have
SHIFT = 5  # words that may be missing or added between two telling phrases

#: Published licence texts and the notices by which documents name a licence.
LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
            "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
                   "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                "later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file "
                "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
    ("MIT-0", "and to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
              "KIND, EXPRESS OR IMPLIED"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                     "disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY "
                     "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"),
    *[("BSD-3-Clause", f"in the documentation and/or other materials provided with the distribution. {number}Neither the name of the copyright "
                       "holder nor the names of its contributors may be used to endorse or promote products derived from this software "
                       "without specific prior written permission.") for number in ("", "3. ")],
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                     "This product includes software developed by"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"), ("BSD-2-Clause", "the 2-Clause BSD License"), ("BSD-2-Clause", "under the Simplified BSD License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"), ("BSD-3-Clause", "the 3-Clause BSD License"), ("BSD-3-Clause", "under the New BSD License"),
    ("BSD-3-Clause", "under the Modified BSD License"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
             "damages arising from the use of this software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "The person who associated a work with this deed has dedicated the work to the public domain"),
    ("CC0-1.0", "under the CC0 1.0 Universal"), ("CC0-1.0", "under CC0 1.0 Universal"), ("CC0-1.0", "Creative Commons CC0 1.0"),
    ("CC0-1.0", "Creative Commons Zero 1.0"), ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    *[(name, f"{verb} the {name} License") for name in ("MIT", "ISC", "BSD") for verb in ("Licensed under", "Released under", "Distributed under", "the terms of")],
]

#: (licence, name, version) of licences whose notices give a version.
VERSIONED = [
    ("Apache-2.0", "Apache License", "2.0"), ("Apache-1.1", "Apache Software License", "1.1"),
    ("MPL-1.1", "Mozilla Public License", "1.1"), ("MPL-2.0", "Mozilla Public License", "2.0"),
    ("EPL-1.0", "Eclipse Public License", "1.0"), ("EPL-2.0", "Eclipse Public License", "2.0"),
    ("BSL-1.0", "Boost Software License", "1.0"), ("Artistic-2.0", "The Artistic License", "2.0"),
    ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Phrases of up to ``RUN`` words that a document must have where the text of a licence has them.
TELLING = {"MIT-0": ["do so the software"], "ISC": ["granted provided that"], "0BSD": ["granted the software"],
           "BSD-2-Clause": ["distribution this software"], "BSD-3-Clause": ["distribution neither", "distribution 3 neither"]}


def _plain(text: str) -> str:
    """The words of a text in lower case, ignoring punctuation."""
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


for _license, _name, _version in VERSIONED:
    _numbers = [f"{_name.split()[-1]} {_version}", f"v{_version}", f"v. {_version}", f"version {_version}"]
    TELLING[_license] = [_plain(phrase) for phrase in (_name, *_numbers)]
    _notices = [f"{_name} {number}" for number in (_version, *_numbers[1:])]
    LICENSES += [(_license, notice if len(_plain(notice).split()) >= RUN else f"the {notice}") for notice in _notices]
    if _name.startswith("GNU"):
        LICENSES += [(_license, f"{who} is free software{sign} you can redistribute it and/or modify it under the terms of the {_name} as published by "
                                f"the Free Software Foundation; either version {_version} of the License, or (at your option) any later version.")
                     for who, sign in (("This program", ":"), ("This library", ";"))]
        LICENSES += [(_license, f"under the terms of the {_name} as published by the Free Software Foundation, version {_version}")]
for _short, _long in CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _name = _long if _version == "4.0" else _long.replace("NoDerivatives", "NoDerivs")
        _license = f"CC-{_short}-{_version}"
        TELLING[_license] = [_plain(f"{part.split('-')[-1]} {_version}") for part in (_name, _short)]
        LICENSES += [(_license, f"Creative Commons {_name} {_version}"), (_license, f"under CC {_short} {_version}"), (_license, f"CC {_short} {_version} License")]

#: What makes a licence's name a notice, if the name stands next to it.
CUES = r"(?i)licen[sc]e(?:d\b|(?:-identifier)?[\"']?[ \t]*[:=])|or (?:\(at your option\) )?(?:any )?later\b"
NOTICE_CHARS = 120  # read on either side of a cue


def _short_name(name: str) -> str:
    """``gpl3`` for GPL-3.0; ``_named`` gives the same for GPLv3 and GPL version 3."""
    return re.sub(r"[-.]", "", name.lower().removesuffix(".0"))


def _named(text: Column, names: list[str]) -> Column:
    """The licences of ``names`` that ``text`` names next to a cue, as short names."""
    parts = [[re.escape(part.removesuffix(".0")) + (r"(?:\.0)?" if part.endswith(".0") else "") for part in name.split("-")]
             for name in sorted(names, key=len, reverse=True)]
    between = r"(?:[- ]|,? licen[sc]e,? )?(?:version |v\.? ?)?"
    name = rf"\b(?:{'|'.join(between.join(p) for p in parts)})(?!\w|[-.]\d)"
    item = rf"\(*{name}(?:-only|-or-later|\+)?(?: with [\w.-]+)?\)*"
    listed = rf"(?i)^[\s\"'\[]*(?:(?:under|as) )?(?:the )?({item}(?: (?:and|or) {item})*)"

    def notices(pieces: Column) -> Column:  # a cue stands between any two pieces
        after = F.transform(F.slice(pieces, 2, F.size(pieces)), lambda p: F.regexp_extract(F.left(p, F.lit(NOTICE_CHARS)), listed, 1))
        before = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.regexp_extract(
            F.right(p, F.lit(NOTICE_CHARS)), rf"(?i)({name})[-\s,(]*$", 1))
        return F.concat(before, after)
    found = F.flatten(F.transform(F.array(F.split(text, CUES)), notices))  # an array of one, so that the text is split once
    found = F.flatten(F.transform(found, lambda n: F.regexp_extract_all(n, F.lit(f"(?i){name}"), F.lit(0))))
    return F.transform(found, lambda n: F.regexp_replace(F.lower(n), r"\.0$|licen[sc]e|version|[-\s.,v]", ""))


def _telling_places(license_name: str, text: str) -> list[list[int]]:
    """For each telling phrase in a licence text, the numbers of the word runs that hold all of it."""
    words = _plain(text).split()
    runs = [f" {' '.join(words[k:k + RUN])} " for k in range(len(words) - RUN + 1)]
    places = [[k for k, run in enumerate(runs) if f" {phrase} " in run] for phrase in TELLING.get(license_name, [])]
    return [found for found in places if found]


def _word_runs(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` plus ``_runs``: a hash of each run of five words, ignoring case and punctuation."""
    rows = rows.withColumn("_words", F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    rows = rows.withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w)))
    starts = F.when(F.size("_words") >= RUN, F.sequence(F.lit(1), F.size("_words") - RUN + 1)).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("_runs", F.transform(starts, lambda k: F.xxhash64(F.slice("_words", k, RUN)))).drop("_words")


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """``rows`` plus ``_hashes``: the distinct minimum hashes of all windows with any of the runs ``_runs`` (run, at)."""
    def windows(half: int) -> Column:
        numbers = F.transform("_runs", lambda r: F.floor(r["at"] / half).cast("int"))
        numbers = F.array_union(numbers, F.transform(numbers, lambda n: n - 1))
        return F.transform(numbers, lambda n: F.transform(
            F.filter("_runs", lambda r: (r["at"] >= n * half) & (r["at"] < (n + 2) * half)), lambda r: r["run"]))

    def least(runs: Column) -> Column:
        return F.array(*[F.xxhash64(F.array_min(F.transform(runs, lambda run: F.xxhash64(run, F.lit(band)))), F.lit(band)) for band in range(BANDS)])
    inside = F.array_distinct(F.concat(*[windows(w // 2) for w in WINDOWS]))
    return rows.withColumn("_hashes", F.array_distinct(F.flatten(F.transform(inside, least))))


def _constant(values: list, kind: str) -> Column:
    """An array constant, passed to the optimizer as one text."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _tells(runs: str, telling: str) -> Column:
    """Whether ``runs`` (run, at) have a run of each telling phrase, all in one place."""
    def starts(phrase: Column) -> Column:  # where the licence text would start in the document
        return F.flatten(F.transform(phrase, lambda t: F.transform(F.filter(runs, lambda r: r["run"] == t["run"]), lambda r: r["at"] - t["at"])))

    def near(found: Column) -> Column:
        return F.flatten(F.transform(found, lambda at: F.sequence(at - SHIFT, at + SHIFT)))
    first = starts(F.get(telling, F.lit(0)))
    common = F.aggregate(F.slice(telling, 2, F.greatest(F.size(telling), F.lit(1))), first, lambda left, phrase: F.array_intersect(left, near(starts(phrase))))
    return (F.size(telling) == 0) | (F.size(common) > 0)


def license_notices(docs: DataFrame, licenses: list[tuple[str, str]] = LICENSES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, license, share) for each licence that a document quotes or names.

    ``share`` is the highest share of a licence text's word runs found in the
    document, from ``LEAST_SHARE`` on; its telling phrases must be there too. A
    short notice counts as 1. Rows that share a key are reported together. Texts without a match, NULL ones included, give no row.
    """
    spark = docs.sparkSession
    names = sorted({name for name, _ in licenses})  # each also stands for its short notices, as a text without runs
    rows = [(number, name, body, _telling_places(name, body)) for number, (name, body) in enumerate([*licenses, *((n, "") for n in names)])]
    templates = _word_runs(spark.createDataFrame(rows, "_number int, license string, _text string, _places array<array<int>>"), "_text")
    places = F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))
    telling = F.transform("_places", lambda phrase: F.transform(phrase, lambda k: F.get(places, k)))
    templates = templates.select("_number", "license", telling.alias("_telling"), F.array_distinct("_runs").alias("_all"), places.alias("_runs"))
    known, owners = set(), defaultdict(list)  # a few hundred runs, and the licence texts with each hash
    for row in _with_window_hashes(templates).collect():
        known.update(row["_all"])
        for value in row["_hashes"]:
            owners[value].append(row["_number"])

    short = F.transform(_named(F.col(text), names), lambda n: F.array_position(_constant([_short_name(n) for n in names], "string"), n).cast("int"))
    short = F.transform(F.filter(short, lambda at: at > 0), lambda at: at + len(licenses) - 1)
    texts = docs.select(F.col(key), F.coalesce(short, F.array().cast("array<int>")).alias("_short"), F.col(text).alias("_text"))
    texts = _word_runs(texts, "_text").drop("_text")
    # no filter on the runs here: pushed down to the scan, it would split the text anew for every run
    texts = _with_window_hashes(texts.withColumn("_runs", F.filter(places, lambda r: r["run"].isin(*sorted(known)))))
    hashes, numbers = _constant(list(owners), "long"), _constant([" ".join(map(str, n)) for n in owners.values()], "string")
    alike = F.transform(F.array_intersect("_hashes", hashes), lambda h: F.split(F.get(numbers, F.array_position(hashes, h).cast("int") - 1), " ").cast("array<int>"))
    found = texts.select(key, "_runs", F.explode_outer(F.array_union(F.flatten(alike), "_short")).alias("_number"))
    matched = found.join(F.broadcast(templates.drop("_runs")), "_number")
    share = F.size(F.array_intersect("_all", F.transform("_runs", lambda r: r["run"]))) / F.size("_all")
    share = F.when(F.size("_all") == 0, 1.0).otherwise(share)
    return (matched.withColumn("share", share).where((F.col("share") >= LEAST_SHARE) & _tells("_runs", "_telling"))
            .groupBy(key, "license").agg(F.max("share").alias("share")))
