import re

from tests.llm.rows import documents, prose
from washlane.llm.licenses import LICENSES, license_notices


def runs(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def test_same_licences_as_by_comparing_all_texts(spark):
    mit, apache = LICENSES[1][1], LICENSES[3][1]
    texts = {1: None, 2: "", 3: prose(500, 1), 4: prose(300, 2) + "\nReleased under the MIT license. " + prose(90, 3), 5: "RELEASED UNDER THE MIT LICENSE",
             6: prose(77, 4) + " " + mit.replace(" ", "\n") + " " + apache + prose(10, 5), 7: " ".join(mit.split()[:70]), 8: " ".join(mit.split()[12:]),
             9: apache.replace("express", "stated"), 10: "released under the license", 11: " ".join(text for _, text in LICENSES)}
    expected = {}
    for doc, text in texts.items():
        for name, body in LICENSES:
            share = len(runs(body) & runs(text)) / len(runs(body))
            if share >= 0.8:
                expected[doc, name] = max(share, expected.get((doc, name), 0))
    got = {(r["doc_id"], r["license"]): r["share"] for r in license_notices(documents(spark, texts)).collect()}
    assert got == expected and len(expected) > 10
    assert license_notices(documents(spark, {})).count() == 0


def names(spark, texts):
    found = {k: set() for k in texts}
    for row in license_notices(documents(spark, texts)).collect():
        found[row["doc_id"]].add(row["license"])
    return found


def test_related_licences_are_told_apart(spark):
    short, header = LICENSES[4][1], LICENSES[5][1]
    texts = {1: short, 2: header, 3: short.replace("3", "2"), 4: header.replace("version 3", "version 2"), 5: header.replace("GNU", "GNU Lesser"),
             6: header.replace("GNU", "GNU Affero"), 7: header.replace("version 3", "version 2") + "\n" + header.replace("GNU", "GNU Lesser"),
             8: header.replace("License as", "License (GPL) as")}
    assert {k for k, found in names(spark, texts).items() if "GPL-3.0" in found} == {1, 2, 8}


def test_each_common_licence_gets_its_own_row(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or"
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    bsd = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
           "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING")
    clause = ("3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from this "
              "software without specific prior written permission. ")
    later = " (at your option) any later version."
    texts = {"GPL-2.0": "This program is free software; " + gnu.format("General Public", 2) + later, "LGPL-2.1": "This library is free software; " + gnu.format("Lesser General Public", 2.1) + later,
             "AGPL-3.0": "This program is free software: " + gnu.format("Affero General Public", 3) + later, "LGPL-3.0": "see the GNU Lesser General Public License v3.0",
             "ISC": isc + ", provided that the above copyright notice and this permission notice appear in all copies.",
             "0BSD": isc + ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH", "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(clause),
             "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-SA-3.0": "Text is under CC BY-SA 3.0.",
             "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
             "CC0-1.0": "Given away under CC0 1.0 Universal.", "Unlicense": "This is free and unencumbered software released into the public domain.",
             "MIT": "This project is licensed under the MIT License.", "MPL-1.1": "Mozilla Public License, version 1.1"}
    found = names(spark, dict(enumerate(texts.values())))
    assert found == {k: {name} for k, name in enumerate(texts)}


def test_short_notices(spark):
    texts = {"// SPDX-License-Identifier: Apache-2.0\nint main": {"Apache-2.0"}, "MIT licensed": {"MIT"}, "GPLv3 or later": {"GPL-3.0"},
             "# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT) AND BSD-3-Clause */": {"GPL-2.0", "MIT", "BSD-3-Clause"},
             "SPDX-License-Identifier: MIT-0": {"MIT-0"}, '{"license": "ISC", "main": "a.js"}': {"ISC"}, "License: Apache License 2.0": {"Apache-2.0"},
             "It is LGPL version 2.1 or any later version": {"LGPL-2.1"}, "licensed under CC-BY-SA 4.0.": {"CC-BY-SA-4.0"}, "BSD-licensed code": {"BSD"},
             "SPDX-License-Identifier: mit\nSPDX-License-Identifier: MPL-2.0": {"MIT", "MPL-2.0"},
             # a name alone, another version and licensed drivers are no notices
             "She studied at MIT later, and wrote the GPL for later": set(), "MIT, or sooner or later": set(), "License: GPL-2.1": set(), "a licensed driver, licensed as such": set(),
             "admit licensed": set(), "license: none": set(), "licensed": set(), "": set(), None: set()}
    assert names(spark, dict(enumerate(texts))) == dict(enumerate(texts.values()))
    assert names(spark, {1: prose(30_000, 1) + " MIT licensed " + prose(30_000, 2)}) == {1: {"MIT"}}
