from candlewick.llm import license_scan


def scan(docs, **settings):
    return {(r["doc_id"], r["license"]): r["containment"] for r in license_scan.find_licenses(docs, **settings).collect()}


def test_every_notice_is_found_at_any_place(documents, prose):
    rows = [(10 * n + k, f"{prose(n, k)} {text} {prose(n + 99, 40)}")
            for n, (_, text) in enumerate(license_scan.NOTICES) for k in (0, 1, 2, 33)]
    found = scan(documents(rows))
    for n, (license_id, _) in enumerate(license_scan.NOTICES):
        assert all(found.get((10 * n + k, license_id)) == 1.0 for k in (0, 1, 2, 33))
    assert len(found) == 4 * len(license_scan.NOTICES)  # and no other license


def test_containment_decides(documents):
    notice = [("X", "one two three four five six seven eight nine ten eleven twelve thirteen fourteen")]  # 10 shingles
    texts = {1: "One, two THREE-four five six seven eight nine ten eleven twelve thirteen fourteen!",
             2: "one two three four five six seven eight nine ten eleven twelve", 3: "one two three four five six seven",
             4: "two three four five", 5: None, 6: "", 7: "filler " * 50_000 + notice[0][1]}
    assert scan(documents([*texts.items(), (1, texts[1])]), notices=notice) == {(1, "X"): 1.0, (2, "X"): 0.8, (7, "X"): 1.0}


def test_short_notices_and_empty_tables(documents):
    assert scan(documents([(1, "Public domain"), (2, "other words")]), notices=[("PD", "public domain.")]) == {(1, "PD"): 1.0}
    assert scan(documents([])) == {}
    assert scan(documents([(1, "x")]), notices=[("none", " ")]) == {}


def test_short_notices_inside_longer_texts(documents, prose):
    tag = "SPDX-License-Identifier: MIT"
    rows = [(k, f"{prose(k, k)} {tag} {prose(k, 9)}") for k in range(4)] + [(9, f"{prose(1, 6)} {tag}"), (10, f"{prose(1, 7)} {tag}")]
    assert scan(documents([*rows, (11, f"{tag}-0")])) == {(k, "MIT"): 1.0 for k, _ in rows} | {(11, "MIT-0"): 1.0}


GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
FULL_TEXTS = {
    "MIT": f"""{GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. {NO_WARRANTY}""",
    "MIT-0": f"{GRANT}. {NO_WARRANTY}", "BSD-2-Clause": f"{BSD} {BSD_END}", "BSD-3-Clause": f"{BSD} {BSD_THIRD} {BSD_END}",
    "ISC": f"""{ISC}, provided that the above copyright notice and this permission notice appear in all copies. {ISC_END}""",
    "0BSD": f"{ISC}. {ISC_END}"}
for family, label, versions in (("General", "GPL", ("2", "3")), ("Lesser General", "LGPL", ("2.1", "3")),
                                ("Affero General", "AGPL", ("3",))):
    for version in versions:
        name = f"{label}-{version if '.' in version else version + '.0'}"
        published = f"{FREE} {family} Public License as published by the Free Software Foundation"
        FULL_TEXTS[f"{name}-only"] = f"{published}, version {version}. This program is distributed in the hope that it helps."
        FULL_TEXTS[f"{name}-or-later"] = (f"{published}, either version {version} of the License, or (at your option) any "
                                          "later version. This program is distributed in the hope that it helps.")


def test_full_texts_give_their_own_license_only(documents, prose):
    names = list(FULL_TEXTS)
    rows = [(i, f"Copyright 2020 {prose(i, 3)}. {FULL_TEXTS[name]} {prose(i, 50)}") for i, name in enumerate(names)]
    rows.append((99, f"{FREE} General Public License version 2 as published by the Free Software Foundation."))
    assert set(scan(documents(rows))) == {*enumerate(names), (99, "GPL-2.0-only")}


def test_any_number_of_notices(documents, prose):
    notices = [(str(i), prose(i, 100)) for i in range(300)]
    assert set(scan(documents([(i, text) for i, (_, text) in enumerate(notices)]), notices=notices)) == {(i, str(i)) for i in range(300)}
