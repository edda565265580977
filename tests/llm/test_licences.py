from cadenza.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""


def test_rules_and_odd_rows(spark):
    texts = {
        1: (f"Some words.\n{MIT}", ["MIT"]),
        2: ("one two\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        3: ("x. LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!! More!!", ["CC-BY-NC-4.0"]),
        4: ("Released under the MIT License. This work is licensed under the GNU General Public License, version 3. Released under the MIT License.", ["MIT", "GPL-3.0-only"]),
        5: ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", ["unknown"]),
        6: ("I have a driving licence and your permission.", []),
        7: (None, []),
        8: ("", []),
        9: ("word " * 100_000 + ". Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in texts.items()] + [(2, texts[2][0], 0)], "doc_id long, text string, licences int")
    out = licences.find_licences(docs).collect()
    assert len(out) == 10
    for r in out:
        assert r["licences"] == texts[r["doc_id"]][1], r
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_licences_between_parts_of_another_one_are_kept(spark):
    apache, bsd2 = ["apache2", "apache_comply", "apache_basis", "apache_see"], ["bsd_grant", "bsd_source", "bsd_binary"]
    cases = [
        (["apache2", "mit", *apache], ["Apache-2.0", "MIT"]),
        ([*bsd2, "gpl3", *bsd2, "bsd_names"], ["BSD-3-Clause", "BSD-2-Clause", "GPL-3.0-only"]),
        (["bsd_grant", "mpl2", "bsd_source", "bsd_binary"], ["BSD-2-Clause", "MPL-2.0"]),
        (["apache2", "apache_comply", "apache_copy", "apache_basis", "apache_see"], ["Apache-2.0"]),
        (["mit_grant", "mit_grant", "mit_notice", "mit_notice"], ["MIT"]),
        (["mit_grant", "mit_notice", "mit_grant"], ["MIT", "unknown"]),
        (bsd2 * 1000 + ["cc_by"], ["BSD-2-Clause", "CC-BY-4.0"]),
    ]
    rows = spark.createDataFrame([(i, ids) for i, (ids, _) in enumerate(cases)], "i int, ids array<string>")
    out = {r["i"]: r["names"] for r in rows.select("i", licences.licences_of(rows["ids"]).alias("names")).collect()}
    assert [out[i] for i in range(len(cases))] == [names for _, names in cases]


def test_known_notices_of_documents(spark, sf01):
    """The four notices in the documents are all found; a plain search for their wording is the measure."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    want = docs.where(r"text rlike '(Licensed|Released|licensed) under (the )?(Apache License, Version 2.0|CC BY-NC 4.0|MIT License|GNU General Public License, version 3)\\.'").select("doc_id")
    assert want.count() > 5 and want.exceptAll(licences.document_licences(spark, sf01).where("size(licences) > 0").select("doc_id")).count() == 0


GNU = "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful."
NOTICES = {
    "GPL-2.0-or-later": GNU.format("program", ";", "", ";", "2"),
    "GPL-3.0-or-later": "# " + GNU.format("program", ":", "", ",", "3").replace("\n", "\n# "),
    "LGPL-2.1-or-later": GNU.format("library", ";", "Lesser ", ";", "2.1"),
    "LGPL-3.0-or-later": GNU.format("library", ":", "Lesser ", ",", "3"),
    "AGPL-3.0-or-later": GNU.format("program", ":", "Affero ", ",", "3"),
    "GPL-2.0-only": "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nCopyright (C) 1989",
    "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007",
    "LGPL-2.1-only": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\nCopyright",
    "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright",
    "AGPL-3.0-only": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\nCopyright",
    "Apache-2.0": 'Copyright 2020 Someone\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an "AS IS" BASIS,\nWITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\nSee the License for the specific language governing permissions and\nlimitations under the License.',
    "MIT": "This project is licensed under the MIT License - see the LICENSE file for details.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": "This library is released under the BSD 2-Clause License.",
    "BSD-3-Clause": "The code is available under the 3-Clause BSD License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "EPL-2.0": "Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nwords",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}


def test_standard_notice_and_spdx_line_of_every_licence(spark):
    assert set(NOTICES) == {name for name, _ in licences.RULES}
    cases = [(text, [name]) for name, text in NOTICES.items()]
    cases += [(f"// SPDX-License-Identifier: {name}\n// more words\nint main() {{}}", [name]) for name in NOTICES]
    cases += [
        ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        ("This file is not licensed under the MIT License.", []),
        ("She had her licence to drive, and permission.", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    out = {r["doc_id"]: r["licences"] for r in licences.find_licences(docs).collect()}
    assert [(t, out[i]) for i, (t, _) in enumerate(cases)] == cases
