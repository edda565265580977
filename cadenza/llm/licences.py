"""Licences named or quoted in texts, recognised sentence by sentence with DataFrame functions only.

Sentences are brought to one form: lower case, letters and digits only, single blanks. Known
licence sentences, SPDX lines and phrases such as "released under" with a licence's name map to
identifiers, and a text becomes the sequence of its identifiers. Rules
are tried in order; each names a licence and the identifiers that it needs, in order, with other
ones allowed between. A rule that matches takes its own identifiers out of the sequence, so a
longer licence is never reported as the shorter one that it contains, and leaves those between
them to the later rules. It starts at the last identifier from which it can match, and is tried
until it matches no more. Identifiers that no rule takes are reported as ``unknown``.

Defined results: null and empty texts, and texts without a known sentence, have no licence.
Identical sentences count each time, a licence is listed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import table

# Licences by identifier: the SPDX name, then the names that stand in running text, in their common form.
MENTIONS = {
    "apache2": ("Apache-2.0", ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"]),
    "mit": ("MIT", ["mit license", "mit"]),
    "isc": ("ISC", ["isc license"]),
    "bsd3": ("BSD-3-Clause", ["bsd 3 clause license", "3 clause bsd license", "new bsd license"]),
    "bsd2": ("BSD-2-Clause", ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"]),
    "agpl3_later": ("AGPL-3.0-or-later", ["gnu affero general public license version 3 or later", "agpl 3 0 plus"]),
    "lgpl21_later": ("LGPL-2.1-or-later", ["gnu lesser general public license version 2 1 or later", "lgpl 2 1 plus"]),
    "lgpl3_later": ("LGPL-3.0-or-later", ["gnu lesser general public license version 3 or later", "lgpl 3 0 plus"]),
    "gpl2_later": ("GPL-2.0-or-later", ["gnu general public license version 2 or later", "gpl 2 0 plus"]),
    "gpl3_later": ("GPL-3.0-or-later", ["gnu general public license version 3 or later", "gpl 3 0 plus"]),
    "agpl3": ("AGPL-3.0-only", ["gnu affero general public license version 3", "agpl 3 0"]),
    "lgpl21": ("LGPL-2.1-only", ["gnu lesser general public license version 2 1", "lgpl 2 1"]),
    "lgpl3": ("LGPL-3.0-only", ["gnu lesser general public license version 3", "lgpl 3 0"]),
    "gpl2": ("GPL-2.0-only", ["gnu general public license version 2", "gpl 2 0"]),
    "gpl3": ("GPL-3.0-only", ["gnu general public license version 3", "gpl 3 0"]),
    "mpl2": ("MPL-2.0", ["mozilla public license version 2 0", "mozilla public license v 2 0"]),
    "epl2": ("EPL-2.0", ["eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license 2 0"]),
    "boost": ("BSL-1.0", ["boost software license version 1 0"]),
    "unlicense": ("Unlicense", ["unlicense"]),
    "cc0": ("CC0-1.0", ["cc0 1 0 universal", "cc0 1 0"]),
    "cc_by": ("CC-BY-4.0", ["cc by 4 0", "creative commons attribution 4 0 international license"]),
    "cc_by_sa": ("CC-BY-SA-4.0", ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"]),
    "cc_by_nc": ("CC-BY-NC-4.0", ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"]),
}
# Sentences of notices and licence texts in their common form, by identifier.
SENTENCES = {
    "apache2": ["apache license version 2 0 january 2004 http www apache org licenses"],
    "apache_comply": ["you may not use this file except in compliance with the license"],
    "apache_copy": ["you may obtain a copy of the license at", "you may obtain a copy of the license at http www apache org licenses license 2 0"],
    "apache_basis": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "apache_see": ["see the license for the specific language governing permissions and limitations under the license"],
    "mit_grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit_notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "isc_grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd_grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd_source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd_binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd_names": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "gpl_terms": ["you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"],
    "lgpl_terms": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"],
    "agpl_terms": ["you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"],
    "from_2": ["either version 2 of the license or at your option any later version"],
    "from_2_1": ["either version 2 1 of the license or at your option any later version"],
    "from_3": ["either version 3 of the license or at your option any later version"],
    "gpl2": ["gnu general public license version 2 june 1991", "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation"],
    "gpl3": ["gnu general public license version 3 29 june 2007"],
    "lgpl21": ["gnu lesser general public license version 2 1 february 1999"],
    "lgpl3": ["gnu lesser general public license version 3 29 june 2007"],
    "agpl3": ["gnu affero general public license version 3 19 november 2007"],
    "mpl2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "epl2": ["this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at"],
    "boost": ["boost software license version 1 0 august 17th 2003"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
# Licences and the identifiers they need, in the order in which the rules are tried; then each mention stands for its licence.
RULES = [
    ("Apache-2.0", ["apache2", "apache_comply", "apache_copy", "apache_basis", "apache_see"]),
    ("Apache-2.0", ["apache2", "apache_comply", "apache_basis", "apache_see"]),
    ("Apache-2.0", ["apache2"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("MIT", ["mit"]),
    ("ISC", ["isc_grant"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("GPL-2.0-or-later", ["gpl_terms", "from_2"]),
    ("GPL-3.0-or-later", ["gpl_terms", "from_3"]),
    ("LGPL-2.1-or-later", ["lgpl_terms", "from_2_1"]),
    ("LGPL-3.0-or-later", ["lgpl_terms", "from_3"]),
    ("AGPL-3.0-or-later", ["agpl_terms", "from_3"]),
] + [(licence, [name]) for name, (licence, _) in MENTIONS.items() if name not in ("apache2", "mit")]
# Each known sentence has one of these words.
_TELLING = r"(?i)licen[sc]|permi|redistribut|copyright|cc0|unencumbered"
# After closing punctuation, which may carry decoration, but not within "v. 2.0" or before the name in an SPDX line; after
# such a name; at a blank line; and before a line that opens a notice or the version clause of one.
_SENTENCE_END = (
    r"(?<=[.?:;][*$%&#!\"')]{0,3})(?<![ (][vV]\.)(?<!Identifier:)\s+"
    r"|(?<=SPDX-License-Identifier: {0,3}[\w.+-]{1,40})\s+"
    r"|\n[\s#*/]*\n"
    r"|\n(?=\W*(?:[Ll]icensed|[Rr]eleased|This|Permission|Redistribution|Neither|SPDX|Copyright|The above)\b)"
    r"|(?<=,)[\s#*/]+(?=either[\s#*/]+version)"
)
# "A OR B" in an SPDX line names two licences.
_SPDX_NEXT = r"(?<=SPDX-License-Identifier:[^\n]{1,80}) (?:OR|AND) "
# What may stand before a licence's name, unless it denies it, and after it.
_SUBJECT = r"^(?:(?!(?:not|never|longer) )[\p{L}\p{N}]+ ){0,10}?(?:licensed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_AFTER = r"(?<=.)(?: the license)?(?: see (?:the )?(?:accompanying )?(?:file )?(?:license|copying|notice)\b(?! for the specific).*)?$"


def _one_form(sentence: Column) -> Column:
    """Lower case, letters and digits only, single blanks; a plus after a version is a word."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " plus"), r"[^\p{L}\p{N}]+", " ")
    return F.replace(F.trim(plain), F.lit("licence"), F.lit("license"))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    forms = {form: name for name, own in SENTENCES.items() for form in own}
    for name, (licence, names) in MENTIONS.items():
        spdx = licence.lower().replace("-", " ").replace(".", " ")
        forms |= {f"spdx license identifier {n}": name for n in [spdx, *names]} | {f"under {n}": name for n in names}
        forms |= {n: name for n in names if "license" in n or n.startswith("cc0")}
    known = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    named = F.when(text.contains("SPDX"), F.regexp_replace(text, _SPDX_NEXT, "\nSPDX-License-Identifier: ")).otherwise(text)
    telling = F.filter(F.split(named, _SENTENCE_END), lambda s: s.rlike(_TELLING))
    mention = lambda form: F.regexp_replace(F.regexp_replace(form, _SUBJECT, "under "), _AFTER, "")
    each = F.transform(F.transform(telling, _one_form), lambda form: F.coalesce(F.element_at(known, form), F.element_at(known, mention(form))))
    return F.when(text.rlike(_TELLING), F.filter(each, lambda i: i.isNotNull())).otherwise(F.array().cast("array<string>"))


def licences_of(ids: Column) -> Column:
    """Licences by the ordered rules, each once."""
    # One letter for each identifier keeps the patterns short and their search free of recursion.
    letter = {name: chr(0x100 + i) for i, name in enumerate(MENTIONS | SENTENCES)}
    letters = F.create_map(*[F.lit(x) for pair in letter.items() for x in pair])

    def written(name: str, needed: list[str]) -> Column:
        first, *others = own = [letter[i] for i in needed]
        pattern, kept = f"^(.*){first}" + "".join(f"([^{c}]*+){c}" for c in others), "".join(f"${i + 1}" for i in range(len(own)))
        return F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, own)).alias("own"), F.lit(pattern).alias("pattern"), F.lit(kept).alias("kept"))

    def without(left: Column, rule: Column) -> Column:
        """What is left after as many matches as there can be."""
        most = F.array_min(F.transform(rule["own"], lambda c: F.length(left) - F.length(F.replace(left, c, F.lit("")))))
        each = F.aggregate(F.array_repeat(F.lit(0), most), left, lambda rest, _: F.regexp_replace(rest, rule["pattern"], rule["kept"]))
        return F.when(F.size(rule["own"]) == 1, F.replace(left, rule["own"][0], F.lit(""))).otherwise(each)

    start = F.struct(F.array().cast("array<string>").alias("names"), F.array_join(F.transform(ids, lambda i: letters[i]), "").alias("left"))
    step = lambda done, rule: F.transform(
        F.array(without(done["left"], rule)),
        lambda left: F.struct(F.when(left != done["left"], F.array_append(done["names"], rule["name"])).otherwise(done["names"]).alias("names"), left.alias("left")),
    )[0]
    done = F.aggregate(F.array(*[written(*rule) for rule in RULES]), start, step)
    names = lambda d: F.when(d["left"] != "", F.array_append(d["names"], F.lit("unknown"))).otherwise(d["names"])
    return F.when(F.size(ids) > 0, F.array_distinct(F.transform(F.array(done), names)[0])).otherwise(F.array().cast("array<string>"))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentence_ids`` and ``licences`` for every row."""
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentence_ids"))
    return found.withColumn("licences", licences_of(F.col("sentence_ids")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence sentences and the licences of every document."""
    return find_licences(table(spark, folder, "documents"))
