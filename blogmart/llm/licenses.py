"""Licence detection by sentences: known sentences in a known order name a licence.

A text is cut into sentences, each is reduced to its lower-case letters and
digits, and known ones become identifiers.  Sentences that hold a name or a
version are known by their fixed parts.  Rules, from long to short, are
sequences of identifiers; a sentence that one rule has used up is not seen by
later ones, so the three clauses of one licence are not taken for the two of
another.  All steps are DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogmart.llm.tables import read_table

#: Sentences that licences and licence notices consist of.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-license": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertise": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

#: How a notice begins, in lower-case letters and digits.
_UNDER = r"(?:(?:this|the) [a-z ]{1,40} (?:is|are) )?(?:made )?(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?"
_VERSION = r"(?:version |v ?)?"
#: Names of licences in notices.
NAMES = {
    "MIT": "mit license",
    "ISC": "isc license",
    "Apache-2.0": f"apache license {_VERSION}2 0",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd) license",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd) license",
    "MPL-2.0": f"mozilla public license {_VERSION}2 0",
    "EPL-2.0": f"eclipse public license {_VERSION}2 0(?: which is available at .*)?",
    "BSL-1.0": f"boost software license {_VERSION}1 0",
    "CC-BY-SA-4.0": "(?:cc by sa 4 0|creative commons attribution share ?alike 4 0 international)(?: license)?",
    "CC0-1.0": "(?:cc0 1 0|creative commons (?:cc0|zero) 1 0)(?: universal)?(?: license)?",
}
#: Licences of the GNU project and their versions.
GNU = {
    "GPL": ("gnu general public license", ("2.0", "3.0")),
    "LGPL": ("gnu (?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("gnu affero general public license", ("3.0",)),
}


def _gnu_patterns() -> dict[str, str]:
    """Notices, headers and titles; a header may be cut in two before its version."""
    later, published = "or (?:at your option )?(?:any )?later(?: version)?", "as published by the free software foundation"
    patterns = {}
    for family, (name, versions) in GNU.items():
        terms = f"(?:.* )?you (?:can|may) redistribute it and or modify it under the terms of the {name}"
        patterns[f"{family}-terms"] = f"{terms} {published}"
        for version in versions:
            number = version.replace(".0", "(?: 0)?").replace(".", " ")
            said = f"{_VERSION}{number}(?: of the license)?"
            patterns |= {
                f"{family}-{version}-or-later": f"{terms} {published} (?:either )?{said} {later}|{_UNDER}{name} {said} {later}",
                f"{family}-{version}-only": f"{terms} (?:{published} {said}|{said} {published})(?: only)?|{_UNDER}{name} {said}(?: only)?",
                f"{family}-{version}-text": f"{name} version {number} [a-z]+ [0-9]{{4}}",
                f"{version}-or-later": f"(?:either )?version {number} of the license {later}",
                f"{version}-only": f"version {number}(?: of the license)?(?: only)?"}
    return patterns


#: Sentences with a name or version in them, as patterns of their lower-case letters and digits.
PATTERNS = _gnu_patterns() | {f"{licence}-notice": _UNDER + name for licence, name in NAMES.items()} | {
    "bsd-endorse": "(?:.* )?may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v(?:ersion)?(?: ?2 0)?",
    "mpl-text": "mozilla public license version 2 0",
    "apache-text": "apache license version 2 0 january 2004(?: https? www apache org licenses)?",
}


def _gnu_rules() -> list[tuple[tuple[str, ...], str]]:
    """A full text ends with a model header for programs, which is no statement of its own."""
    rules = []
    for family, (_, versions) in GNU.items():
        for version in versions:
            only, later, text = (f"{family}-{version}-{end}" for end in ("only", "or-later", "text"))
            rules += [((text, f"{family}-terms", f"{version}-or-later"), only), ((text, later), only), ((text,), only),
                      ((f"{family}-terms", f"{version}-or-later"), later), ((later,), later),
                      ((f"{family}-terms", f"{version}-only"), only), ((only,), only)]
    return rules


#: Sequences of sentences and the licence (SPDX identifier) that each stands for.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-keep-notice"), "MIT"),
    (("apache-header", "apache-comply"), "Apache-2.0"),
    (("isc-grant",), "ISC"),
    (("mit-notice",), "MIT"),
    (("mit-licensed",), "MIT"),
    (("apache-notice",), "Apache-2.0"),
    (("gpl-notice",), "GPL-3.0-only"),
    (("cc-by-nc-notice",), "CC-BY-NC-4.0"),
    (("cc-by-notice",), "CC-BY-4.0"),
    (("cc-by-license",), "CC-BY-4.0"),
    (("zlib-grant",), "Zlib"),
    (("boost-grant",), "BSL-1.0"),
    (("0bsd-grant",), "0BSD"),
    (("unlicense-grant",), "Unlicense"),
    (("mpl-subject",), "MPL-2.0"),
    (("mpl-text",), "MPL-2.0"),
    (("apache-text",), "Apache-2.0"),
    *_gnu_rules(),
    *[((f"{licence}-notice",), licence) for licence in NAMES],
]

#: Every known sentence has one of these words; other texts need no closer look.
TRIGGER = "(?i)licen[sc]e|permi|redistribut|copyright|public domain|under (?:the )?(?:cc|creative)"
#: Words of which every sentence known by its pattern has one.
_PATTERN_TRIGGER = "license|version|endorse|under (?:cc|creative|the c)"
#: A sentence ends at punctuation before white space, or at an empty line.
WRAPPED = r"(?<=[.:;!?])\s+|\n\s*\n"
#: The same, with every line a sentence of its own.
LINES = r"(?<=[.:;!?])\s+|\n"
#: What may lead a line of a comment or list: comment signs and item numbers.
LEADS = r"(?m)^[ \t]*(?:[#*/;%-]+|\(?\d{1,2}[.)])[ \t]+"


def _normal(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def sentence_ids(text: Column, boundary: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = F.create_map(*[F.lit(part) for name, sentence in SENTENCES.items()
                           for part in (_normal(sentence), name)])
    normal = F.transform(F.split(F.regexp_replace(text, LEADS, ""), boundary),
                         lambda sentence: F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")))

    def by_pattern(sentence: Column) -> Column:
        name = F
        for identifier, pattern in PATTERNS.items():
            name = name.when(sentence.rlike(f"^(?:{pattern})$"), identifier)
        return F.when(sentence.rlike(_PATTERN_TRIGGER), name)
    return F.filter(F.transform(normal, lambda sentence: F.coalesce(F.try_element_at(known, sentence), by_pattern(sentence))),
                    lambda name: name.isNotNull())


def matched_rules(ids: Column) -> Column:
    """Licences whose sentence sequence occurs, each sentence used by one rule only."""
    rules = F.array(*[F.struct(F.lit("".join(f"<{name}>" for name in names)).alias("ids"),
                               F.lit(licence).alias("licence")) for names, licence in RULES])
    start = F.struct(F.array_join(F.transform(ids, lambda name: F.concat(F.lit("<"), name, F.lit(">"))), "")
                     .alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = state["left"].contains(rule["ids"])
        return F.struct(
            F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))
    return F.aggregate(rules, start, apply, lambda state: F.array_distinct(state["found"]))


def licences(text: Column) -> Column:
    """Sorted SPDX identifiers of the licences that a text states or contains.

    A null or empty text has none.  Sentences may be wrapped over lines or stand on
    lines of their own; both readings count.
    """
    none = F.array().cast("array<string>")
    both = F.array_union(*[matched_rules(sentence_ids(text, boundary)) for boundary in (WRAPPED, LINES)])
    return F.when(F.coalesce(text.rlike(TRIGGER), F.lit(False)), F.array_sort(both)).otherwise(none)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences found in its text and whether there are any."""
    return read_table(spark, data_dir, "documents") \
        .select("doc_id", licences(F.col("text")).alias("licences")) \
        .withColumn("licensed", F.size("licences") > 0)
