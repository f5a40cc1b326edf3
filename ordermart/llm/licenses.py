"""Recognition of software and content licences in texts.

Texts are brought to a plain form and searched for the sentences of known licences.
What is left of a text is a short sequence of sentence identifiers, and a licence is
found where the identifiers of its rule follow each other in order. Rules are tried in
turn, and a match uses up its sentences, so a longer licence is not also reported as the
shorter one it contains. Machine-readable tags (``SPDX-License-Identifier``) name theirs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.quality_rules import let
from ordermart.sources.tables import read_table

#: Known licence sentences by identifier. Case, punctuation and spacing do not count.
SENTENCES = {
    "apache_notice": "Licensed under the Apache License, Version 2.0",
    "apache_notice_long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache_as_is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit_notice": "Released under the MIT License",
    "mit_licensed": "Licensed under the MIT License",
    "mit_grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit_condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3_notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3_grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2_grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl21_grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3_grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3_grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "epl2_notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "boost_notice": "Distributed under the Boost Software License, Version 1.0",
    "boost_grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "zlib_grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "unlicense_notice": "This is free and unencumbered software released into the public domain",
    "cc0_notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "mpl2_notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc_by_nc_notice": "Licensed under CC BY-NC 4.0",
    "cc_by_sa_notice": "Licensed under CC BY-SA 4.0",
    "cc_by_notice": "Licensed under CC BY 4.0",
}

#: Licences and the identifiers that make one up, in order; tried from the top.
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("Apache-2.0", ["apache_notice_long", "apache_as_is"]),
    ("Apache-2.0", ["apache_notice_long"]),
    ("Apache-2.0", ["apache_notice"]),
    ("MIT", ["mit_grant", "mit_condition"]),
    ("MIT", ["mit_notice"]),
    ("MIT", ["mit_licensed"]),
    ("ISC", ["isc_grant"]),
    ("GPL-3.0-or-later", ["gpl3_grant"]),
    ("GPL-3.0", ["gpl3_notice"]),
    ("GPL-2.0-or-later", ["gpl2_grant"]),
    ("LGPL-2.1-or-later", ["lgpl21_grant"]),
    ("LGPL-3.0-or-later", ["lgpl3_grant"]),
    ("AGPL-3.0-or-later", ["agpl3_grant"]),
    ("EPL-2.0", ["epl2_notice"]),
    ("BSL-1.0", ["boost_grant"]),
    ("BSL-1.0", ["boost_notice"]),
    ("Zlib", ["zlib_grant"]),
    ("Unlicense", ["unlicense_notice"]),
    ("CC0-1.0", ["cc0_notice"]),
    ("MPL-2.0", ["mpl2_notice"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_notice"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_notice"]),
    ("CC-BY-4.0", ["cc_by_notice"]),
]

#: The holder named by a licence sentence, in up to 20 words, and the words that stand for any holder.
HOLDER = (
    r"neither the names? of (?:[^ \n]+[ \n]+){1,20}?nor the names? of (?:its|their|the) contributors",
    "neither the name of the copyright holder nor the names of its contributors",
)
TAG = "SPDX-License-Identifier:"


def tagged_licenses(text: Column) -> Column:
    """Licences named by tags, in order; what follows WITH is an exception to a licence, not one itself."""
    named = F.regexp_extract_all(text, F.lit(rf"{TAG}[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)"), F.lit(1))
    each = F.flatten(F.transform(named, lambda x: F.split(F.regexp_replace(x, r"[()]+|\s+WITH\s+[^\s()]+", ""), r"\s+(?:OR|AND)\s+")))
    return F.when(F.contains(text, F.lit(TAG)), each).otherwise(F.array().cast("array<string>"))


def normalised(sentence: Column) -> Column:
    """Letters and digits only, in lower case, with single blanks between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(text: Column, names: Mapping[str, str]) -> Column:
    """Names of the known sentences in a text, in order; ``names`` has them by normalised sentence.

    A sentence begins and ends at a line break, or at a full stop, colon or other end mark
    that a blank follows. What stands between its words does not count: it may be wrapped
    over several lines, hold end marks itself, or stand behind comment marks.
    """
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"(?<=[.:!?;])\s+", "\n")
    marked = F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " ")
    marked = F.when(F.contains(marked, F.lit("contributors")), F.regexp_replace(marked, *HOLDER)).otherwise(marked)
    longest_first = "|".join(s.replace(" ", r"[ \n]+") for s in sorted(names, key=len, reverse=True))
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    found = F.regexp_extract_all(marked, F.lit(rf"\n ?({longest_first})(?= ?\n)"), F.lit(1))
    return F.transform(found, lambda s: F.try_element_at(table, normalised(s)))


def _pattern(marks: Sequence[str]) -> str:
    """The sentences of a rule, each written as one mark, in order.

    Other sentences may stand between them, but not the first one again: there the next
    licence begins. What stands between is captured, for it may belong to other licences.
    """
    return marks[0] + "".join(f"([^{marks[0]}{m}]*+){m}" for m in marks[1:])


def find_licenses(docs: DataFrame, known: Mapping[str, str] = SENTENCES, rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Licences of each document.

    ``docs`` needs the columns doc_id and text. Returns doc_id, the licence sentences in
    order, as often as they occur (sentence_ids), and the licences (licenses), each named
    once: first by sentences, in the order of the rules, then by tags. Other sentences may
    stand between those of a rule.
    NULL and empty texts have none. Repeated rows are all returned.
    """
    spark = docs.sparkSession
    forms = spark.range(1).select(*[normalised(F.lit(s)).alias(name) for name, s in known.items()]).first()
    marks = {name: chr(0xF0000 + i) for i, name in enumerate(known)}  # characters for private use
    table = F.create_map(*[F.lit(x) for pair in marks.items() for x in pair])
    patterns = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit(_pattern([marks[x] for x in ids])).alias("pattern"), F.lit("".join(f"${k}" for k in range(1, len(ids)))).alias("between"))
            for name, ids in rules
            if marks.keys() >= set(ids)
        ]
    )
    found = known_sentences(F.coalesce("text", F.lit("")), {forms[name]: name for name in known})

    def apply(state: Column, rule: Column) -> Column:
        matches = F.rlike(state["left"], rule["pattern"])
        return F.when(
            matches, F.struct(F.regexp_replace(state["left"], rule["pattern"], rule["between"]).alias("left"), F.array_append(state["names"], rule["name"]).alias("names"))
        ).otherwise(state)

    def named(ids: Column) -> Column:
        start = F.struct(F.array_join(F.transform(ids, lambda x: F.try_element_at(table, x)), "").alias("left"), F.array().cast("array<string>").alias("names"))
        licences = F.when(F.size(ids) > 0, F.array_distinct(F.aggregate(patterns, start, apply)["names"])).otherwise(F.array().cast("array<string>"))
        return F.struct(ids.alias("sentence_ids"), licences.alias("licenses"))

    both = F.array_distinct(F.concat("found.licenses", "tagged")).alias("licenses")
    tagged = tagged_licenses(F.coalesce("text", F.lit(""))).alias("tagged")
    return docs.select("doc_id", let(found, named).alias("found"), tagged).select("doc_id", "found.sentence_ids", both)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or contains."""
    return find_licenses(read_table(spark, folder, "documents"))
