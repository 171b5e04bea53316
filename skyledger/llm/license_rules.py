"""Licences that documents state, recognised sentence by sentence.

A document is cut into sentences, which are normalised and looked up in a table of known
licence sentences. What is left of a document is the sequence of their identifiers. Ordered
rules say which sequences mean which licence: long texts need several sentences in order,
short notices only one.

The sentence and rule tables are fixed and small, so they are broadcast; of the documents,
only recognised sentences are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skyledger.llm.text import let, read_table, row_id

#: Known licence sentences in lower case, with every other run of characters as one space.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-long": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-title-site": "apache license version 2 0 january 2004 http www apache org licenses",
    "mit-notice": "licensed under the mit license",
    "mit-released": "released under the mit license",
    "mit-title": "the mit license mit",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this "
                 "software and associated documentation files the software to deal in the software "
                 "without restriction including without limitation the rights to use copy modify "
                 "merge publish distribute sublicense and or sell copies of the software and to "
                 "permit persons to whom the software is furnished to do so subject to the "
                 "following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all "
                     "copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are "
                 "permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of "
                  "conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list "
                  "of conditions and the following disclaimer in the documentation and or other "
                  "materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be "
                 "used to endorse or promote products derived from this software without specific "
                 "prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or "
                 "without fee is hereby granted provided that the above copyright notice and this "
                 "permission notice appear in all copies",
    "isc-grant-old": "permission to use copy modify and distribute this software for any purpose with or "
                     "without fee is hereby granted provided that the above copyright notice and this "
                     "permission notice appear in all copies",
    "mpl2-form": "this source code form is subject to the terms of the mozilla public license v",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-long": "this work is licensed under a creative commons attribution sharealike 4 0 "
                     "international license",
    "cc0": "this work is dedicated to the public domain",
    "reserved": "all rights reserved",
}

#: Licence, and the sentences that state it in this order with no other known one between.
#: Earlier rules win: what they match is not matched again.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice-long", "apache-compliance", "apache-copy"]),
    *[(licence, [sentence]) for licence, sentence in [
        ("Apache-2.0", "apache-notice"), ("Apache-2.0", "apache-notice-long"),
        ("Apache-2.0", "apache-title"), ("Apache-2.0", "apache-title-site"), ("MIT", "mit-notice"),
        ("MIT", "mit-released"), ("MIT", "mit-title"), ("ISC", "isc-grant"), ("ISC", "isc-grant-old"),
        ("MPL-2.0", "mpl2-form"), ("Unlicense", "unlicense"),
        ("CC-BY-4.0", "cc-by"), ("CC-BY-4.0", "cc-by-long"), ("CC-BY-SA-4.0", "cc-by-sa"),
        ("CC-BY-SA-4.0", "cc-by-sa-long"), ("CC-BY-NC-4.0", "cc-by-nc"), ("CC0-1.0", "cc0"),
        ("All-rights-reserved", "reserved")]],
]

#: The GNU licences share their notices but for the name and the version.
GNU = {"GPL": ("gnu general public license", ["2.0", "3.0"]),
       "LGPL": ("gnu lesser general public license", ["2.1", "3.0"]),
       "AGPL": ("gnu affero general public license", ["3.0"])}
_TERMS = "you can redistribute it and or modify it under the terms of the"
_PUBLISHED = "as published by the free software foundation"
for _short, (_name, _versions) in GNU.items():
    SENTENCES[f"{_short}-terms"] = f"{_TERMS} {_name} {_PUBLISHED}"
    for _version in _versions:
        _number = _version.removesuffix(".0").replace(".", " ")
        _later = f"either version {_number} of the license or at your option any later version"
        SENTENCES |= {f"later-{_version}": _later,
                      f"{_short}-{_version}-later": f"{_TERMS} {_name} {_PUBLISHED} {_later}",
                      f"{_short}-{_version}-only": f"{_TERMS} {_name} version {_number} {_PUBLISHED}",
                      f"{_short}-{_version}-notice": f"this work is licensed under the {_name} version {_number}"}
        RULES += [(f"{_short}-{_version}", names) for names in (
            [f"{_short}-terms", f"later-{_version}"], [f"{_short}-{_version}-later"],
            [f"{_short}-{_version}-only"], [f"{_short}-{_version}-notice"])]

#: Every licence with an SPDX identifier can be stated by a tag; those of GNU say which versions.
for _licence in sorted({licence for licence, _ in RULES} - {"All-rights-reserved"}):
    for _suffix in ["", "-only", "-or-later"] if _licence.split("-")[0] in GNU else [""]:
        _tag = f"{_licence}{_suffix}"
        SENTENCES[f"spdx-{_tag}"] = "spdx license identifier " + _tag.lower().replace("-", " ").replace(".", " ")
        RULES.append((_licence, [f"spdx-{_tag}"]))

#: Words with a capital that licence sentences have in their middle, where a line may be wrapped.
INNER = ("Affero|Apache|Attribution|BY|CC|Code|Commons|Creative|Form|Foundation|Free|General|GNU|International|January|"
         "Lesser|License|MIT|Mozilla|Public|ShareAlike|Software|Source|Version")

#: Sentences end at a mark before white space, at an empty line, and at a line break before a
#: capital: licence texts are often wrapped, and a wrapped line mostly goes on in lower case or with
#: an INNER word. The marks that open a line of a comment count as white space there, and a
#: comment ends with its last line.
#: An SPDX tag is a sentence from its name to the end of its line, as code may stand around it.
SENTENCE_END = (r"(?<=[.!?;:])(?<![;\n];)(?<!SPDX-License-Identifier:)\s+"
                r"|\n[\s/*#;%!<>-]*(?=[\n\p{Lu}])(?!(?:" + INNER + r")\b)"
                r"|\n(?<=(?:^|\n)[ \t]{0,20}(?://|#|;|--|%)[^\n]{0,200}\n)(?![\s/*#;%-])"
                r"|(?=SPDX-License-Identifier:)|\n(?<=SPDX-License-Identifier:[^\n]{1,80}\n)")


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def licences_of(sequence: Column) -> Column:
    """The licences that an array of sentence identifiers states, sorted.

    Each rule rewrites the sequence: what it matches is replaced by the licence's name.
    """
    state = F.concat(F.lit("|"), F.array_join(sequence, "||"), F.lit("|"))
    for licence, ids in RULES:
        state = F.replace(state, F.lit("".join(f"|{i}|" for i in ids)), F.lit(f"={licence}="))
    return let(state, lambda s: F.array_sort(F.array_distinct(
        F.regexp_extract_all(s, F.lit("=([^=|]+)="), 1))))


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licence_sentences``, the identifiers of known licence sentences in
    ``text`` in order, and ``licences``, those that they state. Both are empty for texts without
    any, NULL texts too. Input columns of these names give way."""
    known = docs.sparkSession.createDataFrame(
        [(text, name) for name, text in SENTENCES.items()], "sentence string, name string")
    rows = docs.drop("licence_sentences", "licences")
    at = rows.select(row_id(rows).alias("id"), F.posexplode(F.split("text", SENTENCE_END)).alias(
        "pos", "sentence")).withColumn("sentence", normalised(F.col("sentence")))
    # Rows that agree in every column give the same set of positions once.
    found = (at.join(F.broadcast(known), "sentence").groupBy("id")
             .agg(F.sort_array(F.collect_set(F.struct("pos", "name")))["name"].alias("names")))
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc"),
                       row_id(rows).alias("id"))
    none = F.array().cast("array<string>")
    return (rows.join(found, "id", "left").withColumn("names", F.coalesce("names", none))
            .select("doc.*", F.col("names").alias("licence_sentences"),
                    F.when(F.size("names") > 0, licences_of(F.col("names"))).otherwise(none)
                    .alias("licences")))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the known licence sentences in it and the licences that they state."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licences(docs).drop("text")
