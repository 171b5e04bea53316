"""Main text of pages and licence recognition. All pages and documents are made up."""

import itertools
import random
import textwrap

import pytest

from skyledger.llm import license_rules, main_text

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a></header>
<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport &amp; more</a></ul></nav>
<div class="cookie-banner">We use cookies to improve this site.</div>
<main><article><h1>A  quiet
river</h1><p>The river &quot;Lune&quot; rose by 3&nbsp;cm in the night, and nobody slept.
<p>Short one.</p><script>var p = "<p>not text</p>";</script>
<pre>two   spaces</pre><ul><li>first point of the list</li><li>second point of the list</li></ul>
<!-- <p>hidden remark</p> --></article>
<section id="comments"><p>Great article, thank you so much for writing all of this down!</p></section></main>
<aside class="sidebar"><p>Most read this week: ten ways to sleep better in the summer.</p></aside>
<footer><p>© 2024 Site. All rights reserved by the people who made it.</p></footer></body></html>"""


def test_article_stays_and_boilerplate_goes():
    assert main_text.main_text(PAGE) == "\n".join([
        "A quiet river", 'The river "Lune" rose by 3 cm in the night, and nobody slept.', "Short one.",
        "two spaces", "first point of the list", "second point of the list"])


def test_article_stays_without_end_tags():
    want = main_text.main_text(PAGE)
    assert main_text.main_text(PAGE.replace("</head>", "")) == want
    assert main_text.main_text(PAGE.replace("</head><body>", "")) == want
    assert main_text.main_text(PAGE.replace("<head>", "<head><meta charset=utf-8><link href=x>")) == want
    for left_open in ["<noscript><img src=x>", "<template>", "<svg><path d=''>", "<svg viewBox='0'/>"]:
        assert main_text.main_text(PAGE.replace("<main>", left_open + "<main>")) == want, left_open
    for whole in ["<noscript><p>Please turn on scripts to read this page.</p></noscript>",
                  "<template><p>Please fill in the text of this page.</p></template>",
                  "<svg><title>A</title><text>Words in a drawing, not text.</text>"
                  "<foreignObject><p>Nor are these.</p></foreignObject></svg>"]:
        assert main_text.main_text(PAGE.replace("<p>Short", whole + "<p>Short")) == want, whole


def test_cut_is_the_cheapest_of_all_labellings():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(0, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2)
                 if rng.random() < 0.5]
        cost = lambda keep: (sum(abs(s) for s, k in zip(scores, keep) if (s > 0) != k)
                             + sum(c for a, b, c in edges if keep[a] != keep[b]))
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.cheapest_labels(scores, edges)) == pytest.approx(best)


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "<p>The text at the bottom of it all is still text.</p>"
    pages = [None, "", "<", "<p", "no markup at all, only a sentence of some length.", deep, PAGE, PAGE]
    rows = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)],
                                 "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert got[0] == got[1] == "" and len(got) == len(pages)
    assert got[5] == "The text at the bottom of it all is still text."
    assert got[6] == got[7] == main_text.main_text(PAGE)
    assert main_text.extract_main_text(rows.where("false")).count() == 0


def test_licences_by_sentence_and_order(spark):
    known = license_rules.SENTENCES
    text = lambda *names: ". ".join(known[n].capitalize() for n in names) + "."
    cases = [
        (text("mit-title", "mit-grant", "mit-condition"), ["MIT"]),
        (text("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), ["BSD-3-Clause"]),
        (text("bsd-grant", "bsd-source", "bsd-binary"), ["BSD-2-Clause"]),
        (text("bsd-binary", "bsd-grant"), []),  # not in the order of any rule
        ("Some story.\nLicensed under the MIT License.\nMore of it. All rights reserved.",
         ["All-rights-reserved", "MIT"]),
        ("They talked about the mit license all night.", []),
        ("", []), (None, []), ("x " * 50_000 + ". Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"])]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)] + [(0, cases[0][0], "x")],
                                 "doc_id long, text string, licences string")
    rows = license_rules.find_licences(docs).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert r.licences == cases[r.doc_id][1], r.text[:80]
    assert license_rules.find_licences(docs.where("false")).count() == 0


#: Every known sentence as its licence or notice spells and wraps it.
ORIGINALS = [
    ("Apache-2.0", ["apache-notice"], "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", ["apache-notice-long", "apache-compliance", "apache-copy"],
     """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", ["apache-title"], "Apache License, Version 2.0, January 2004"),
    ("Apache-2.0", ["apache-title"],
     "        Apache License\n   Version 2.0, January 2004\n\nTerms"),
    ("Apache-2.0", ["apache-title-site"],
     """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("Apache-2.0", ["spdx-Apache-2.0"], "// Copyright the authors\n// SPDX-License-Identifier: Apache-2.0\npackage a"),
    ("MIT", ["spdx-MIT"], "# SPDX-License-Identifier: MIT\nimport os"),
    ("GPL-3.0", ["spdx-GPL-3.0-only"], "/* SPDX-License-Identifier: GPL-3.0-only */\nint x;"),
    ("MIT", ["mit-notice"], "Licensed under the MIT license."),
    ("MIT", ["mit-released"], "Released under the MIT License."),
    ("MIT", ["mit-title", "mit-grant", "mit-condition"], """The MIT License (MIT)

Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"],
     """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("GPL-3.0", ["GPL-3.0-notice"],
     "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", ["GPL-3.0-later"],
     """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
    ("GPL-3.0", ["GPL-terms", "later-3.0"],
     """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 3 of the License, or
(at your option) any later version."""),
    ("CC-BY-4.0", ["cc-by"], "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", ["cc-by-sa"], "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", ["cc-by-nc"], "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", ["cc-by-long"],
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"],
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", ["cc0"], "This work is dedicated to the public domain."),
    ("All-rights-reserved", ["reserved"], "Copyright 2020 Nobody. All rights reserved."),
    ("ISC", ["isc-grant"], """Copyright (c) 2020 Nobody

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("ISC", ["isc-grant-old"], """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", ["mpl2-form"], """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", ["unlicense"], "This is free and unencumbered software released into the public domain."),
]
GNU_NAMES = [("GPL", "2.0", "GNU General Public License"), ("GPL", "3.0", "GNU General Public License"),
             ("LGPL", "2.1", "GNU Lesser General Public License"),
             ("LGPL", "3.0", "GNU Lesser General Public License"),
             ("AGPL", "3.0", "GNU Affero General Public License")]
for short, version, name in GNU_NAMES:
    licence, number = f"{short}-{version}", version.removesuffix(".0")
    notice = ("This library is free software; you can redistribute it and/or modify it under the terms of the\n"
              f"{name}%s as published by the Free Software Foundation%s")
    later = f" either\nversion {number} of the License, or (at your option) any later version."
    ORIGINALS += [
        (licence, [f"{short}-terms", f"later-{version}"], notice % ("", ";" + later)),
        (licence, [f"{licence}-later"], notice % ("", "," + later)),
        (licence, [f"{licence}-only"], notice % (f" version {number}", ".")),
        (licence, [f"{licence}-notice"], f"This work is licensed under the {name}, version {number}."),
        *[(licence, [f"spdx-{licence}{end}"], f"SPDX-License-Identifier: {licence}{end}")
          for end in ("", "-only", "-or-later")]]
ORIGINALS += [(tag, [f"spdx-{tag}"], f"SPDX-License-Identifier: {tag}") for tag in (
    "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "ISC", "MPL-2.0",
    "Unlicense")]


def in_comment(text, first, mark, last):
    """A file with ``text`` as a comment below a line of copyright, and code below it."""
    lines = ["Copyright (c) 2020 Nobody", "", *text.split("\n")]
    return "\n".join([*first, *[(mark + line).rstrip() for line in lines], *last, "import os", ""])


def wrapped(text, width):
    return "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))


def test_licences_in_comments_and_wrapped_otherwise(spark):
    styles = [([], "// ", []), ([], "# ", []), (["/*"], " * ", [" */"]), (["<!--"], "", ["-->"]), ([], ";; ", []),
              ([], "-- ", [])]
    cases = [(licence, in_comment(text, *style)) for licence, _, text in ORIGINALS for style in styles]
    cases += [(licence, in_comment(wrapped(text, width), *styles[2])) for licence, names, text in ORIGINALS
              for width in (40, 57, 66, 71, 90, 120) if not names[0].startswith("spdx")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    rows = {r.doc_id: r.licences for r in license_rules.find_licences(docs).collect()}
    missed = [(licence, rows[i], text) for i, (licence, text) in enumerate(cases) if rows[i] != [licence]]
    assert not missed, (len(missed), missed[:3])


def test_every_known_sentence_is_found_in_its_original_spelling(spark):
    docs = spark.createDataFrame([(i, t) for i, (_, _, t) in enumerate(ORIGINALS)], "doc_id long, text string")
    rows = {r.doc_id: (r.licences, r.licence_sentences) for r in license_rules.find_licences(docs).collect()}
    assert [rows[i] for i in range(len(ORIGINALS))] == [([licence], names) for licence, names, _ in ORIGINALS]
    assert {n for _, names, _ in ORIGINALS for n in names} == set(license_rules.SENTENCES)
