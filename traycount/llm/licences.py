"""Find licence statements and notices by the word pairs they share with templates.

A document is compared line by line, paragraph by paragraph and as a whole, and
by runs of words about as long as a template, wherever in the text they start. The
Dice coefficient of two sets of word pairs can only reach the threshold if they share
enough of the template's pairs, which rules out most templates before any comparison.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence and the names that statements give it. One without a version stands for texts that give none.
NAMES = {
    "MIT": ["MIT License", "MIT-License", "Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache": ["Apache License", "Apache Software License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL": ["Mozilla Public License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License, v. 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL": ["Eclipse Public License"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0 1.0"],
}

_GNU = {"GPL": ("General", "1.0 2.0 3.0"), "LGPL": ("Lesser General", "2.1 3.0"), "AGPL": ("Affero General", "3.0"), "GFDL": ("Free Documentation", "1.1 1.2 1.3")}
for _short, (_kind, _versions) in _GNU.items():
    _long = f"GNU {_kind} License" if _short == "GFDL" else f"GNU {_kind} Public License"
    NAMES[_short] = [_long, f"GNU {_short}", f"{_short} License"]
    for _v in _versions.split():
        _n = _v.removesuffix(".0")
        NAMES[f"{_short}-{_v}"] = [f"{_long}, version {_n}", f"{_long} v{_n}", f"{_long} {_v}", f"GNU {_short} version {_n}", f"GNU {_short} v{_n}", f"{_short} version {_n}", f"{_short} v{_n}", f"{_short}-{_v}"]
NAMES["LGPL-2.0"] = ["GNU Library General Public License", "GNU Library General Public License, version 2"]

for _short in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    for _v in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
        _long = _short.replace("BY", "Attribution").replace("SA", "ShareAlike").replace("NC", "NonCommercial").replace("ND", "NoDerivatives" if _v == "4.0" else "NoDerivs")
        NAMES[f"CC-{_short}-{_v}".rstrip("-")] = [f"CC {_short} {_v}", f"Creative Commons {_long} {_v or 'License'}"]

_FREE = "you can redistribute it and/or modify it under the terms of the GNU"
_LATER = "or (at your option) any later version."
#: Licence and a sentence of its text, or of the notice that its authors ask for.
NOTICES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT-0", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-1.0", f"This program is free software; {_FREE} General Public License as published by the Free Software Foundation; either version 1, {_LATER}"),
    ("GPL-2.0", f"This program is free software; {_FREE} General Public License as published by the Free Software Foundation; either version 2 of the License, {_LATER}"),
    ("GPL-2.0", f"This program is free software; {_FREE} General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", f"This program is free software: {_FREE} General Public License as published by the Free Software Foundation, either version 3 of the License, {_LATER}"),
    ("GPL-3.0", f"This program is free software: {_FREE} General Public License version 3 as published by the Free Software Foundation."),
    ("AGPL-3.0", f"This program is free software: {_FREE} Affero General Public License as published by the Free Software Foundation, either version 3 of the License, {_LATER}"),
    ("LGPL-2.0", f"This library is free software; {_FREE} Library General Public License as published by the Free Software Foundation; either version 2 of the License, {_LATER}"),
    ("LGPL-2.1", f"This library is free software; {_FREE} Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, {_LATER}"),
    ("LGPL-3.0", f"This library is free software: {_FREE} Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, {_LATER}"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: What comes before the name where a text is put under a licence; a name alone may be no more than a mention.
LEADS = ("under", "under the", "under a", "terms of the")
#: Statements that may give a licence by its short name alone.
STATEMENTS = ("SPDX-License-Identifier: {}", "License: {}", "{} licensed", "licensed under {}", "released under {}", "distributed under {}")
_SHORT = [(name, name) for name in NAMES] + [(f"{kind}-{v}", f"{kind}v{v.removesuffix('.0')}") for kind, (_, versions) in _GNU.items() for v in versions.split()]
TEMPLATES = (
    NOTICES
    + [(licence, f"{lead} {name}") for licence, names in NAMES.items() for name in names for lead in LEADS]
    + [(licence, statement.format(short)) for licence, short in _SHORT for statement in STATEMENTS]
)

#: Words so frequent in any English text that they say nothing about licences.
EVERYDAY = set("a all and any are as at be by can for from in is it not of on or that the this to under was with you".split())


def _pairs(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return list(dict.fromkeys(" ".join(x) for x in zip(words, words[1:])))


def telling_words(templates: list[tuple[str, str]], threshold: float) -> list[str]:
    """Words of which any text that reaches ``threshold`` with a template has at least one.

    Such a text shares at least threshold / (2 - threshold) of the template's pairs,
    so words that touch more than the rest of its pairs can't all be missing.
    """
    chosen: set[str] = set()
    for _, text in sorted(templates, key=lambda t: len(t[1])):
        pairs = [p.split() for p in _pairs(text)]
        needed = len(pairs) - ceil(threshold / (2 - threshold) * len(pairs) - 1e-9) + 1
        while sum(bool(chosen & set(p)) for p in pairs) < needed:
            open_pairs = [p for p in pairs if not chosen & set(p)]
            counts = Counter(w for p in open_pairs for w in set(p))
            chosen.add(max(counts, key=lambda w: (w not in EVERYDAY, counts[w], len(w), w)))
    return sorted(chosen)


def _named(value: Column, use) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _text_pairs(text: Column) -> Column:
    """Pairs of neighbouring words in their order."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")
    # The last word has no successor; its lone entry has no space in it.
    return _named(words, lambda w: F.filter(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)), lambda p: p.contains(" ")))


def _runs(own: Column, pairs: Column) -> Column:
    """Runs of ``own`` from once to one and a half times as long as a template of these ``pairs``.

    One more shared pair at either end never lowers the Dice coefficient, so
    runs need to start and end only where a row of shared pairs does.
    """
    n = F.size(pairs)

    def between(shared: Column) -> Column:
        starts = F.filter(shared, lambda p, k: ~F.coalesce(F.get(shared, k - 1) == p - 1, F.lit(False)))
        ends = F.filter(shared, lambda p, k: ~F.coalesce(F.get(shared, k + 1) == p + 1, F.lit(False)))

        def from_start(ends: Column, start: Column, k: Column) -> Column:
            lengths = F.transform(F.slice(ends, k + 1, n), lambda end: end - start + 1)
            lengths = F.concat(F.array(n), F.filter(lengths, lambda x: (x > n) & (2 * x <= 3 * n)))
            return F.transform(lengths, lambda x: F.slice(own, start + 1, x))

        return _named(ends, lambda e: F.flatten(F.transform(starts, lambda start, k: from_start(e, start, k))))

    places = F.filter(F.transform(own, lambda p, k: F.when(F.array_contains(pairs, p), k)), lambda k: k.isNotNull())
    return _named(places, between)


def _matches(text: Column, templates: list[tuple[str, str]], threshold: float) -> Column:
    """dice, licence and shared pairs of each template that some part of the text matches, at its best place."""
    low = threshold / (2 - threshold)
    sets = [{"licence": licence, "pairs": _pairs(t)} for licence, t in templates]
    known = F.from_json(F.lit(json.dumps(sets)), "array<struct<licence: string, pairs: array<string>>>")
    any_pair = F.split(F.lit("|".join(sorted({p for s in sets for p in s["pairs"]}))), "\\|")
    parts = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, "\n\\s*\n"), F.array(text)))

    def score(part: Column, pairs: Column, least: Column) -> Column:
        shared = F.array_intersect(part, pairs)
        size = F.greatest(F.size(F.array_distinct(part)), least)
        return _named(shared, lambda s: F.struct((2 * F.size(s) / (size + F.size(pairs))).alias("dice"), s.alias("shared")))

    def best(t: Column, own: Column, parts: Column) -> Column:
        pairs = t["pairs"]
        fits = F.filter(parts, lambda p: (F.size(p) >= F.size(pairs) * low) & (F.size(p) * low <= F.size(pairs)))
        # A run has text around it, so one cut shorter than the template counts as long as that.
        scored = F.concat(F.transform(fits, lambda p: score(p, pairs, F.lit(0))), F.transform(_runs(own, pairs), lambda r: score(r, pairs, F.size(pairs))))
        return _named(F.array_max(scored), lambda m: F.struct(m["dice"].alias("dice"), t["licence"].alias("licence"), m["shared"].alias("shared")))

    def against(own: Column) -> Column:
        seen = F.array_intersect(own, any_pair)
        likely = _named(seen, lambda s: F.filter(known, lambda t: (F.size(s) >= F.size(t["pairs"]) * low) & (F.size(F.array_intersect(s, t["pairs"])) >= F.size(t["pairs"]) * low)))
        pair_sets = F.transform(parts, lambda p: F.array_distinct(_text_pairs(p)))
        compared = lambda found: _named(pair_sets, lambda p: F.transform(found, lambda t: best(t, own, p)))
        return _named(likely, lambda found: F.when(F.size(found) > 0, F.filter(compared(found), lambda m: m["dice"] >= threshold)))

    return _named(_text_pairs(text), against)


def _own_matches(matches: Column) -> Column:
    """Matches without those that owe all their shared pairs to the text of another, fuller match."""

    def fuller(other: Column, m: Column) -> Column:
        more = F.size(other["shared"]) > F.size(m["shared"])
        closer = (F.size(other["shared"]) == F.size(m["shared"])) & (other["dice"] > m["dice"])
        return (more | closer) & (F.size(F.array_except(m["shared"], other["shared"])) == 0)

    return _named(matches, lambda all_: F.filter(all_, lambda m: ~F.exists(all_, lambda other: fuller(other, m))))


def scan_licences(docs: DataFrame, threshold: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the licences found in it.

    Returns doc_id, licence and dice of the best match (null if none reaches
    ``threshold``; of equal ones the last by name), and licences, all that were found, sorted.
    A null or empty text has none. Case, punctuation, line breaks and comment
    marks don't matter, nor does other text around a notice.
    """
    text = F.col("text")
    telling = "(?i)(?<![a-z0-9])(?:" + "|".join(telling_words(templates, threshold)) + ")(?![a-z0-9])"
    found = F.when(text.rlike(telling), _own_matches(_matches(text, templates, threshold)))

    def result(m: Column) -> Column:
        best = F.array_max(F.transform(m, lambda x: F.struct(x["dice"].alias("dice"), x["licence"].alias("licence"))))
        names = F.array_sort(F.array_distinct(F.transform(m, lambda x: x["licence"])))
        return F.struct(best.alias("best"), F.coalesce(names, F.array().cast("array<string>")).alias("licences"))

    return docs.select("doc_id", _named(found, result).alias("r")).select("doc_id", F.col("r.best.licence").alias("licence"), F.col("r.best.dice").alias("dice"), F.col("r.licences").alias("licences"))
