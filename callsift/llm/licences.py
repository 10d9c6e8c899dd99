"""Licence texts and notices, recognised sentence by sentence.

Sentences are normalised to lower-case words and looked up among known licence sentences.
The identifiers found, in order, are matched against ordered rules: a licence is
recognised where the sentences of one of its rules follow one another with few others
between. Longer rules win, so a full licence text is not reported as its short notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import read_table

#: Known sentences by identifier. Notices name a licence; the others are parts of licence texts.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl2-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl3-library-grant": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-no-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "Licensed under CC0 1.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}
#: Licences by the sentences that must follow one another.
RULES = (
    ("Apache-2.0", ("apache-grant", "apache-copy", "apache-as-is")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl3-grant", "gpl-no-warranty")),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-2.0-or-later", ("gpl2-grant", "gpl-no-warranty")),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("LGPL-2.0-or-later", ("lgpl2-grant",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-library-grant",)),
    ("AGPL-3.0-or-later", ("agpl3-grant",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("Unlicense", ("unlicense-grant",)),
)
#: Every licence may also be stated by its identifier on a line of its own.
IDENTIFIERS = {f"spdx-{licence}": licence for licence, _ in RULES}
SENTENCES |= {name: f"SPDX-License-Identifier: {licence}" for name, licence in IDENTIFIERS.items()}
RULES += tuple((licence, (name,)) for name, licence in IDENTIFIERS.items())
#: Every known sentence has one of these in lower case, so texts without any need no splitting.
ANCHORS = re.compile("licen|permission|copyright|redistribut|warrant|unencumbered")
MAX_GAP = 6

# White space after a run of punctuation that holds the end of a sentence, or a blank line.
_BREAK = re.compile(r"(?<![^\w\s])(?=[^\w\s.:!?]*+[.:!?])[^\w\s]++\s+|\n\s*\n")
_WORD = re.compile(r"[a-z0-9]+")
# What may differ in a known sentence: the work that is licensed, and the holder whose name is protected.
_SUBJECT = re.compile(r"^(?:this|the) (?:[a-z0-9]+ ){1,4}?(?:is|are) (?=(?:licensed|released) under )")
_HOLDER = re.compile(r"\b(neither\s+the\s+names?\s+of)\s[^;]{1,200}?\snor\s+the\s+names?\s+of\s+(?:its|their|any)\s", re.I)


def normalised(sentence: str) -> str:
    """Lower-case letters and digits in words, so that punctuation, markup and line breaks don't matter.

    'This project is licensed under' counts as 'licensed under'.
    """
    return _SUBJECT.sub("", " ".join(_WORD.findall(sentence.lower())))


def _beginnings(known: dict[str, str]) -> set[str]:
    """Every run of whole words that a known sentence begins with."""
    return {" ".join(words[:n]) for words in map(str.split, known) for n in range(1, len(words) + 1)}


def _sentences(text: str, known: dict[str, str], beginnings: set[str]) -> list[tuple[int, str]]:
    """(place, identifier) of the known sentences of a text, in order; the place counts all sentences.

    A known sentence may begin at any line and go on over following lines, blank ones and
    empty comment lines included.
    """
    out = []
    text = _HOLDER.sub(r"\1 the copyright holder nor the names of its ", text)
    ends = [0, *(m.end() for m in _BREAK.finditer(text)), len(text)]
    pieces = [(place, words) for place, (a, b) in enumerate(zip(ends, ends[1:])) for line in text[a:b].splitlines() if (words := normalised(line))]
    i = 0
    while i < len(pieces):
        joined, found, after = pieces[i][1], None, i + 1
        # The longest join of pieces that is known wins.
        for end in range(i + 1, len(pieces) + 1):
            if joined not in beginnings:
                break
            if joined in known:
                found, after = known[joined], end
            if end < len(pieces):
                joined += " " + pieces[end][1]
        if found is not None:
            out.append((pieces[i][0], found))
        i = after
    return out


def match_rules(found: list[tuple[int, str]]) -> list[str]:
    """Licences whose rules the identifiers meet, longer rules first; a sentence serves one rule."""
    free, out = [(i, *f) for i, f in enumerate(found)], []
    for licence, rule in sorted(RULES, key=lambda r: -len(r[1])):
        start = 0
        while start < len(free):
            taken, last = [], None
            for i in range(start, len(free)):
                _, place, name = free[i]
                if last is not None and place - last > MAX_GAP:
                    break
                if name == rule[len(taken)]:
                    taken.append(i)
                    last = place
                    if len(taken) == len(rule):
                        break
            if len(taken) == len(rule):
                out.append((free[taken[0]][0], licence))
                free = [x for i, x in enumerate(free) if i not in taken]
            else:
                start = (taken[0] if taken else len(free)) + 1
    return [licence for _, licence in sorted(out)]


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (in order, repeats kept) and ``sentences`` (identifiers in order) of every document.

    A null or empty text has neither. Rows are returned one for one, equal ones too; no
    other columns are looked at.
    """
    known = {normalised(s): name for name, s in SENTENCES.items()}
    beginnings = _beginnings(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_sentences(t, known, beginnings) if t and ANCHORS.search(t.lower()) else [] for t in batch.column(1).to_pylist()]
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(match_rules, found), strings), pa.array([[n for _, n in f] for f in found], strings)], ["doc_id", "licences", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(run, "doc_id bigint, licences array<string>, sentences array<string>")


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
