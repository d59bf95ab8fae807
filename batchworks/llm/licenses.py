"""Licence texts and notices in documents.

Short licences are known by their whole text and long ones by their heading.
Headings and notices differ from one another by a word or a number only, so
beside the wording they must name the licence and its version exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from batchworks.llm.passages import Match, PassageIndex
from batchworks.llm.textbytes import flat_utf8, row_groups


class Template(NamedTuple):
    """Licence id, a wording, and a pattern that the found text must hold, in
    lower case and with single spaces."""

    license: str
    wording: str
    named: str = ""


_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    f"substantial portions of the Software. {_AS_IS} OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
    'above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL '
    "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
    "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
    "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
    "means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in "
    "the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and "
    "successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software "
    f"under copyright law. {_AS_IS} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

#: The GNU licences: id, name, version and date as their headings give them.
GNU = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_NOT_MORE = r"(?!\.?[0-9])"


def _notices() -> Iterator[Template]:
    for name in ("MIT", "BSD", "ISC"):
        for verb in ("Released", "Licensed"):
            yield Template(name, f"{verb} under the {name} License.", rf"\b{name.lower()} licen[sc]e")
    yield Template("Apache-2.0", "Licensed under the Apache License, Version 2.0.", rf"\bapache licen[sc]e,? (version |v\.? ?)?2\.0{_NOT_MORE}")
    yield Template("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS", r"\bapache license version 2\.0,")
    yield Template("MPL-2.0", "Mozilla Public License Version 2.0 ================================== 1. Definitions", r"\bmozilla public license version 2\.0\b")
    yield Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", rf"\bmozilla public licen[sc]e,? (version |v\.? ?)?2\.0{_NOT_MORE}")
    for name, words, version, date in GNU:
        number = re.escape(version) + (r"(\.0)?" if "." not in version else "")
        named = rf"\bgnu {words.lower()} public licen[sc]e,? (version |v\.? ?)?{number}{_NOT_MORE}"
        yield Template(name, f"This work is licensed under the GNU {words} Public License, version {version}.", named)
        yield Template(name, f"GNU {words} Public License Version {version}, {date} Copyright (C) {date[-4:]} Free Software Foundation, Inc.", named)
    for kind in CREATIVE_COMMONS:
        yield Template(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.", rf"\bcc[ -]{kind.lower()}[ -]4\.0{_NOT_MORE}")


def license_templates() -> list[Template]:
    """Whole short licences and their first sentences, headings, and notices."""
    texts = [Template("MIT", _MIT), Template("BSD-2-Clause", _BSD_START + _BSD_END), Template("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END)]
    texts += [Template("ISC", _ISC), Template("Unlicense", _UNLICENSE)]
    starts = [("MIT", _MIT, " (the"), ("BSD-3-Clause", _BSD_START, ": 1."), ("ISC", _ISC, ", provided"), ("Unlicense", _UNLICENSE, " Anyone")]
    return [*texts, *[Template(name, text[: text.index(end)]) for name, text, end in starts], *_notices()]


SCHEMA = "doc_id long, license string, start_byte long, end_byte long, coverage double"


def best_apart(matches: list[Match], sizes: list[int]) -> list[tuple[Match, float]]:
    """Of matches that overlap in a text the one that explains the most bytes, each
    edit counting twice against it; with it the share of the template that it covers."""
    scored = [(m, 1 - m.edits / sizes[m.item]) for m in matches]
    scored.sort(key=lambda x: (2 * x[0].edits - sizes[x[0].item], x[0].edits, x[0].item, x[0].start))
    kept: dict[int, list[tuple[Match, float]]] = {}
    for match, coverage in scored:
        own = kept.setdefault(match.row, [])
        if all(match.end <= other.start or match.start >= other.end for other, _ in own):
            own.append((match, coverage))
    return [x for own in kept.values() for x in own]


def names_license(text: bytes, match: Match, named: str) -> bool:
    """Whether the matched text, with its last word whole, names the licence."""
    end = match.end
    while end < len(text) and (text[end : end + 1].isalnum() or text[end : end + 2][1:].isdigit()):
        end += 1
    start = match.start
    while start > 0 and text[start - 1 : start].isalnum():
        start -= 1
    return not named or re.search(named, " ".join(text[start:end].decode("utf-8", "replace").lower().split())) is not None


def license_notices(docs: DataFrame, templates: Sequence[Template] | None = None, coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, start_byte, end_byte, coverage``: every place where a
    text holds at least ``coverage`` of a template's wording and names the
    licence as the template asks. Overlapping finds are settled for the one that
    explains the most text. A first sentence stands for its licence where the
    rest is missing; that of the BSD licences is taken for the three-clause one.
    Null and empty texts and empty tables have no finds; repeated rows repeat theirs.
    """
    templates = license_templates() if templates is None else list(templates)
    names, wordings, named = [t.license for t in templates], [" ".join(t.wording.split()).encode() for t in templates], [t.named for t in templates]
    shared = docs.sparkSession.sparkContext.broadcast(PassageIndex(wordings, 1 - coverage, window=6))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = [len(w) for w in wordings]
        for batch in batches:
            data, starts = flat_utf8(batch["text"])
            for first, last in row_groups(starts, 1 << 19):
                matches = shared.value.find(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first])
                rows = {m.row: data[starts[first + m.row] : starts[first + m.row + 1]].tobytes() for m in matches}
                found = best_apart([m for m in matches if names_license(rows[m.row], m, named[m.item])], sizes)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["doc_id"].take(pa.array([first + m.row for m, _ in found])),
                            pa.array([names[m.item] for m, _ in found]),
                            pa.array([m.start for m, _ in found], pa.int64()),
                            pa.array([m.end for m, _ in found], pa.int64()),
                            pa.array([c for _, c in found], pa.float64()),
                        ],
                        ["doc_id", "license", "start_byte", "end_byte", "coverage"],
                    )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
