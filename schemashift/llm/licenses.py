"""License scans: template markup compiled into automata over a text's words.

A template is license wording with two kinds of markup: `[[...]]` marks words
that may be left out, `{{n}}` stands for up to n words of the user's own, such
as a year or a name. A text is accepted where all mandatory words follow one
another exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.llm.shingles import LETTERS_DIGITS, text_blocks, word_spans

# License names that count wherever they are mentioned.
PHRASES: dict[str, str] = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: [[1.]] Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution. """
_BSD_NAMES = """[[3.]] Neither the name of {{12}} nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """This software is provided by {{10}} "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose
    are disclaimed. In no event shall {{10}} be liable for any direct, indirect, incidental, special, exemplary,
    or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of
    use, data, or profits; or business interruption) however caused and on any theory of liability, whether in
    contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of
    this software, even if advised of the possibility of such damage."""

# Published licenses, in their whole wording.
LICENSES: dict[str, str] = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice [[(including
        the next paragraph)]] shall be included in all copies or substantial portions of the Software. The
        Software is provided "as is", without warranty of any kind, express or implied, including but not limited
        to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
        shall {{10}} be liable for any claim, damages or other liability, whether in an action of contract, tort
        or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the
        Software.""",
    "isc-text": """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies. The software is provided "as is" and {{10}} disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness. In no event shall {{10}} be
        liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting
        from loss of use, data or profits, whether in an action of contract, negligence or other tortious action,
        arising out of or in connection with the use or performance of this software.""",
    "bsd-2-clause-text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
}

# Published notices that point to a license.
NOTICES: dict[str, str] = {
    "mit-notice": "[[{{2}} is]] released under the [[terms of the]] MIT License",
    "apache-2.0-notice": "Licensed under the [[terms of the]] Apache License, Version 2.0",
    "gpl-3.0-notice": """licensed under the [[terms of the]] GNU General Public License,
        [[as published by the Free Software Foundation, either]] version 3""",
    "gpl-grant": """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""",
    "cc-by-4.0-notice": "licensed under [[a]] [[Creative Commons]] [[CC]] [[Attribution]] BY 4.0",
    "cc-by-nc-4.0-notice": "licensed under [[a]] [[Creative Commons]] [[CC]] BY-NC 4.0",
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"(\[\[|\]\]|\{\{\d+\}\})")


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return _WORD.findall(text.lower())


class Template:
    """An automaton over words. State i stands before step i; the last accepts."""

    def __init__(self, markup: str):
        self._words: list[dict[bytes, int]] = [{}]
        self._any: list[int | None] = [None]
        self._skips: list[set[int]] = [set()]
        mandatory, opened = [], []
        for part in _MARKUP.split(markup):
            if part == "[[":
                opened.append(self._last)
            elif part == "]]":
                self._skips[opened.pop()].add(self._last)
            elif part.startswith("{{"):
                begin = self._last
                for _ in range(int(part.strip("{}"))):
                    self._any[self._last] = self._last + 1
                    self._add_state()
                for state in range(begin, self._last):
                    self._skips[state].add(self._last)
            else:
                for word in words_of(part.encode()):
                    self._words[self._last][word] = self._last + 1
                    self._add_state()
                    if not opened:
                        mandatory.append(word)
        # Texts without this word cannot match.
        self.needed = max(mandatory, key=len)
        self._start = self._closure({0})
        self.first_words = {word for state in self._start for word in self._words[state]}

    @property
    def _last(self) -> int:
        return len(self._words) - 1

    def _add_state(self) -> None:
        self._words.append({})
        self._any.append(None)
        self._skips.append(set())

    def _closure(self, states: set[int]) -> set[int]:
        found, waiting = set(states), [*states]
        while waiting:
            for state in self._skips[waiting.pop()] - found:
                found.add(state)
                waiting.append(state)
        return found

    def accepts_at(self, words: list[bytes], at: int) -> bool:
        states = self._start
        while self._last not in states:
            if at == len(words) or not states:
                return False
            after = {self._words[s].get(words[at]) for s in states} | {self._any[s] for s in states}
            states, at = self._closure(after - {None}), at + 1
        return True

    def found_in(self, words: list[bytes]) -> bool:
        return any(word in self.first_words and self.accepts_at(words, i) for i, word in enumerate(words))


@functools.lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> dict[str, Template]:
    return {label: Template(markup) for label, markup in templates}


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    licenses: Mapping[str, str] = LICENSES,
    notices: Mapping[str, str] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find license names and license wording in every whole text.

    Returns per row: id, n_words; of the names in `phrases` n_base (places),
    first_word and last_word (their first and last start, NULL without any)
    and base_labels; labels with those of matching templates added; and score:
    1 where a text holds a whole license, 0.75 for a notice, 0.5 for a name
    alone, else 0. A license with words changed, left out or put in between is
    another license and does not match. Labels are distinct, sorted and
    comma-joined. A NULL text counts as empty. Other columns are ignored. An
    empty table gives no rows.
    """
    names = [(tuple(words_of(phrase.encode())), label) for phrase, label in phrases.items()]
    rules = (*licenses.items(), *notices.items())
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan_text(text: bytes, automata: dict[str, Template]) -> tuple:
        lower = text.lower()
        likely_names = [(name, label) for name, label in names if max(name, key=len) in lower]
        likely = {label: t for label, t in automata.items() if t.needed in lower}
        if not likely_names and not likely:
            return 0, None, None, "", "", 0.0
        words = _WORD.findall(lower)
        starts, base = [], set()
        for name, label in likely_names:
            places = [
                i for i, word in enumerate(words) if word == name[0] and tuple(words[i : i + len(name)]) == name
            ]
            starts += places
            base |= {label} if places else set()
        matched = {label for label, template in likely.items() if template.found_in(words)}
        score = 1.0 if matched & licenses.keys() else 0.75 if matched else 0.5 if base else 0.0
        return (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | matched)),
            score,
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _compiled(rules)
        for batch in batches:
            counts, found = [], []
            for _, data, starts in text_blocks(batch.column(1)):
                first, _ = word_spans(data, starts, LETTERS_DIGITS)
                counts.append(np.diff(np.searchsorted(first, starts)))
                found += [
                    scan_text(data[a:b].tobytes(), automata) for a, b in zip(starts[:-1], starts[1:], strict=True)
                ]
            columns = [pa.array(np.concatenate(counts) if counts else [], pa.int64())]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            columns += [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            names_out = ["id", *(field.split()[0] for field in fields.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names_out)

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(scan, f"id {kind}, {fields}").withColumnRenamed("id", id_col)
