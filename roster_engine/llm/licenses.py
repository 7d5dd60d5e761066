"""License scans with templates that have optional and replaceable regions.

A template is the wording of a notice.  ``[words]`` may be missing and
``{n}`` stands for up to n words of any kind; everything else must be there,
word for word.  Each template becomes an automaton over words, and all of them
are tried wherever a text has their first word and the word after it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_engine.llm.words import LETTERS, Words, over_texts, packed

# Short phrases that name a license by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Wording of license notices.
TEMPLATES = (
    ("mit", "under the [terms of the] mit license"),
    ("apache-2", "under the [terms of the] apache [software] license [version] 2 [0]"),
    ("bsd", "under the [terms of the] [new] [revised] [simplified] [{1} clause] bsd [{1} clause] license"),
    ("cc-by-nc", "licensed under [a] [the] [creative commons] cc by nc [{1} 0]"),
    ("cc-by-nc", "creative commons attribution noncommercial [{1} 0] [international] [license]"),
    ("cc-by-nc-sa", "licensed under [a] [the] [creative commons] cc by nc sa [{1} 0]"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike [{1} 0] [international] [license]"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial share alike [{1} 0] [international] [license]"),
    ("cc-by-nc-nd", "licensed under [a] [the] [creative commons] cc by nc nd [{1} 0]"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives [{1} 0] [international] [license]"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivs [{1} 0] [international] [license]"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial no derivatives [{1} 0] [international] [license]"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] version 2 [of the license]"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3 [of the license]"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license [v] [version] 2 [0]"),
)
# First sentences of license texts.  They only count if nothing follows, since other conditions make another license.
OPENINGS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {12} to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
)
_MIT = """
including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the
software and to permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or
substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties
of merchantability fitness for a particular purpose and noninfringement in no event shall {12} be liable for any claim
damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
software or the use or other dealings in the software
"""
_BSD = """
[1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution
"""
_BSD_ADVERTISING = """
[3] all advertising materials mentioning features or use of this software must display the following acknowledgement
this product includes software developed by {20}
"""
_BSD_NAMES = """
[3] [4] neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission
"""
_BSD_DISCLAIMER = """
this software is provided by {12} as is and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any
direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute
goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether
in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software
even if advised of the possibility of such damage
"""
# The whole mandatory wording of license texts.
TEXTS = (
    ("mit", OPENINGS[0][1] + _MIT),
    ("bsd-2", OPENINGS[1][1] + _BSD + _BSD_DISCLAIMER),
    ("bsd-3", OPENINGS[1][1] + _BSD + _BSD_NAMES + _BSD_DISCLAIMER),
    ("bsd-4", OPENINGS[1][1] + _BSD + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER),
)


class Automaton:
    """A template as states: ``words`` maps a word to the next state, ``free`` moves on by any word, ``skip`` by none."""

    def __init__(self, label: str, template: str):
        self.label = label
        self.words: list[dict[str, int]] = [{}]
        self.free: list[int | None] = [None]
        self.skip: list[list[int]] = [[]]
        opened: list[int] = []
        for symbol in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template):
            if symbol == "[":
                opened.append(len(self.words) - 1)
            elif symbol == "]":
                self.skip[opened.pop()].append(len(self.words) - 1)
            elif symbol[0] == "{":
                start = len(self.words) - 1
                for _ in range(int(symbol[1:-1])):
                    here = len(self.words) - 1
                    self.free[here] = self._next()
                for state in range(start, len(self.words) - 1):
                    self.skip[state].append(len(self.words) - 1)
            else:
                here = len(self.words) - 1
                self.words[here][symbol] = self._next()
        self.first = tuple(template.split()[:2])

    def _next(self) -> int:
        self.words.append({})
        self.free.append(None)
        self.skip.append([])
        return len(self.words) - 1

    def _open(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skip[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def end(self, words: list[str], start: int) -> int | None:
        """Where the longest match from ``start`` ends, or None."""
        states, best, at = self._open({0}), None, start
        while states:
            if len(self.words) - 1 in states:
                best = at
            if at == len(words):
                break
            word = words[at]
            states = self._open({t for s in states for t in (self.words[s].get(word), self.free[s]) if t is not None})
            at += 1
        return best


AUTOMATA = [Automaton(label, template) for label, template in (*TEMPLATES, *TEXTS)]
ALONE = [Automaton(label, template) for label, template in OPENINGS]
# A text without any of these has no phrase and no template.
_HINTS = re.compile(rb"license| cc +by |redistribution +and|permission +is|creative +commons")


def notices(words: list[str]) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Phrases and accepted templates, each as first word, end and label.

    Of the templates accepted from one word on, only the longest count, since the
    name of a license may begin with that of another.
    """
    line = " " + " ".join(words) + " "
    phrases = []
    for label, phrase in PHRASES:
        at, first, counted = line.find(f" {phrase} "), 0, 0
        while at >= 0:
            first, counted = first + line.count(" ", counted, at), at
            phrases.append((first, first + len(phrase.split()), label))
            at = line.find(f" {phrase} ", at + 1)
    accepted = []
    for automaton in (*AUTOMATA, *ALONE):
        word, after = automaton.first
        for at, found in enumerate(words):
            if found == word and (after[0] in "[{" or words[at + 1 : at + 2] == [after]) and (end := automaton.end(words, at)):
                if automaton not in ALONE or end == len(words):
                    accepted.append((at, end, automaton.label))
    longest: dict[int, int] = {}
    for at, end, _ in accepted:
        longest[at] = max(end, longest.get(at, 0))
    return phrases, [x for x in accepted if x[1] == longest[x[0]]]


def scanned(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds a struct ``license`` to every row.

    ``n_words``; ``phrases``: how many places name a license by a phrase;
    ``first_word`` and ``last_word``: the first and last such place, in words
    from 0, else null; ``phrase_labels`` and ``labels`` (templates too), sorted
    without repeats; ``score``: the share of words that belong to notices.

    A null or empty text has no words, no labels and score 0.  Rows are scanned
    one by one, so repeated rows have equal results and an empty table stays
    empty.  The other columns come back unchanged.
    """

    def work(part: pa.RecordBatch) -> dict:
        words = Words(part["text"], LETTERS)
        out = {"phrases": [0] * len(part), "first_word": [None] * len(part), "last_word": [None] * len(part)}
        out |= {"phrase_labels": [[] for _ in range(len(part))], "labels": [[] for _ in range(len(part))], "score": [0.0] * len(part)}
        for i in range(len(part)):
            data = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
            if not _HINTS.search(b" " + data):
                continue
            own = [x.decode(errors="replace") for x in data.split()]
            phrases, accepted = notices(own)
            if not phrases and not accepted:
                continue
            inside = np.zeros(len(own), bool)
            for a, b, _ in (*phrases, *accepted):
                inside[a:b] = True
            if phrases:
                out["first_word"][i], out["last_word"][i] = min(phrases)[0], max(phrases)[0]
            out["phrases"][i] = len(phrases)
            out["phrase_labels"][i] = sorted({x[2] for x in phrases})
            out["labels"][i] = sorted({x[2] for x in (*phrases, *accepted)})
            out["score"][i] = float(inside.mean())
        return out | {"row": part["row"], "n_words": words.count}

    at, row, restored = packed(docs, text, keep_text)
    rows = at.select(row, F.col(f"c{docs.columns.index(text)}").alias("text"))
    added = "n_words long, phrases long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, score double"
    out = over_texts(rows, work, f"row {rows.schema['row'].dataType.simpleString()}, {added}")
    return out.select(*restored, F.struct(*[x.split()[0] for x in added.split(", ")]).alias("license"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scanned(docs, keep_text=False).select(
        "doc_id",
        "license.n_words",
        F.col("license.phrases").alias("n_base"),
        "license.first_word",
        "license.last_word",
        F.concat_ws(",", "license.phrase_labels").alias("base_labels"),
        F.concat_ws(",", "license.labels").alias("labels"),
        "license.score",
    )
