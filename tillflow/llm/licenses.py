"""Find licence texts and notices by matching marked-up templates word for word.

A template is a licence text in which some regions are optional and some are
replaceable (a name, a year). It is compiled into an automaton over words that
accepts exactly the texts that keep the mandatory wording. Plain phrases are
found as well, as a wider net for mere mentions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import Mapping, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.license_templates import LICENSE_TEMPLATES

# Mentions that count wherever their words stand one after another, with their labels.
MENTIONS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Words are runs of a-z, 0-9 and everything beyond ASCII, after A-Z became a-z.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var:(\d+))>>")

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text, in UTF-8."""
    return text.encode().translate(_TO_WORDS).split()


class TemplateAutomaton:
    """Accepts the word sequences that a template allows.

    Markup: ``<<beginOptional>>`` ... ``<<endOptional>>`` may be left out as a
    whole and may be nested; ``<<var:n>>`` stands for up to n words of any kind.
    A template starts with mandatory words, by which its places are looked up.
    """

    def __init__(self, template: str):
        # steps[i]: the word that leads from state i to i + 1, or None for any word.
        self.steps: list[bytes | None] = []
        # skips[i]: states that can be reached from state i without reading a word.
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        at = 0
        for mark in [*_MARKUP.finditer(template), None]:
            self.steps += words_of(template[at : mark.start() if mark else len(template)])
            if not mark:
                break
            at = mark.end()
            if mark[2]:
                start, most = len(self.steps), int(mark[2])
                self.steps += [None] * most
                for state in range(start, start + most):
                    self.skips.setdefault(state, []).append(start + most)
            elif mark[1] == "beginOptional":
                opened.append(len(self.steps))
            else:
                self.skips.setdefault(opened.pop(), []).append(len(self.steps))
        fixed = min([*self.skips, len(self.steps)])
        if opened or not fixed:
            raise ValueError("a template starts with mandatory words and closes its optional regions")
        self.opening = b" " + b" ".join(self.steps[: min(fixed, 4)]) + b" "

    def _with_skips(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest match that begins at word ``start`` ends; ``start`` itself if there is none."""
        states, end, final = self._with_skips({0}), start, len(self.steps)
        for k in range(start, len(words)):
            word = words[k]
            states = self._with_skips({s + 1 for s in states if s < final and self.steps[s] in (None, word)})
            if final in states:
                end = k + 1
            if not states:
                break
        return end


def _places(line: bytes, phrase: bytes) -> list[int]:
    """Word positions in ``line``, words with a space on both sides, at which ``phrase`` starts."""
    found, at, words = [], 0, 0
    start = line.find(phrase)
    while start >= 0:
        words += line.count(b" ", at, start)
        found.append(words)
        at, start = start, line.find(phrase, start + 1)
    return found


class LicenseScanner:
    """Scans texts for mentions and templates; ``templates`` holds (label, template) pairs."""

    def __init__(self, mentions: Mapping[str, str], templates: tuple[tuple[str, str], ...]):
        self.mentions = [(b" " + b" ".join(words_of(p)) + b" ", len(words_of(p)), label) for p, label in mentions.items()]
        self.templates = [(label, TemplateAutomaton(text)) for label, text in templates]

    def scan(self, text: str) -> tuple:
        """The values of ``FOUND`` for one text."""
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        base = [(start, start + n, label) for phrase, n, label in self.mentions for start in _places(line, phrase)]
        spans = list(base)
        for label, automaton in self.templates:
            for start in _places(line, automaton.opening):
                if (end := automaton.match(words, start)) > start:
                    spans.append((start, end, label))
        covered, reach = 0, 0
        for start, end, _ in sorted(spans):
            covered += max(0, end - max(start, reach))
            reach = max(reach, end)
        starts = [start for start, _, _ in base]
        return (
            len(words),
            len(base),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted({label for _, _, label in base})),
            ",".join(sorted({label for _, _, label in spans})),
            covered / len(words) if words else 0.0,
        )


class _Setup(NamedTuple):
    mentions: tuple[tuple[str, str], ...]
    templates: tuple[tuple[str, str], ...]


@lru_cache(maxsize=4)
def _scanner(setup: _Setup) -> LicenseScanner:
    return LicenseScanner(dict(setup.mentions), setup.templates)


def scan_licenses(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    mentions: Mapping[str, str] = MENTIONS,
    templates: tuple[tuple[str, str], ...] = LICENSE_TEMPLATES,
) -> DataFrame:
    """Scan every whole text for licence mentions and templates.

    Returns one row per input row, repeated rows included: the id, ``n_words``,
    ``n_base`` (places of mentions), ``first_word`` and ``last_word`` (smallest
    and largest start of a mention, words counted from 0, NULL without any),
    ``base_labels`` (of the mentions), ``labels`` (of the templates too), both
    distinct, sorted and comma-joined, and ``score``, the share of the text's
    words that belong to licence wording: near 1 for a licence file, near 0 for
    a mention in a long text. NULL is taken as an empty text. Other columns play
    no part.
    """
    setup = _Setup(tuple(mentions.items()), tuple(templates))
    _scanner(setup)  # a wrong template fails here rather than in a task

    @F.arrow_udf(FOUND)
    def scanned(texts: pa.Array) -> pa.Array:
        scan = _scanner(setup).scan
        columns = list(zip(*[scan(t.as_py() or "") for t in texts])) or [()] * len(FOUND)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=FOUND.fieldNames())

    return documents.select(F.col(id_column).alias(id_column), scanned(F.col(text_column)).alias("found")).select(id_column, "found.*")
