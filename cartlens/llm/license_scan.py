"""Finding licence notices and identifier tags in documents.

An Aho-Corasick automaton looks for all notice phrases at once in the words of
a text.  Where it meets an SPDX tag, the expression behind the tag is parsed
with a shunting yard and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.words import NON_ALPHANUMERIC
from cartlens.workers import ship_package

#: Licence names whose places are counted, with their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notice phrases that only add a label.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "apache license version 2 0": "apache-2.0",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "boost software license": "bsl-1.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0 1 0": "cc0-1.0",
    "permission is hereby granted free of charge to any person": "mit",
    "all rights reserved": "all-rights-reserved",
}
_TAG = "spdx license identifier"
_TAGGED = re.compile(r"SPDX-License-Identifier:", re.IGNORECASE)
#: An expression ends with its line, a comment or where the next tag begins.
_END = re.compile(r"[\r\n]|--+>|\*/|SPDX-License-Identifier:", re.IGNORECASE)
_TOKEN = re.compile(_END.pattern + r"|[()]|[A-Z0-9](?:[A-Z0-9.+:-]*[A-Z0-9+])?", re.IGNORECASE)
_RANK = {"or": 1, "and": 2, "with": 3}
#: Identifiers that start like this ask for nothing beyond attribution.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "bsl", "cc0", "cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4", "unlicense", "zlib", "0bsd")

_TO_WORDS = bytes(0x20 if b in NON_ALPHANUMERIC else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))


def postfix(text: str, start: int = 0) -> list[str] | None:
    """The licence expression at `start` in postfix order, lower-cased; None if there is none or it breaks off.

    `with` binds before `and`, and `and` before `or`.  Words that cannot
    continue the expression are not part of it.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next, depth = True, 0
    whole: tuple[int, list[str]] | None = None  # the longest valid start: its share of `out`, and what follows
    for found in _TOKEN.finditer(text, start):
        token = found[0].lower()
        if _END.fullmatch(token):
            break
        closing = token == ")" or token in _RANK
        if closing == operand_next or (token == ")" and not depth):
            return whole and out[: whole[0]] + whole[1]
        if token == "(":
            waiting.append(token)
            depth += 1
        elif closing:
            while waiting and waiting[-1] != "(" and (token == ")" or _RANK[waiting[-1]] >= _RANK[token]):
                out.append(waiting.pop())
            if token == ")":
                waiting.pop()
                depth -= 1
            else:
                waiting.append(token)
                operand_next = True
        else:
            out.append(token)
            operand_next = False
        if not operand_next and not depth:
            whole = len(out), waiting[::-1]
    return None if operand_next or depth else out + waiting[::-1]


def evaluated(text: str, start: int = 0) -> tuple[set[str], bool] | None:
    """The licences named by the expression at `start` and whether it can be met by permissive ones alone.

    One side of `or` is enough, `and` needs both, and an exception behind
    `with` changes nothing of its licence's kind.
    """
    order = postfix(text, start)
    if order is None:
        return None
    values: list[tuple[set[str], bool]] = []
    for token in order:
        if token not in _RANK:
            values.append(({token}, token.startswith(PERMISSIVE)))
            continue
        (right, right_ok), (left, left_ok) = values.pop(), values.pop()
        if token == "with":
            values.append((left, left_ok))
        else:
            values.append((left | right, left_ok or right_ok if token == "or" else left_ok and right_ok))
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NAMES, *NOTICES, _TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    """Licence facts of one text; see :func:`license_labels`."""
    words = text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split(b" ")
    words = [word for word in words if word]
    # One character per byte, so that positions and spaces are found at once.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    base, extra, places, tagged = set(), set(), [], False
    seen_to = word = 0
    found = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
    for start, phrase in sorted(found):
        word += line.count(" ", seen_to, start)
        seen_to = start
        if phrase in NAMES:
            base.add(NAMES[phrase])
            places.append(word)
        elif phrase == _TAG:
            tagged = True
        else:
            extra.add(NOTICES[phrase])
    permissive, parsed = None, 0
    for tag in _TAGGED.finditer(text) if tagged else ():
        if value := evaluated(text, tag.end()):
            extra |= value[0]
            permissive = value[1] if permissive is None else permissive and value[1]
            parsed += 1
    labels = base | extra
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": places[0] if places else None,
        "last_word": places[-1] if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        # Every notice halves the doubt that the text carries a licence; a valid tag removes it.
        "score": 1.0 if parsed else 1 - 0.5 ** (len(places) + len(extra)),
        "permissive": permissive,
    }


_COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean"


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document with the licences that its text names.

    Words are runs of letters A-Z in any case, digits and non-ASCII characters.
    n_base counts all places where one of NAMES stands word by word;
    first_word and last_word are the smallest and largest of their positions
    (NULL without any), and base_labels their labels.  `labels` adds those of
    NOTICES and of tagged expressions.  Label lists are distinct, sorted and
    joined by commas.  `score` rises from 0 with each notice and is 1 with a
    valid tag; `permissive` evaluates the tags' expressions (NULL without any).
    NULL text counts as empty; a repeated row is scanned again.
    """
    ship_package(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = pa.schema(
        [
            ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("permissive", pa.bool_()),
        ]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [scan_text(text.as_py() or "", automaton) for text in batch.column("text")]
            found = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *schema.names])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {doc_id}, {_COLUMNS}")
