"""Licence notices ranked by conditional compression and confirmed by their wording.

A notice repeats the wording of a licence, wherever lines break in it and
whatever marks a comment. Stretches of text with most words of some template are
candidate blocks. A block that repeats a licence compresses to almost nothing
when the compressor already knows the template, so every block is compressed
with each template as dictionary, and the templates are ranked by the bytes they
save. From the top of that ranking, a template wins where the words that differ
from it are few and none of them tells licences apart.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.license_wording import TELLING, TEMPLATES

# Every template has one of these.
CANDIDATE = (r"(?i)licen[sc]|copyright|permission|redistribut|spdx|creative|unencumbered"
             r"|\b(?:gnu|[al]?gpl|gfdl|cc|mpl|eupl|wtfpl)")
SEED_WORDS = 4
TOLERANCE = 0.2
LEVEL = 3
NOTICE = "doc_id BIGINT, place INT, sentence STRING, licence STRING, saving DOUBLE, differences ARRAY<STRING>"

_word = re.compile(r"\w+(?:\.\w+)*")
_ID = r"\w(?:[\w.+:-]*[\w+])?"
_spdx = re.compile(rf"SPDX-License-Identifier:[ \t(]*{_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_ID})*\)*", re.I)


def _words(text: str) -> list[str]:
    return _word.findall(text.lower())


def _differing(a: list[str], b: list[str]) -> list[str]:
    found = []
    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind != "equal":
            found += [f"-{w}" for w in a[i:j]] + [f"+{w}" for w in b[k:m]]
    return found


def differences(text: str, template: str) -> list[str]:
    """Words that ``text`` adds (+) to or leaves out (-) of ``template``, in order; case does not count."""
    return _differing(_words(template), _words(text))


def _tells(word: str) -> bool:
    """Whether another word in this place would mean another licence or version."""
    return any(map(str.isdigit, word)) or not TELLING.isdisjoint(word.split("."))


class Wording:
    """Templates, indexed by words that a notice must share with them.

    A template that names its licence is looked up by its rarest telling word,
    which no notice may change. The others are looked up by four words in a row:
    where at most a fifth of the words differ, some four in a row are left.
    """

    def __init__(self, templates: dict[str, list[str]], tolerance: float = TOLERANCE):
        self.items = []
        for name, text in sorted({(name, t) for name, texts in templates.items() for t in texts}):
            words = _words(text)
            self.items.append((name, text, words, Counter(words), frozenset(filter(_tells, words)), int(tolerance * len(words))))
        common = Counter(w for item in self.items for w in item[4])
        self.words, self.runs = defaultdict(list), defaultdict(list)
        for n, (_, _, words, _, telling, _) in enumerate(self.items):
            if telling:
                rarest = min(telling, key=lambda w: (w.replace(".", "").isdigit(), common[w], w))
                self.words[rarest].append((n, words.index(rarest)))
            else:
                for i in range(len(words) - SEED_WORDS + 1):
                    self.runs[tuple(words[i:i + SEED_WORDS])].append((n, i))

    def windows(self, words: list[str]) -> list[tuple[int, int, int]]:
        """(start, end, template number) of the stretches that hold most words of a template, in any order."""
        hits = [(at, n, i) for at, w in enumerate(words) if w in self.words for n, i in self.words[w]]
        hits += [(at, n, i) for at, run in enumerate(zip(*(words[k:] for k in range(SEED_WORDS)))) if run in self.runs
                 for n, i in self.runs[run]]
        tried, found = defaultdict(set), []
        for at, n, i in hits:
            _, _, template, counts, telling, spare = self.items[n]
            start = at - i
            if any(start + k in tried[n] for k in range(-spare, spare + 1)):
                continue
            tried[n].add(start)
            low = max(0, start - 2 * spare)
            window = words[low:start + len(template) + 2 * spare]
            if telling.issubset(window) and (counts - Counter(window)).total() <= spare:
                found.append((low, low + len(window), n))
        return found

    def confirm(self, n: int, window: list[str]) -> tuple[int, int, list[str]] | None:
        """(start, end, differing words) of template ``n`` in ``window``, or None where too much differs."""
        _, _, template, _, telling, spare = self.items[n]
        first, last = self._ends(template, window)
        other = _differing(template, window[first:last])
        if len(other) > spare or (telling and any(_tells(w[1:]) for w in other)):
            return None
        return first, last, other

    @staticmethod
    def _ends(template: list[str], window: list[str]) -> tuple[int, int]:
        """Where the template's wording starts and ends in ``window``, without stray words before and after it."""
        blocks = [b for b in SequenceMatcher(None, template, window, autojunk=False).get_matching_blocks() if b.size]
        while len(blocks) > 1 and blocks[1].b - blocks[0].b - blocks[0].size > blocks[0].size:
            blocks.pop(0)
        while len(blocks) > 1 and blocks[-1].b - blocks[-2].b - blocks[-2].size > blocks[-1].size:
            blocks.pop()
        return (blocks[0].b, blocks[-1].b + blocks[-1].size) if blocks else (0, 0)


class Savings:
    """How much smaller a text compresses when the compressor knows a template."""

    def __init__(self, templates: list[str]):
        self.templates = templates
        self.alone = zstd.ZstdCompressor(level=LEVEL)
        self.knowing = [self._knowing(t) for t in templates]

    @staticmethod
    def _knowing(template: str) -> zstd.ZstdCompressor:
        known = zstd.ZstdCompressionDict(template.encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        return zstd.ZstdCompressor(dict_data=known)

    def ranking(self, block: str) -> list[int]:
        """Numbers of the templates that save bytes on ``block``, most bytes first; of equal ones the shortest."""
        data = block.encode()
        size = len(self.alone.compress(data))
        saved = [size - len(c.compress(data)) for c in self.knowing]
        return sorted((n for n, s in enumerate(saved) if s > 0), key=lambda n: (-saved[n], len(self.templates[n]), n))

    def share(self, text: str, template: int | str) -> float:
        """The part of the compressed size of ``text`` that a template, or its number, saves."""
        knowing = self.knowing[template] if isinstance(template, int) else self._knowing(template)
        size = len(self.alone.compress(text.encode()))
        return (size - len(knowing.compress(text.encode()))) / size


def _blocks(windows: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, dict[int, list[tuple[int, int]]]]]:
    """(start, end, windows by template) of each stretch of overlapping windows."""
    start, end, inside = 0, 0, defaultdict(list)
    for low, high, n in sorted(windows):
        if inside and low >= end:
            yield start, end, inside
            inside = defaultdict(list)
        start, end = (min(start, low), max(end, high)) if inside else (low, high)
        inside[n].append((low, high))
    if inside:
        yield start, end, inside


def notices(text: str, wording: Wording, savings: Savings) -> list[tuple[int, str, str, float, list[str]]]:
    """(place, sentence, licence, saving, differences) of every licence notice in ``text``, in order."""
    found = []
    for line in _spdx.finditer(text):
        names = re.sub(rf"(?i)\sWITH\s+{_ID}", " ", line[0].partition(":")[2])
        for name in dict.fromkeys(re.findall(_ID, names)):
            if name.upper() not in ("AND", "OR", "NONE", "NOASSERTION"):
                template = f"SPDX-License-Identifier: {name}"
                licence = re.sub(r"(?i)(-only|-or-later|\+)$", "", name)
                found.append((line.start(), line[0], licence, savings.share(line[0], template), differences(line[0], template)))
    spots = [m.span() for m in _word.finditer(text)]
    words = [text[a:b].lower() for a, b in spots]
    for start, end, windows in _blocks(wording.windows(words)):
        taken = []
        for n in savings.ranking(text[spots[start][0]:spots[end - 1][1]]):
            for low, high in windows.get(n, ()):
                fit = wording.confirm(n, words[low:high])
                if fit is None:
                    continue
                first, last, other = low + fit[0], low + fit[1], fit[2]
                if all(last <= a or b <= first for a, b in taken):
                    taken.append((first, last))
                    passage = text[spots[first][0]:spots[last - 1][1]]
                    found.append((spots[first][0], passage, wording.items[n][0], savings.share(passage, n), other))
    return sorted(found)


def find_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """(doc_id, place, sentence, licence, saving, differences) of every licence notice in ``docs``.

    Whole texts are searched; ``sentence`` is the notice as it stands there and
    ``place`` the number of characters before it. At most a fifth of a template's
    words may differ, and none that tells licences or versions apart. Of
    overlapping passages the one whose template saves the most bytes counts.
    An SPDX line gives one row per licence it names. Null and empty texts have no
    notices, repeated rows give repeated results and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wording = Wording(templates)
        savings = Savings([item[1] for item in wording.items])
        kinds = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.float64(), pa.list_(pa.string()))
        names = ["doc_id", "place", "sentence", "licence", "saving", "differences"]
        for batch in batches:
            rows = [(i, *notice) for i, text in zip(*(c.to_pylist() for c in batch.columns))
                    for notice in notices(text, wording, savings)]
            columns = zip(*rows) if rows else ((),) * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (docs.where(F.col("text").rlike(CANDIDATE)).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, NOTICE))
