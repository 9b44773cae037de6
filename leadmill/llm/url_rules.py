"""URL filter: all glob rules matched at once by a bit-parallel automaton.

Rules are globs over ``host + path`` of a URL. Every rule becomes a run of
bits in multiword masks (extended Shift-And): one step per character advances
all rules for all URLs of a batch with a few bit operations.

* ``*`` matches any characters within one part (no ``/``);
* ``**`` matches any characters;
* every other character matches itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

WORD = 64


class Rule(NamedTuple):
    """A verdict for one host with all its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

# Addresses that no site rule covers are blocked if one of these fits.
UNWANTED = (
    "*pills*/**", "*casino*/**", "*-bets*/**", "*adult*/**", "*spam*/**", "*ads-track*/**",
    "**/wp-login.php", "**/wp-admin/**", "**/cgi-bin/**",
)


class GlobAutomaton:
    """Shift-And masks of several globs, simulated over batches of strings."""

    def __init__(self, globs: Iterable[str]):
        starts, accepts, moves, loops = [], [], [], []
        size = 0
        for glob in globs:
            starts.append(size)
            size += 1  # the state before the first character
            for token in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL):
                if token.startswith(b"*"):
                    loops.append((size - 1, token == b"**"))
                else:
                    moves.append((size, token[0]))
                    size += 1
            accepts.append(size - 1)
        self.words = size // WORD + 1
        self.accepts = accepts
        self.start = self._mask(starts)
        self.move = np.zeros((256, self.words), np.uint64)
        self.loop = np.zeros((256, self.words), np.uint64)
        for state, char in moves:
            self.move[char] |= self._mask([state])
        for state, any_char in loops:
            allowed = [c for c in range(256) if any_char or c != ord("/")]
            self.loop[allowed] |= self._mask([state])

    def _mask(self, states: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for s in states:
            mask[s // WORD] |= np.uint64(1 << s % WORD)
        return mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Boolean matrix: does glob j match the whole of text i?"""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")  # texts still running stay in front
        begins = (np.cumsum(lengths) - lengths)[order]
        chars = np.frombuffer(b"".join(texts), np.uint8)
        running = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(running.tolist()):
            char = chars[begins[:n] + at]
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD - 1)
            state[:n] = (moved & self.move[char]) | (now & self.loop[char])
        found = np.zeros((len(texts), len(self.accepts)), bool)
        for j, s in enumerate(self.accepts):
            found[order, j] = (state[:, s // WORD] >> np.uint64(s % WORD)) & np.uint64(1)
        return found


_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path after the first ``://``; both empty without one."""
    found = _URL.search(url) if url else None
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = SITE_RULES, unwanted: Iterable[str] = UNWANTED,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    The longest fitting site rule decides; without one, ``unwanted`` globs
    block and everything else is allowed (``rule`` is then null). Null URLs
    and those without ``://`` have an empty host and path and are allowed.
    Repeated rows are judged each; other columns are not read.
    """
    # The longest rule first, so that the first match decides.
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    unwanted = list(unwanted)
    names = np.array([r.host + r.path for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + ["allow"], object)
    globs = [f"{prefix}{r.host}{r.path}**" for r in ranked for prefix in ("", "*.")]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton(globs + unwanted)
        for batch in batches:
            parts = [split_url(u) for u in batch[url_col]]
            found = automaton.matches([(host + path).encode() for host, path in parts])
            fits = found[:, :len(globs)].reshape(len(parts), -1, 2).any(axis=2)
            fits = np.column_stack([fits, np.ones(len(parts), bool)])
            first = fits.argmax(axis=1)
            blocked = (first == len(ranked)) & found[:, len(globs):].any(axis=1)
            yield pd.DataFrame({
                "page_id": batch[id_col], "host": [p[0] for p in parts], "path": [p[1] for p in parts],
                "rule": names[first], "verdict": np.where(blocked, "block", verdicts[first])})

    id_type = dict(pages.dtypes)[id_col]
    return pages.select(id_col, url_col).mapInPandas(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every web page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
