"""URL rules matched all at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL, and every symbol of every glob is
one bit of a row of 64-bit words (Shift-And).  Reading one byte of a URL moves
all rules forward with a shift and a few masks; the same step serves a whole
column of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitledger.sources.tables import read_table


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
DEFAULT_VERDICT = "allow"
STATE_WORDS = 1 << 20

# Globs: "**" is any text, "*" any text without "/", "?" one character other than "/"; a backslash makes the next literal.
ANY, WITHIN, ONE = "**", "*", "?"


def glob_symbols(glob: str) -> list[tuple[str, bytes]]:
    """Split a glob into wildcards and literal bytes."""
    symbols, at = [], 0
    while at < len(glob):
        if glob[at] == "\\" and at + 1 < len(glob):
            symbols += [("byte", bytes([b])) for b in glob[at + 1].encode()]
            at += 2
        elif glob.startswith(ANY, at):
            symbols.append((ANY, b""))
            at += 2
        elif glob[at] in (WITHIN, ONE):
            symbols.append((glob[at], b""))
            at += 1
        else:
            symbols += [("byte", bytes([b])) for b in glob[at].encode()]
            at += 1
    return symbols


def rule_glob(rule: Rule) -> str:
    """The glob of a rule over a "." followed by host and path."""
    literal = lambda text: "".join("\\" + c if c in "*?\\" else c for c in text)
    return f"*.{literal(rule.host.lower())}{literal(rule.path)}**"


class Automaton:
    """Shift-And masks of many globs; earlier globs win in ``first_match``."""

    def __init__(self, globs: list[str]):
        bits: list[tuple[str, bytes]] = []
        loops: list[str] = []  # what a state may read and stay
        starts, ends = [], []
        for glob in globs:
            starts.append(len(bits))
            bits.append(("start", b""))
            loops.append("")
            for kind, value in glob_symbols(glob):
                if kind in (ANY, WITHIN):
                    loops[-1] = ANY if ANY in (kind, loops[-1]) else WITHIN
                else:
                    bits.append((kind, value))
                    loops.append("")
            ends.append(len(bits) - 1)
        self.words = max(1, -(-len(bits) // 64))
        self.ends = np.array(ends, np.int64)
        byte, of = np.arange(256)[:, None], np.array([value[0] if value else -1 for _, value in bits])
        one, loop = np.array([kind == ONE for kind, _ in bits]), np.array(loops)
        continues, inside = byte & 0xC0 == 0x80, byte != ord("/")
        self.start = self._masks(np.isin(np.arange(len(bits)), starts)[None])[0]
        self.reads = self._masks((of == byte) | one & inside & ~continues)
        # "?" stands for a whole character: it also stays on the bytes that continue one.
        self.stays = self._masks((loop == ANY) | (loop == WITHIN) & inside | one & continues)

    def _masks(self, bits: np.ndarray) -> np.ndarray:
        """Rows of booleans as rows of 64-bit words."""
        whole = np.zeros((len(bits), self.words * 64), bool)
        whole[:, :bits.shape[1]] = bits
        return np.packbits(whole, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """Per text, the index of the first glob that fits all of it, or -1."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")  # texts that go on stand before those that have ended
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.start, (len(texts), 1))
        for at, count in enumerate(live.tolist()):
            now, read = state[:count], data[begins[:count] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:count] = (moved & self.reads[read]) | (now & self.stays[read])
        found = np.full(len(texts), -1, np.int64)
        for glob in range(len(self.ends) - 1, -1, -1):
            end = int(self.ends[glob])
            found[order[(state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1) == 1]] = glob
        return found


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, default: str = DEFAULT_VERDICT,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, host, path, rule and verdict.

    The host stands between the first "://" and the next "/", "?" or "#", with
    A-Z in lower case; the path goes on to "?" or "#".  Both are empty for a
    null url or one without "://".  The longest rule that fits gives the
    verdict, the first of equally long ones; without one, ``rule`` is null and
    the verdict is ``default``.  Repeated rows each get a row.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    automaton = Automaton([rule_glob(rule) for rule in ranked])
    names = pa.array([*(rule.host + rule.path for rule in ranked), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked), default], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            urls = [f".{h}{p}".encode() for h, p in zip(hosts, paths, strict=True)]
            # So many urls at a time that their states take a fixed amount of memory, however many rules there are.
            step = max(1, STATE_WORDS // automaton.words)
            matches = [automaton.first_match(urls[at:at + step]) for at in range(0, len(urls), step)]
            found = pa.array(np.concatenate([np.zeros(0, np.int64), *matches]) % len(names))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(found), verdicts.take(found)],
                                             names=[id_column, "host", "path", "rule", "verdict"])

    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    parts = pages.select(F.col(id_column), F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    kind = pages.schema[id_column].dataType.simpleString()
    return parts.mapInArrow(run, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts for every url of the ``pages`` table."""
    return judge_urls(read_table(spark, base, "pages"))
