"""Judging URLs by wildcard rules, all rules at once.

Every rule is a pattern over the canonical URL, its host in small letters followed by its
path.  ``*`` stands for any text without a slash, ``**`` for any text.  The patterns lie
side by side in one row of bits, over as many machine words as they need, with one bit
for each place in a pattern (Shift-And, with bits that stay set for wildcards).  Each byte
of a URL moves all patterns on by one shift and two masks, and this is done for all URLs
of a batch together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.llm.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """A verdict on the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def patterns(self) -> tuple[str, ...]:
        return f"{self.name}**", f"*.{self.name}**"


#: Which parts of the web to read.
SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)
#: Patterns of URLs to block where no site rule fits: hosts named for gambling, drugs or
#: pornography, and files that are no web pages.
BLOCKED_PATTERNS = (
    "*casino*", "*casino*/**", "*poker*", "*poker*/**", "*-bets.*", "*-bets.*/**",
    "*-pills.*", "*-pills.*/**", "*viagra*", "*viagra*/**", "*porn*", "*porn*/**",
    "**/*.jpg", "**/*.png", "**/*.gif", "**/*.css", "**/*.js", "**/*.zip", "**/*.exe",
)


class PatternSet:
    """Patterns packed into bit masks; finds the last pattern of the list that fits a text."""

    def __init__(self, patterns: Sequence[str]):
        letters, loops, first, last = [], [], [], []
        for pattern in patterns:
            first.append(len(letters))
            letters.append(-1)  # the place before the first byte
            loops.append("")
            for part in pattern.replace("**", "\0").encode():
                if part in b"*\0":
                    loops[-1] = "any" if part == 0 or loops[-1] == "any" else "no slash"
                else:
                    letters.append(part)
                    loops.append("")
            last.append(len(letters) - 1)
        letters, loops = np.array(letters, int), np.array(loops, str)
        self.words = max(1, -(-len(letters) // 64))
        self.step = np.stack([self._pack(letters == byte) for byte in range(256)])
        self.stay = np.stack([self._pack((loops == "any") | ((loops == "no slash")
                                                             & (byte != ord("/"))))
                              for byte in range(256)])
        self.start = self._pack(np.isin(np.arange(len(letters)), first))
        self.last = last

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, bool)
        padded[:len(bits)] = bits
        return np.packbits(padded, bitorder="little").view("<u8")

    def last_fitting(self, texts: pa.Array) -> np.ndarray:
        """For each text the position of the last pattern that fits it whole, or -1."""
        texts = texts.cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        # The longest texts come first, so those still being read are always the first rows.
        order = np.argsort(ends[:-1] - ends[1:], kind="stable")
        starts, lengths = ends[:-1][order], np.diff(ends)[order]
        state = np.tile(self.start, (len(texts), 1))
        reading = len(texts)
        for place in range(lengths.max(initial=0)):
            while lengths[reading - 1] <= place:
                reading -= 1
            byte = data[starts[:reading] + place]
            now = state[:reading]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:reading] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.full(len(texts), -1)
        for number, bit in enumerate(self.last):
            hit = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
            found[order[hit.astype(bool)]] = number
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters and the path; both empty for a null or a URL without ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, capitals, capitals.lower()), path


def judge(canonical: Column, sites: Sequence[SiteRule] = SITE_RULES,
          blocked: Sequence[str] = BLOCKED_PATTERNS) -> Column:
    """``rule`` and ``verdict`` of canonical URLs, as a struct.

    The longest site rule that fits decides, of equally long ones that with the longer host.
    Where none fits, the rule is null, and a URL is blocked if a pattern of ``blocked`` fits.
    """
    ranked = sorted(sites, key=lambda r: (len(r.name), len(r.host)))
    patterns = [*blocked, *[p for r in ranked for p in r.patterns]]
    outcomes = [(None, BLOCK)] * len(blocked) + [
        (r.name, r.verdict) for r in ranked for _ in r.patterns] + [(None, ALLOW)]
    names = pa.array([name for name, _ in outcomes], pa.string())
    verdicts = pa.array([verdict for _, verdict in outcomes], pa.string())
    packed = PatternSet(patterns)

    @F.arrow_udf("rule string, verdict string")
    def decide(urls: pa.Array) -> pa.Array:
        found = packed.last_fitting(urls)
        at = pa.array(np.where(found < 0, len(outcomes) - 1, found))
        return pa.StructArray.from_arrays([names.take(at), verdicts.take(at)], ["rule", "verdict"])

    return decide(F.coalesce(canonical, F.lit("")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be read, by its URL, and the site rule that says so."""
    pages = read_table(spark, tables_dir, "pages")
    host, path = host_and_path(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("judged", judge(F.concat("host", "path")))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))
