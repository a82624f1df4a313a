"""Allow and block rules for URLs, looked up in a sorted digest array.

A rule names a host and the beginning of a path.  It fits the host and all
its subdomains where the URL's path starts with the rule's, and the longest
fitting rule decides.  The rules' 64-bit XXH64 digests are written once as a
sorted array that every task maps into memory, so all tasks of a machine
share one copy however long the list is.  A batch of URLs is probed with one
vectorised binary search, and a hit counts only if the full stored rule is
the same string.

Defined cases: a URL that is null or has no ``://`` has an empty host and
path; where no rule fits, the rule is null and the URL is allowed, as only a
listed URL is refused; of two fitting rules of equal length the one with the
longer host decides; a rule given twice keeps its last verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexigraph.session import scratch_path

# Fields of one rule in the array: its digest, where its text lies in the
# file of texts, the length of its host, and whether it allows.
ENTRY = np.dtype([("digest", "<u8"), ("place", "<u8"), ("length", "<u4"), ("host", "<u4"), ("allow", "?")])


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def index_bytes(rules: Iterable[tuple[str, str, str]]) -> tuple[bytes, int]:
    """(host, path, verdict) rules as a sorted digest array with their texts behind it; and their number."""
    verdicts = {(host + path).encode("utf-8"): (len(host.encode("utf-8")), verdict == "allow") for host, path, verdict in rules}
    entries = np.zeros(len(verdicts), ENTRY)
    place = 0
    for i, (text, (host, allow)) in enumerate(verdicts.items()):
        entries[i] = (xxh64_intdigest(text), place, len(text), host, allow)
        place += len(text)
    entries.sort(order="digest")
    return entries.tobytes() + b"".join(verdicts), len(verdicts)


class RuleIndex:
    """The rule list of :func:`index_bytes`, mapped into memory from a file."""

    def __init__(self, path: str, count: int) -> None:
        file = np.memmap(path, np.uint8, "r")
        size = count * ENTRY.itemsize
        self.entries, self.texts = file[:size].view(ENTRY), file[size:]
        self.digests = self.entries["digest"]
        # A rule fits where its host ends and its path begins, so only lengths that rules have are tried.
        self.path_lengths = np.unique(self.entries["length"] - self.entries["host"]).tolist()
        self.host_lengths = np.unique(self.entries["host"]).tolist()

    def text(self, entry: np.void) -> bytes:
        return self.texts[int(entry["place"]) : int(entry["place"] + entry["length"])].tobytes()

    def decide(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """The longest fitting rule of each URL, and its verdict."""
        keys, owners, host_lengths = [], [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            host, path = (host or "").encode("utf-8"), (path or "").encode("utf-8")
            ends = [len(host) - n for n in self.host_lengths if n <= len(host)]
            starts = [at for at in ends if at == 0 or host[at - 1] == 0x2E]
            lengths = [n for n in self.path_lengths if n <= len(path)]
            for start in starts:
                keys += [host[start:] + path[:n] for n in lengths]
                host_lengths += [len(host) - start] * len(lengths)
            owners += [i] * (len(starts) * len(lengths))
        rules: list[str | None] = [None] * len(hosts)
        verdicts, best = ["allow"] * len(hosts), [(-1, -1)] * len(hosts)
        digests = np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))
        first, last = np.searchsorted(self.digests, digests), np.searchsorted(self.digests, digests, "right")
        for k in np.flatnonzero(first < last).tolist():
            for entry in self.entries[first[k] : last[k]]:
                i, size = owners[k], (len(keys[k]), host_lengths[k])
                if size > best[i] and entry["host"] == host_lengths[k] and self.text(entry) == keys[k]:
                    best[i], rules[i] = size, keys[k].decode("utf-8")
                    verdicts[i] = "allow" if entry["allow"] else "block"
        return rules, verdicts


@cache
def rule_index(name: str, count: int) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name), count)


def url_judge(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> Callable[[Column, Column], Column]:
    """A function from host and path to (rule, verdict) under the given (host, path, verdict) rules.

    The index is written to the shared checkpoint folder, and Spark hands the
    file to every executor.
    """
    index, count = index_bytes(rules)
    folder = scratch_path(spark, "url-rules")
    row = spark.createDataFrame([(index,)], "value binary").coalesce(1)
    row.select(F.col("value").cast("string")).write.text(folder)
    path = spark.read.format("binaryFile").load(folder).select("path").first()[0]
    spark.sparkContext.addFile(path)
    name = path.rpartition("/")[2]

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found, verdicts = rule_index(name, count).decide(hosts.to_pylist(), paths.to_pylist())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    return judge
