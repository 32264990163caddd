"""Filter URLs by host and path rules, then by a list of hosts held in a Bloom filter cascade.

A Bloom filter can report a key that was never added. Over a known universe of keys
those errors can be listed, so a second filter encodes them, a third encodes the listed
keys that the second reports by mistake, and so on until none is left. A key's exact
membership is then the parity of the first filter that lacks it: no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: First "://", then the host, then the path up to a query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Size of a Bloom filter for each key that it encodes.
BITS_PER_KEY = 10


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty if the url is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty if the url is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and a path prefix, such as ``example.org/en/``."""

    site: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        """True for the rule's host and its subdomains if the path starts alike."""
        domain, slash, rest = self.site.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule's site and verdict, null where none fits."""
    ordered = sorted(rules, key=lambda r: -len(r.site))
    pick = lambda value: F.coalesce(F.lit(None).cast("string"),
                                    *(F.when(r.fits(host, path), F.lit(value(r))) for r in ordered))
    return pick(lambda r: r.site), pick(lambda r: r.verdict)


@dataclass(frozen=True)
class BloomLevel:
    """One filter: a single row with ``words``, an array of 64-bit words."""

    table: DataFrame
    bits: int
    seed: int
    hashes: int

    def has(self, key: Column) -> Column:
        words = self.table.scalar()
        found = [F.getbit(F.get(words, (place / 64).cast("int")), (place % 64).cast("int")) == 1
                 for place in _places(key, self.bits, self.seed, self.hashes)]
        every = found[0]
        for more in found[1:]:
            every = every & more
        return every


def _places(key: Column, bits: int, seed: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def bloom_level(keys: DataFrame, bits: int, seed: int, hashes: int) -> BloomLevel:
    """Encode the column ``key`` in ``bits`` bits, set by ``bit_or`` per 64-bit word."""
    spark = keys.sparkSession
    place = F.explode(F.array(*_places(F.col("key"), bits, seed, hashes)))
    ones = keys.select(place.alias("place")).select(
        (F.col("place") / 64).cast("long").alias("word"),
        F.expr("shiftleft(1L, cast(place % 64 as int))").alias("value"))
    zeros = spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("value"))
    filled = ones.unionAll(zeros).groupBy("word").agg(F.bit_or("value").alias("value"))
    packed = filled.agg(F.sort_array(F.collect_list(F.struct("word", "value"))).alias("all"))
    return BloomLevel(stored(packed.select(F.col("all.value").alias("words")), "bloom"), bits, seed, hashes)


def bloom_cascade(listed: DataFrame, others: DataFrame, hashes: int = 4) -> list[BloomLevel]:
    """Filters that separate the ``listed`` keys from all ``others`` without error.

    Both have one column, ``key``, without repeats. Each level stores only the level
    before's errors, so sizes fall fast.
    """
    levels: list[BloomLevel] = []
    encode, against = listed, others
    while count := encode.count():
        level = bloom_level(encode, 64 * -(-count * BITS_PER_KEY // 64), len(levels), hashes)
        levels.append(level)
        encode, against = stored(against.filter(level.has(F.col("key"))), "bloom-errors"), encode
    return levels


def in_cascade(levels: Sequence[BloomLevel], key: Column) -> Column:
    """Exact membership for keys of the universe: listed keys leave at an even level."""
    verdict = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        verdict = F.when(levels[depth].has(key), verdict).otherwise(F.lit(depth % 2 == 1))
    return verdict


def mark_listed(rows: DataFrame, column: str, listed: DataFrame, max_bits: int = 1 << 27) -> DataFrame:
    """Add ``listed``: whether ``column``, which holds no null, is a ``key`` of ``listed``.

    Every task holds a filter whole. Keys that would need one of much more than ``max_bits``
    bits are dealt into parts by hash, each with a cascade of its own. The rows are then written
    once, in order of their part, and each part reads only its own.
    """
    universe = stored(rows.select(F.col(column).alias("key")).distinct(), "keys")
    inside = stored(universe.join(listed.distinct(), "key", "left_semi"), "listed")
    outside = universe.join(inside, "key", "left_anti")
    # The second level encodes the first one's errors, fewer than one in fifty other keys.
    most = max(inside.count(), universe.count() // 50)
    parts = max(1, -(-most * BITS_PER_KEY // max_bits))
    if parts == 1:
        return rows.withColumn("listed", in_cascade(bloom_cascade(inside, outside), F.col(column)))

    def part(key: str) -> Column:
        return F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts))

    ordered = stored(rows.select(part(column).alias("part"), F.struct("*").alias("row")).sortWithinPartitions("part"), "parts")
    marked = []
    for number in range(parts):
        levels = bloom_cascade(inside.filter(part("key") == number), outside.filter(part("key") == number))
        own = ordered.filter(F.col("part") == number).select("row.*")
        # Written at once, so that the driver plans with one part's filters at a time.
        marked.append(stored(own.withColumn("listed", in_cascade(levels, F.col(column))), "marked"))
    return reduce(DataFrame.unionAll, marked)


def hosts_with_terms(hosts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Hosts (column ``key``) one of whose labels has a term between hyphens or alone."""
    pattern = r"(^|[.-])(" + "|".join(terms) + r")([.-]|$)"
    return hosts.filter(F.col("key").rlike(pattern))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked_hosts: DataFrame, max_bits: int = 1 << 27) -> DataFrame:
    """Allow or block every url: by its longest rule, else by the list of blocked hosts.

    ``pages`` needs page_id and url; ``blocked_hosts`` has one column, ``key``. Returns
    page_id, host, path, rule, verdict and ``listed``. A null url or one without
    ``://`` has empty host and path, fits no rule and is allowed unless the empty host is
    listed. Repeated rows are judged alike, and an empty table gives an empty one. A list too
    long for filters of about ``max_bits`` bits is judged in parts.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    marked = mark_listed(parts, "host", blocked_hosts, max_bits)
    site, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    return marked.select("page_id", "host", "path", site.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
