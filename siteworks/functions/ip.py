"""IP address text to 128-bit values and back.

Addresses are held as ``struct<version int, hi bigint, lo bigint>``: the
upper and lower 64 bits of the unsigned 128-bit value as signed longs (IPv4
sits in the low 32 bits).  Parsing and printing use the standard library's
``ipaddress`` in Arrow batches; callers apply them to distinct addresses,
never to every fact row.  Masking and prefix comparison are plain Column
arithmetic on the two halves.
"""

from __future__ import annotations

import functools
import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

IP_STRUCT = "struct<version:int,hi:bigint,lo:bigint>"
_MASK64 = (1 << 64) - 1


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _parse_one(text):
    if text is None:
        return None
    try:
        addr = ipaddress.ip_address(text.strip())
    except ValueError:
        return None
    v = int(addr)
    return {"version": addr.version, "hi": _signed(v >> 64), "lo": _signed(v & _MASK64)}


def _parse_batch(text: pd.Series) -> pd.DataFrame:
    parsed = [_parse_one(t) for t in text]
    return pd.DataFrame({
        "version": pd.array([p["version"] if p else None for p in parsed], dtype="Int32"),
        "hi": pd.array([p["hi"] if p else None for p in parsed], dtype="Int64"),
        "lo": pd.array([p["lo"] if p else None for p in parsed], dtype="Int64"),
    })


def _format_one(version, hi, lo):
    if version is None or hi is None or lo is None or pd.isna(version):
        return None
    v = ((int(hi) & _MASK64) << 64) | (int(lo) & _MASK64)
    return str(ipaddress.IPv4Address(v) if int(version) == 4 else ipaddress.IPv6Address(v))


def _format_batch(version: pd.Series, hi: pd.Series, lo: pd.Series) -> pd.Series:
    return pd.Series([_format_one(v, h, lo_) for v, h, lo_ in zip(version, hi, lo)], dtype=object)



@functools.cache
def _udfs():
    return pandas_udf(_parse_batch, IP_STRUCT), pandas_udf(_format_batch, "string")


def parse_ip(text: Column) -> Column:
    """Parse dotted IPv4 or IPv6 text (compressed forms allowed); null when invalid."""
    raw = _udfs()[0](text)
    return F.when(raw["version"].isNotNull(), raw)


def format_ip(version: Column, hi: Column, lo: Column) -> Column:
    """Print an address: IPv4 dotted, IPv6 lower case with the longest zero run compressed."""
    # The halves travel as text: nullable longs would reach pandas as float64.
    return _udfs()[1](version, hi.cast("string"), lo.cast("string"))


def hex128(ip: Column) -> Column:
    """32 lower-case hex digits of the unsigned 128-bit value."""
    return F.lower(F.concat(F.lpad(F.hex(ip["hi"]), 16, "0"), F.lpad(F.hex(ip["lo"]), 16, "0")))


def _mask(half: Column, bits: int) -> Column:
    """Keep the top ``bits`` (0..64) of a 64-bit half."""
    if bits <= 0:
        return F.lit(0).cast("bigint")
    if bits >= 64:
        return half
    return half.bitwiseAND(F.lit(-1 << (64 - bits)).cast("bigint"))


def masked(ip: Column, prefix_bits: int) -> Column:
    """The network part of an address for a prefix length counted from the top of its
    own family (32 bits for IPv4, 128 for IPv6)."""
    v4 = F.struct(F.lit(4).alias("version"), F.lit(0).cast("bigint").alias("hi"),
                  ip["lo"].bitwiseAND(F.lit((_MASK64 << (32 - min(prefix_bits, 32))) & 0xFFFFFFFF)
                                      .cast("bigint")).alias("lo"))
    hi_bits, lo_bits = min(prefix_bits, 64), max(prefix_bits - 64, 0)
    v6 = F.struct(F.lit(6).alias("version"), _mask(ip["hi"], hi_bits).alias("hi"),
                  _mask(ip["lo"], lo_bits).alias("lo"))
    return F.when(ip["version"] == 4, v4).otherwise(v6)


def network_of(cidr: str) -> tuple[int, int, int, int]:
    """(version, prefix length, hi, lo) of a CIDR block or single address."""
    net = ipaddress.ip_network(cidr.strip(), strict=False)
    v = int(net.network_address)
    return net.version, net.prefixlen, _signed(v >> 64), _signed(v & _MASK64)


def anonymized(ip: Column) -> Column:
    """IPv4 keeps /24, IPv6 keeps /64 (the rest zero); null for anything else."""
    return F.when(ip.isNotNull(), F.when(ip["version"] == 4, masked(ip, 24)).otherwise(masked(ip, 64)))


_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_BYTE}(\.{_BYTE}){{3}}"
_GROUPS = "[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"


def is_ipv4(text: Column) -> Column:
    """Four decimal numbers from 0 to 255 without leading zeros, and nothing else."""
    return text.rlike(rf"\A{_IPV4}\z")


def is_address(text: Column) -> Column:
    """IPv4 or IPv6 text without port, brackets, zone or mask; null for null."""
    # The last two groups of an IPv6 address may be written as IPv4.
    v6 = F.regexp_replace(text, rf":{_IPV4}\z", ":0:0")
    groups = F.regexp_count(v6, F.lit("[0-9A-Fa-f]+"))
    whole = v6.rlike(rf"\A{_GROUPS}\z") & (groups == 8)
    shortened = v6.rlike(rf"\A({_GROUPS})?::({_GROUPS})?\z") & (groups <= 7)
    return is_ipv4(text) | whole | shortened


def in_ipv4_networks(text: Column, networks: list[str]) -> Column:
    """True for IPv4 text in one of the CIDR blocks; false for all other text and null."""
    parts = F.split(text, r"\.")
    number = sum(F.get(parts, F.lit(i)).try_cast("bigint") * 256 ** (3 - i) for i in range(4))
    inside = F.lit(False)
    for network in map(ipaddress.IPv4Network, networks):
        inside = inside | number.between(int(network.network_address), int(network.broadcast_address))
    return F.coalesce(is_ipv4(text) & inside, F.lit(False))
