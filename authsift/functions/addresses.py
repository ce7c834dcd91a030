"""Validation and normalization of IPv4 and IPv6 addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from authsift.functions.arrays import bind
from authsift.functions.text import full_match, strip

# Placeholder values that Windows logs when there is no remote address.
PLACEHOLDER_IPS = ("-", "127.0.0.1", "::1")

OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"
IPV4_TAIL = rf"(?<=:){IPV4}\z"
HEXTET = "[0-9a-fA-F]{1,4}"
HEXTETS = f"(?:{HEXTET}(?::{HEXTET}){{0,6}})?"
IPV6 = f"{HEXTET}(?::{HEXTET}){{7}}|(?!(?::*+[^:]++){{8}}){HEXTETS}::{HEXTETS}"
EXPANDED_IPV6 = "[0-9a-f]{4}(?::[0-9a-f]{4}){7}"
ALL_ZEROS = ":".join(["0000"] * 8)
MAPPED_PREFIX = "0000:0000:0000:0000:0000:ffff:"


def is_ipv4(text: Column) -> Column:
    return full_match(text, IPV4)


def is_ipv6(text: Column) -> Column:
    """Check whether ``text`` is an IPv6 address in any notation, without brackets or a zone ID."""
    return full_match(F.regexp_replace(text, IPV4_TAIL, "0:0"), IPV6)


def is_valid_ip(text: Column) -> Column:
    return is_ipv4(text) | is_ipv6(text)


def clean_ip(text: Column) -> Column:
    """Normalize an IP address, returning '' for placeholders and invalid values.

    IPv6 is expanded to eight groups of four lowercase hex digits. IPv4-mapped addresses are converted to IPv4.
    """

    def normalize(address: Column) -> Column:
        return (
            F.when(address.isin(*PLACEHOLDER_IPS), "")
            .when(is_ipv4(address), address)
            .when(is_ipv6(address), bind(_expand_ipv6(address), _unmap_ipv4))
            .otherwise("")
        )

    is_normalized = is_ipv4(text) & ~text.isin(*PLACEHOLDER_IPS)
    return F.when(is_normalized, text).otherwise(bind(strip(text), normalize))


def subnet_of(ip: Column) -> Column:
    """Return the /24 (IPv4) or /64 (IPv6) subnet of a normalized address, or null for any other input."""
    return F.when(
        is_ipv4(ip), F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))
    ).when(
        full_match(ip, EXPANDED_IPV6),
        F.concat(F.substring_index(ip, ":", 4), F.lit("::/64")),
    )


def _expand_ipv6(ipv6: Column) -> Column:
    octets = F.split(F.substring_index(ipv6, ":", -1), r"\.").cast("array<int>")
    tail_as_hex = F.format_string(
        "%02x%02x:%02x%02x", *(octets[index] for index in range(4))
    )
    all_hex = F.when(
        ipv6.contains("."), F.regexp_replace(ipv6, F.lit(IPV4_TAIL), tail_as_hex)
    ).otherwise(ipv6)
    padded = F.regexp_replace(
        F.regexp_replace(F.lower(all_hex), "[^:]+", "000$0"), "[^:]*([^:]{4})", "$1"
    )

    def fill_zero_groups(parts: Column) -> Column:
        head = F.element_at(parts, 1)
        tail = F.element_at(parts, -1)
        return F.overlay(
            F.overlay(F.lit(ALL_ZEROS), head, 1),
            tail,
            len(ALL_ZEROS) + 1 - F.length(tail),
        )

    return bind(F.split(padded, "::"), fill_zero_groups)


def _unmap_ipv4(long_form: Column) -> Column:
    octets = [
        F.conv(F.substring(long_form, start, 2), 16, 10) for start in (31, 33, 36, 38)
    ]
    ipv4 = F.concat_ws(".", *octets)
    return (
        F.when(~long_form.startswith(MAPPED_PREFIX), long_form)
        .when(ipv4.isin(*PLACEHOLDER_IPS), "")
        .otherwise(ipv4)
    )
