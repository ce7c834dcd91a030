"""Test column functions against the standard library and explicit expected values."""

import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from authsift.functions.accounts import account_of
from authsift.functions.addresses import clean_ip, is_valid_ip, subnet_of
from authsift.functions.free_form_times import parse_free_form_time
from authsift.functions.text import parse_int
from authsift.functions.times import format_time, parse_time, utc_day
from tests import brute_force
from tests.helpers import records

ADDRESSES = [
    *(
        "",
        "-",
        "::",
        "::1",
        "0:0:0:0:0:0:0:1",
        "127.0.0.1",
        "127.0.0.2",
        "0.0.0.0",
        "255.255.255.255",
        "1.2.3.256",
    ),
    *(
        "\u2003 10.0.0.1\t",
        "10.0.0.1\n",
        "1.2.3.04",
        "1.2.3.4:80",
        "[2001:db8::1]",
        "fe80::1%4",
        "\uff11.2.3.4",
    ),
    *(
        "::ffff:1.2.3.4",
        "::FFFF:7F00:1",
        "0:0:0:0:0:ffff:9.8.7.6",
        "64:ff9b::1.2.3.4",
        "1:2:3:4:5:6:1.2.3.4",
    ),
    *(
        "1:2:3:4:5:6:7:8",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
        "1:2:3:4::5:6:7:8",
        "FD00:F7:b445::13",
        "1::2::3",
    ),
]
TIMES = [
    *(
        "2026-03-02T07:05:09Z",
        "2026-03-08 02:30:00",
        "2026-03-02T07:05:09.999999999Z",
        "2024-02-29T23:59:59.5",
    ),
    *(
        "2026-03-02T07:05:09+05:30",
        "2026-03-02 07:05:09.250000-23:59",
        "2026-03-02T24:00:00",
        "2026-06-30T23:59:60Z",
    ),
    *(
        "Fri, 02 Mar 2026 07:05:09 GMT",
        "Mon, 31 Apr 2026 07:05:09 GMT",
        "03/02/2026 07:05:09",
        "13/02/2026 07:05:09",
    ),
    *(
        "0001-01-01T00:00:00+00:01",
        "9999-12-31T23:59:59-00:01",
        "0000-01-01T00:00:00Z",
        "1601-01-01T00:00:00.000001Z",
    ),
    *(
        "",
        "NaT",
        "2026-03-02",
        "2026-03-02T07:05",
        "2026-3-2T7:5:9Z",
        "2026-03-02T07:05:09Z\n",
        "now",
    ),
]


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        row["text"]: row["value"]
        for row in records(df.withColumn("value", column_fn(F.col("text"))))
    }


def add_corrupted_variants(texts, alphabet: str) -> set[str]:
    """Return the input strings plus randomly corrupted variants of each."""
    rng, variants = random.Random(0), set(texts)
    for text in texts * 150:
        start = rng.randint(0, len(text))
        variants.add(
            text[:start]
            + rng.choice(["", *alphabet])
            + text[start + rng.randint(0, 2) :]
        )
    return variants


def test_ip_validation_and_normalization_match_stdlib(spark):
    texts = add_corrupted_variants(ADDRESSES, "0019fFg::.. ")
    assert evaluate(spark, is_valid_ip, texts) == {
        text: brute_force.address(text) is not None for text in texts
    }
    normalized = evaluate(spark, clean_ip, texts)
    assert normalized == {text: brute_force.normalize_ip(text) for text in texts}
    assert evaluate(spark, clean_ip, [*normalized.values(), None]) == {
        ip: ip for ip in normalized.values()
    } | {None: ""}


def test_timestamp_parsing_matches_stdlib(spark):
    texts = add_corrupted_variants(TIMES, "0123699TZ:-+. ")
    assert evaluate(spark, parse_time, texts) == {
        text: brute_force.parse_time(text) for text in texts
    }


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    times = {text: time for text in TIMES if (time := brute_force.parse_time(text))}
    assert evaluate(spark, lambda text: format_time(parse_time(text)), times) == {
        k: str(t) for k, t in times.items()
    }
    assert evaluate(spark, lambda text: utc_day(parse_time(text)), times) == {
        k: t.date() for k, t in times.items()
    }


def test_free_form_timestamp_parsing(spark):
    valid_inputs = {
        "Mar 2 2026 at 05:00": (2026, 3, 2, 5, 0),
        "Monday, March 2nd, 2026 7:05:09 PM": (2026, 3, 2, 19, 5, 9),
        "12:30 a.m. on the 21st of September 2026": (2026, 9, 21, 0, 30),
        "2 August 2026 12pm": (2026, 8, 2, 12, 0),
        "Mon Mar  2 07:05:09 UTC 2026": (2026, 3, 2, 7, 5, 9),
        "02/Mar/2026 07:05:09 -0800": (2026, 3, 2, 15, 5, 9),
        "2026/3/2 7:05 GMT+5:30": (2026, 3, 2, 1, 35),
        "2026-03-02T07:05:09,25Z": (2026, 3, 2, 7, 5, 9, 250_000),
        "20260302T070509Z": (2026, 3, 2, 7, 5, 9),
        "25.03.2026 07:05": (2026, 3, 25, 7, 5),
        "3/2/2026": (2026, 3, 2),
    }
    invalid_inputs = [
        "",
        "not recorded",
        "07:05",
        "Mar 2 07:05",
        "Feb 30 2026",
        "Mar 2 2026 25:00",
        "Mar 2 2026 13:00 pm",
    ]
    invalid_inputs += [
        "Mar 2 2026 07:05 PST",
        "Mar 2 2026 07:05 08:05",
        "2026-13-45T07:05:09Z",
        "marble 2 2026",
        None,
    ]
    expected = {
        text: datetime(*parts, tzinfo=UTC) for text, parts in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_free_form_time, expected) == expected


def test_integer_parsing(spark):
    texts = [
        "4625",
        "+04625",
        "-2147483648",
        "2147483648",
        "0" * 30 + "7",
        "4625.0",
        "1e3",
        " 1",
        "\u0664",
        "",
        "-",
    ]
    assert evaluate(spark, parse_int, texts) == {
        text: brute_force.parse_int(text) for text in texts
    }


def test_subnet_extraction(spark):
    expected = {
        "10.1.2.3": "10.1.2.0/24",
        "2001:0db8:0001:0002:0000:0000:0000:0009": "2001:0db8:0001:0002::/64",
        **dict.fromkeys(["2001:db8::9", "10.1.2.3 ", "10.1.2.03", ""]),
    }
    assert evaluate(spark, subnet_of, expected) == expected


def test_account_normalization(spark):
    expected = {
        "CORP\\Ann": "ann",
        "a\\b\\ANN@x@y": "ann",
        "a@b\\C": "c",
        "@x": "",
        " RENÉ": " rené",
        "İ": "i̇",
    }
    assert evaluate(spark, account_of, expected) == expected
