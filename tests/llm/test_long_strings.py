"""Secrets in texts with very long strings, made up for the test."""

import base64
import random
import time

import pytest
from pyspark.sql import functions as F

from facetflow.llm import secret_scan


def most_random(string, size=secret_scan.WINDOW):
    from math import log2

    best = 0.0
    for at in range(len(string) - size + 1):
        window = string[at : at + size]
        best = max(best, -sum(n / size * log2(n / size) for n in (window.count(c) for c in set(window))))
    return best


def test_long_strings_take_linear_time(spark):
    image = base64.b64encode(random.Random(1).randbytes(750_000)).decode().rstrip("=")
    plain = "xyz1" * 250_000
    rows = spark.createDataFrame([(1, f"see {image} here"), (2, f"see {plain} here")], "doc_id int, text string").repartition(2)
    began = time.monotonic()
    found = secret_scan.find_secrets(rows).select("doc_id", secret_scan.listed(F.col("secrets")).alias("found")).collect()
    assert {r.doc_id: r.found for r in found} == {1: f"random:4:{4 + len(image)}", 2: ""}
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("seed", range(3))
def test_a_random_window_is_found_wherever_it_stands(spark, seed):
    draw, letters = random.Random(seed), "abcdefghijklmnopqrstuvwxyz0123456789"
    strings = []
    for at in (0, 475, 480, 490, 499, 500, 501, 980, 1200):
        for bits in (12, 16, 22):
            plain = "ab1" * 450
            strings.append(plain[:at] + "".join(draw.choices(letters[:bits], k=20)) + plain[at + 20 :])
    rows = spark.createDataFrame([(s,) for s in strings], "s string")
    got = {r.s: r.found for r in rows.select("s", secret_scan.is_random(F.col("s")).alias("found")).collect()}
    assert got == {s: most_random(s) >= 3.6 - 1e-12 for s in strings}
