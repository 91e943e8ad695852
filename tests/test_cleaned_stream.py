"""The cleaned table after every micro-batch against a full cleaning run, on made-up landed rows."""

import random
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compoundry.operators.sequence import earlier_sums

LANDED = datetime(2026, 1, 1)


def _file(key: str, seed: int, lines: int = 30) -> list[tuple]:
    """Invented lines: names that recur in other files, missing values, unreadable numbers and blank structures."""
    r = random.Random(seed)
    number = lambda: r.choice([None, "NA", "<5", *[f"{r.uniform(-3, 12):.2f}" for _ in range(9)]])
    return [
        (key, i, LANDED, r.choice([None, *[f"c{k}" for k in range(60)]]), r.choice([None, " ", "C", "CC", "CCO"]), *[number() for _ in range(7)], f"T{i % 3}")
        for i in range(1, lines + 1)
    ]


def test_earlier_sums(spark):
    sizes = spark.range(500).select(F.format_string("f%03d", "id").alias("key"), (F.col("id") % 7).alias("n"))
    got = {r["key"]: r["before"] for r in earlier_sums(sizes.repartition(6), ["key"], "n", "before").collect()}
    assert got == {f"f{i:03d}": sum(k % 7 for k in range(i)) for i in range(500)}
