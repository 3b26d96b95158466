"""Tests that string packing round-trips losslessly and keeps distinct rows distinct."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tallywell.operators.packing import with_packed_strings
from tallywell.quality.responses import find_duplicate_rows
from tests.support import assert_same_rows

# Synthetic values, including the packing format's marker bytes and a split two-byte UTF-8 character.
TEXTS = [
    None,
    b"",
    b" ",
    b"a",
    b"\x1e",
    b"\x1f",
    b"a\x1f",
    b"\x00",
    b"\xc3\xa9",
    b"\xc3",
    b"\xa9",
]
HEX = [None if text is None else text.hex().upper() for text in TEXTS]
ROWS = [(first, 7, last) for first, last in product(HEX, HEX)]


@pytest.fixture
def awkward(spark):
    df = spark.createDataFrame(ROWS, "first string, number int, last string")
    return df.withColumns(
        {name: F.unhex(name).cast("string") for name in ("first", "last")}
    )


def to_hex(df):
    return df.withColumns({name: F.hex(name) for name in ("first", "last")})


def test_packing_round_trips_strings_byte_for_byte(awkward):
    restored_df = with_packed_strings(
        awkward, lambda packed_df: packed_df.repartition(3)
    )
    assert restored_df.schema == awkward.schema
    assert_same_rows(to_hex(restored_df), ROWS)


def test_distinct_rows_do_not_collide_when_packed(awkward):
    assert_same_rows(
        to_hex(find_duplicate_rows(awkward.union(awkward))), [(*row, 2) for row in ROWS]
    )


def test_transform_receives_unpacked_rows_when_no_string_columns(spark):
    assert_same_rows(
        with_packed_strings(spark.range(3), lambda df: df.filter("id > 1")), [(2,)]
    )
