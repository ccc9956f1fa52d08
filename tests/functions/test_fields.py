import math
import re
from itertools import product

from pyspark.sql.functions import array

from sylvamix.functions.fields import count_fields, split_fields, to_numbers
from tests.support.expressions import assert_maps
from tests.support.odd_rows import INVALID_NUMBERS, VALID_NUMBERS

EXPECTED_FIELDS = {
    None: [],
    "": [],
    ",,": [],
    " ": [" "],
    "1,2,,": ["1", "2"],
    ",1,,2, ": ["", "1", "", "2", " "],
    '"é,b"': ['"é', 'b"'],
}


def test_only_trailing_empty_fields_are_dropped(spark):
    assert_maps(spark, split_fields, EXPECTED_FIELDS)
    assert_maps(
        spark,
        count_fields,
        {line: len(fields) for line, fields in EXPECTED_FIELDS.items()},
    )


def test_to_numbers_returns_null_if_any_field_is_invalid(spark):
    cases = {"1, 2.5 ,3e1,": [1.0, 2.5, 30.0], "1,,2": None, "1,x": None}

    assert_maps(spark, lambda line: to_numbers(split_fields(line)), cases)


def test_to_numbers_accepts_only_finite_decimals(spark):
    def reference_parse(text):
        match = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return [float(text)] if match and math.isfinite(float(text)) else None

    short_strings = [
        "".join(chars) for n in range(5) for chars in product("9+-.e ", repeat=n)
    ]
    cases = {
        text: reference_parse(text)
        for text in short_strings + VALID_NUMBERS + INVALID_NUMBERS
    }

    assert_maps(spark, lambda field: to_numbers(array(field)), cases)
