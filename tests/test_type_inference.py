"""Test that the integer fast path in type inference returns the same types as the full check."""

from pyspark.sql.functions import col

from tillcast.sources.csv_files import _TYPE_BITS, _compatible_type_mask


def test_infers_compatible_types_including_boundary_values(spark):
    numeric_types = ["int", "bigint", "double"]
    expected = {
        "+007": numeric_types,
        "-2147483648": numeric_types,
        "2147483648": numeric_types[1:],
        "9223372036854775807": numeric_types[1:],
        "9223372036854775808": numeric_types[2:],
        "0" * 20 + "1": numeric_types,
        "1.5": numeric_types[2:],
        "2024-02-29": ["date", "timestamp"],
        "TRUE": ["boolean"],
        "12a": [],
    }
    df = spark.createDataFrame(
        [(text,) for text in [*expected, "", None]], "text string"
    )
    masks = dict(df.select("text", _compatible_type_mask(col("text"))).collect())
    assert (masks.pop(""), masks.pop(None)) == (None, None)
    assert {
        text: [dtype for dtype, bit in _TYPE_BITS.items() if bit & mask]
        for text, mask in masks.items()
    } == expected
