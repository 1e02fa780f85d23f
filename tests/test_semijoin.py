import pytest

from ledgerline.operators import semijoin


@pytest.mark.parametrize("few, bits", [(1000, 64), (0, 1 << 20), (0, 64), (0, 1 << 16)])
def test_rows_are_found_and_left_out(spark, few, bits):
    rows = spark.createDataFrame([(i if i < 500 else None, f"text {i}") for i in range(510)], "id long, text string")
    keys = spark.createDataFrame([(i,) for i in [*range(0, 700, 7), 7, None]], "id long")
    listed = set(range(0, 500, 7))
    found = [r.id for r in semijoin.with_keys(rows, "id", keys, few, bits).collect()]
    assert listed <= set(found) and len(found) == len(set(found)) and None not in found
    if bits > 1 << 10:
        assert len(found) < 100
    left = [r.text for r in semijoin.without_keys(rows, "id", keys, few, bits).collect()]
    assert sorted(left) == sorted(f"text {i}" for i in range(510) if i not in listed)
