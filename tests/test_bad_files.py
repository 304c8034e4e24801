"""France files that hold no order array."""

import pyarrow as pa

from salesloom.plans.raw import load_raw_tables
from salesloom.sources import Landing, Warehouse, read_feed_france
from salesloom.sources.france import parse_body, parsed_bodies


def test_load_lists_exactly_the_files_that_are_no_array(spark, odd, tmp_path):
    written = load_raw_tables(spark, Landing(odd), Warehouse(spark, str(tmp_path)))
    want = {r.source_file for r in read_feed_france(spark, Landing(odd)).collect() if parse_body(r.body) is None}
    assert {r.source_file for r in written["bad_france_files"].collect()} == want
    assert want


def test_records_of_a_file_are_handed_on_before_the_next_is_read():
    read = []

    def batches():
        for name in ("a", "b"):
            read.append(name)
            yield pa.array([f'[{{"Order ID": "{name}1"}}, {{"Order ID": "{name}2"}}]', "[{"])

    rows = parsed_bodies(batches())
    first = next(rows)
    assert len(first) == 1 and [r["order_id"] for r in first[0].as_py()] == ["a1", "a2"] and read == ["a"]
    assert [None if r[0].as_py() is None else len(r[0].as_py()) for r in rows] == [None, 2, None]
