"""One large JSON file of France's orders, read in many small splits, against
a parse of the whole text.  All texts are made up for these tests."""

import json
import random

import pytest

from salesloom.plans.archive import france_archive_load
from salesloom.schemas import RAW_FIELDS
from salesloom.sources import Warehouse
from salesloom.sources.france import parse_body

TEXTS = ["plain", 'quote " and comma, [x]', "back\\slash\\", '\\",{', "é漢😀", "", "},{", "line\nbreak", "]"]


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "611", "spark.sql.files.openCostInBytes": "1",
             "spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def load(spark, folder, text):
    path = folder / "archive.json"
    path.write_bytes(text if isinstance(text, bytes) else text.encode())
    rows = france_archive_load(spark, str(path)).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    bad = Warehouse.of(spark).read("quarantine", "bad_france_archives").count()
    return [tuple(r)[1:] for r in rows], bad


def made_up_archive(count):
    rng = random.Random(5)
    elements = []
    for n in range(count):
        fields = {"Order ID": f"F{n}", "Customer Name": rng.choice(TEXTS), "Delivery Address": rng.choice(TEXTS) * rng.randint(0, 9),
                  "Quantity": rng.choice([None, True, [1, {"a": ","}]])}
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        elements.append(rng.choice([text, text[:-1] + ', "Tax": 112.80}', "17", '"a,b"', "[]", "[[1,2],[3]]"] if n % 7 == 0
                                   else [text, text[:-1] + ', "Tax": 112.80}']))
    return " [" + rng.choice([",", " ,\n"]).join(elements) + "]\n"


def test_archive_gives_the_rows_of_a_whole_parse(spark, small_splits, tmp_path):
    text = made_up_archive(60)
    want = [tuple(r[c] for c in RAW_FIELDS) for r in parse_body(text)]
    assert load(spark, tmp_path, text) == (want, 0)
    assert Warehouse.of(spark).read("staging", "france_archive_splits").count() > 10


@pytest.mark.parametrize("text", [
    '[{"Order ID": "1"}, {"Order ID": "2"}', '[{"Order ID": "1"},]', '[{"Order ID": "1"}],', '[1],[2]', "[1,2],[3,4]", "[1,,2]",
    '[{"Order ID": "1}, 2]', "", "{}", '[1, {"a": 1], 2}', b'[1, "\xff", 2]', "[1][2]", '["a\\,b"]', "[,]", "1,2"])
def test_broken_archive_gives_no_rows(spark, tmp_path, text):
    assert load(spark, tmp_path, text) == ([], 1)


def test_empty_array_is_valid(spark, tmp_path):
    assert load(spark, tmp_path, " [ ] ") == ([], 0)
