"""Types that a file's own values leave open."""

import random

import pytest

from payprep.sources import files
from payprep.sources.inference import infer_columns

COLUMNS = {
    "small": (["1", "-2147483648", "+7", "", '"12"'], "int"),
    "large": (["1", "2147483648"], "bigint"),
    "huge": (["1", "9223372036854775808"], "double"),
    "amount": (["12.", ".5", "NaN", "7", "-0.1"], "double"),
    "when": (["2021-02-28 23:59:59", "  2020-02-29 00:00:00", '"2021-01-01 01:01:01"'], "timestamp"),
    "no day": (["2021-02-29 00:00:00"], "string"),
    "midnight": (["2021-02-28 24:00:00"], "string"),
    "mixed": (["2021-02-28 00:00:00", "5"], "string"),
    "space": ([" 5"], "string"),
    "exponent": (["1e5"], "string"),
    "empty": (["", '""'], "string"),
}


def _lines():
    rows = [[values[i] if i < len(values) else "" for values, _ in COLUMNS.values()] for i in range(5)]
    return [",".join(COLUMNS), *(",".join(r) + ",beyond the header" for r in rows), "  ", "3"]


@pytest.mark.parametrize("seed", range(3))
def test_order_of_lines_does_not_matter(spark, seed):
    header, *data = _lines()
    random.Random(seed).shuffle(data)
    rows = [("a", i, line) for i, line in enumerate(["\ufeff" + header, *data], 1)] + [("alone", 1, 'x,"y"'), ("blank", 1, "")]
    found = infer_columns(spark.createDataFrame(rows, "file_key string, line_no long, line string").repartition(4)).collect()
    want = [("a", i, name, kind) for i, (name, (_, kind)) in enumerate(COLUMNS.items(), 1)]
    assert sorted(map(tuple, found)) == [*want, ("alone", 1, "x", "string"), ("alone", 2, "y", "string"), ("blank", 1, "", "string")]


def test_files_give_the_same(spark, scratch):
    for name in ("2021-06-01.txt", "2021-06-02.txt"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8-sig") as file:
            file.write("\n".join(_lines()) + "\n")
    found = sorted(map(tuple, files.read_csv_inferred(spark, scratch).where("file_key = '2021-06-02.txt'").collect()))
    assert [r[2:] for r in found] == [(name, kind) for name, (_, kind) in COLUMNS.items()]
