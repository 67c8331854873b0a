"""Uploads with broken records: sound ones are loaded, broken ones kept with their text and reason."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tablelens.sources.batch import load_batch
from tablelens.sources.readers import delimited_text, read_table

SCHEMA = T.StructType().add("id", "long").add("name", "string").add("pay", "double")


def _write(path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def test_broken_records_are_set_aside(spark, tmp_path):
    # Rows made up for the test; some are broken on purpose.
    csv = _write(tmp_path / "a.csv", 'id,name,pay\n1," a ""b"", c\nd ",1.5\n2,NA,\n3,x,2,"y,\nz"\n4,short\nfive,w,3\n6,é,-inf\n6,é,-inf\n')
    jsonl = _write(tmp_path / "b.jsonl", '{"id":7,"name":"NA","pay":null}\n{"id":8,"name":"cut","pay":1.0\n{"id":"x","name":"n","pay":1}\n\n'
                   '{"name":"\\n","id":9,"more":1}\n')
    empty = _write(tmp_path / "c.csv", "id,name,pay\n")
    loaded, quarantine, report = load_batch(spark, [csv, jsonl, empty], SCHEMA, str(tmp_path / "run"))
    assert sorted(map(tuple, loaded.drop("file").collect()), key=lambda r: r[0]) == [
        (1, ' a "b", c\nd ', 1.5), (2, None, None), (6, "é", float("-inf")), (6, "é", float("-inf")), (7, "NA", None), (9, "\n", None)]
    assert {(r.reason, r.record) for r in quarantine.collect()} == {
        ("4 fields instead of 3", '3,x,2,"y,\nz"'), ("2 fields instead of 3", "4,short"), ("unfitting value in id", "five,w,3"),
        ("no JSON object with fitting values", '{"id":8,"name":"cut","pay":1.0'),
        ("no JSON object with fitting values", '{"id":"x","name":"n","pay":1}')}
    assert {tuple(r) for r in report.collect()} == {(csv, 4, 3), (jsonl, 2, 2), (empty, 0, 0)}


def test_other_files_are_refused_before_reading(spark, tmp_path):
    for name in ("missing.xlsx", "missing.parquet"):
        with pytest.raises(ValueError):
            load_batch(spark, [str(tmp_path / name)], SCHEMA, str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()


def test_surplus_fields_are_an_error(spark, tmp_path):
    path = _write(tmp_path / "long.csv", "a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="more than 2 fields in the record 3,4,5"):
        read_table(spark, path).collect()
    short = _write(tmp_path / "short.csv", 'a,b\n1,"x,y"\n3\n')
    assert sorted(map(tuple, read_table(spark, short).collect())) == [(1, "x,y"), (3, None)]


@pytest.mark.parametrize("rows", ['1,"x ""y"", z"\n2," "\n', '1,"x\ny"\n2,b\n', 'a"b,"c\nd",e"f\n', '5" a,6" b\n', '1,"a\r\nb"\n', '"""",","\n'])
def test_files_read_by_line_and_as_a_whole_agree(spark, tmp_path, rows):
    path = _write(tmp_path / "t.csv", "p,q\n" + rows)
    assert delimited_text(spark, path).collect() == delimited_text(spark, path, multiline=True).collect()


def test_lines_of_tabs_are_rows(spark, tmp_path):
    path = _write(tmp_path / "t.tsv", "p\tq\n\t\n1\t2\n")
    assert sorted(map(tuple, read_table(spark, path).collect()), key=str) == [(1, 2), (None, None)]


def test_broken_json_is_an_error(spark, tmp_path):
    # Made up for the test: the second record is cut off.
    for name, text in (("a.jsonl", '{"a":1}\n{"a":2\n'), ("b.json", '[{"a":1},{"a":2]')):
        with pytest.raises(ValueError, match="not valid JSON"):
            read_table(spark, _write(tmp_path / name, text))
    assert read_table(spark, _write(tmp_path / "c.jsonl", '{"a":1}\n\n{"a":null}\n')).count() == 2
