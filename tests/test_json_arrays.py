import pytest

from meterhouse.responses.json_arrays import field_totals, load_json_arrays
from tests.builders import write_lines

FILES = {
    "a.json": [
        '[{"id": 1, "price": 2, "code": "", "size": {"w": 1.0}, "tags": ["x", "7"], "Id": true},',
        ' {"id": 2, "price": 0.5, "code": 4, "none": null, "bare": {}, "a.b: OBJECT": [[1], []]}]',
    ],
    "b.json": [
        '[{"id": 9007199254740993, "code": {"k": 1}, "tags": [null], "unused": []}]'
    ],
    "c.json": ["[]"],
}


def test_infers_schema_from_all_values_and_keeps_mixed_types_as_strings(
    spark, tmp_path
):
    for filename, lines in FILES.items():
        write_lines(tmp_path / "in" / filename, lines)
    table = load_json_arrays(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert (
        dict(table.rows.dtypes).items()
        >= {"id": "bigint", "size": "struct<w:double>"}.items()
    )
    assert sorted(table.rows.select("id", "code").collect()) == [
        (1, ""),
        (2, "4"),
        (9007199254740993, '{"k":1}'),
    ]
    assert {row[0]: row[1:] for row in field_totals(table).collect()} == {
        "id": ("bigint", 3, 3, 3, pytest.approx(9007199254740996)),
        "Id": ("boolean", 3, 1, 0, None),
        "price": ("double", 3, 2, 2, 2.5),
        "code": ("string", 3, 3, 1, 4.0),
        "size": ("struct", 3, 1, 0, None),
        "size.w": ("double", 3, 1, 1, 1.0),
        "tags": ("array", 3, 2, 0, None),
        "tags[]": ("string", 3, 2, 1, 7.0),
        "none": ("string", 3, 0, 0, None),
        "bare": ("struct", 3, 1, 0, None),
        "unused": ("array", 3, 1, 0, None),
        "a.b: OBJECT": ("array", 3, 1, 0, None),
        "a.b: OBJECT[]": ("array", 3, 2, 0, None),
        "a.b: OBJECT[][]": ("bigint", 3, 1, 1, 1.0),
    }


# Synthetic malformed input files.
@pytest.mark.parametrize("content", ['[{"id": 1}', '{"id": 1}', "[1]"])
def test_load_fails_if_file_is_not_an_array_of_objects(spark, tmp_path, content):
    write_lines(tmp_path / "in/bad.json", [content])
    with pytest.raises(Exception, match="bad.json is not one JSON array"):
        load_json_arrays(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()
