"""The CSV files here, with their stray quotes, are made up for the tests."""

from cartmill.sources.csv_records import _read_lines, _read_records
from cartmill.storage.folders import Folder


def test_stray_quote_does_not_merge_subsequent_lines(spark, tmp_path):
    unquoted_lines = [f"{n},plain" for n in range(200)]
    lines = [
        '1,"stray',
        *unquoted_lines,
        '2,"quoted",x',
        '3,"never closed',
        *unquoted_lines,
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    result = _read_lines(Folder(spark, str(tmp_path))).collect()
    assert sorted((row.line_no, row.text) for row in result) == [*enumerate(lines, 1)]
    assert len({row.record for row in result}) == len(lines)


def test_reassembles_multiline_record_across_file_splits(spark, tmp_path, as_if_large):
    record = '1,"first\r\n' + 'a ""b""\n\n' * 150 + '","second\nend"'
    (tmp_path / "one.csv").write_text(f"id,text\r\n{record}\r\n2,last\r\n")
    result = _read_records(Folder(spark, str(tmp_path))).collect()
    expected = [(1, "id,text"), (2, record), (305, "2,last")]
    assert sorted((row.line_no, row.line_text) for row in result) == expected
