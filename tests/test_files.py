import pytest

from tessitura.sources.files import read_csv_export, read_csv_headed, write_csv


def test_csv_tells_null_from_text_and_keeps_spaces(spark, scratch_dir):
    rows = [(1, None, ["a", 'b"c']), (2, "  two, \"spaced\" \nlines ", []), (3, "", None), (4, "back\\slash\\", ["x"])]
    table = spark.createDataFrame(rows, "id long, title string, names array<string>").repartition(3)
    path = write_csv(table, f"{scratch_dir}/csv")
    assert sorted(tuple(r) for r in read_csv_export(spark, path, table.schema).collect()) == rows

    write_csv(spark.createDataFrame([(1, None), (2, "NULL")], "id long, title string").coalesce(1), f"{scratch_dir}/nulls")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/nulls").collect()]
    assert lines == ['"id","title"', '"1",NULL', '"2","NULL"']


def test_headers_over_several_rows(spark, scratch_dir):
    rows = [(str(i), f" a\r\n{i},\"x\" ", "nan" if i % 2 else None, "back\\", 'say "",""') for i in range(40)]
    table = spark.createDataFrame(rows, "track_id string, track_title string, album_id string, c string, d string")
    headers = [["", "track", "Album", " c ", ""], ["", " title", "", "", ""], ["Track_ID", "", "id", "", "d"]]
    path = write_csv(table.repartition(4), f"{scratch_dir}/headed", null_value="", header_rows=headers)
    with open(f"{path}/part-extra.csv", "w") as file:  # made up: a row with a field too many, and one with too few
        file.write('"",track,Album, c ,\n"", title\nTrack_ID,,id,,d\n90,"a,b",,,,\n91,"a\nb"\n')
    found, rejects = read_csv_headed(spark, path, "track_id")
    assert found.columns == ["track_id", "track_title", "album_id", "c", "d"] and found.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, found.collect())) == sorted(rows + [("91", "a\nb", None, None, None)])
    assert [r.record.strip() for r in rejects.collect()] == ['90,"a,b",,,,']
    with pytest.raises(ValueError):
        read_csv_headed(spark, path, "nothing")
