from ledgerlake.sources.csv_landing import land_csv


def test_lines_are_landed_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'Channel,Trans ID\r\n"x, ""y""",1\r\n,2\r\n3\r\n z ,"4"\r\n')
    (tmp_path / "b.csv").write_bytes(b"TRANS_ID,channel\r\n5,w\r\n6,v,u\r\n")
    landed, quarantined = land_csv(spark, str(tmp_path), ("trans_id", "channel"))
    assert sorted(map(tuple, landed.collect())) == [
        ("1", 'x, "y"', "a.csv", 2), ("2", "", "a.csv", 3), ("4", " z ", "a.csv", 5), ("5", "w", "b.csv", 2)]
    assert sorted((r.src_file, r.src_line, r.line) for r in quarantined.collect()) == [("a.csv", 4, "3"), ("b.csv", 3, "6,v,u")]
    assert "SortMergeJoin" not in landed._jdf.queryExecution().executedPlan().toString()
