"""CSV input and output; all rows are made up for the test."""

from tablefit.sources.tables import read_csv, read_listings_csv, write_csv

HARD_TEXTS = [' edge spaces ', 'a,b', 'say "so"', '"', 'back\\slash', 'end\\', 'two\nlines', 'car\r\nriage', 'Škoda', 'NAN', "#1"]


def test_texts_return_unchanged(spark, tmp_path):
    rows = [(i, t, i / 3) for i, t in enumerate(HARD_TEXTS)]
    df = spark.createDataFrame(rows, "id long, name string, share double").repartition(3)
    write_csv(df, str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == rows


def test_missing_cells_do_not_change_a_columns_type(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n,x,t,none\n1,2.5,a,\nNA,NaN,"NA",null\n"",3,"b ",NA\n')
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert dict(df.dtypes) == {"n": "bigint", "x": "double", "t": "string", "none": "string"}
    assert [tuple(r) for r in df.collect()] == [(1, 2.5, "a", None), (None, None, None, None), (None, 3.0, "b ", None)]


def test_listings_from_their_delivered_form(spark, tmp_path):
    header = ",S.No.,Name,Location,Year,Kilometers_Driven,Fuel_Type,Transmission,Owner_Type,Mileage,Engine,Power,Seats,New_Price,Price"
    row = '7,"Audi ""A4"" X",Pune,2015,NA,Petrol,Manual,First,18.5 kmpl,1197 CC,null bhp,5.0,NA,4.5'
    (tmp_path / "in.csv").write_text(f"{header}\n0,{row}\n1,{row}\n")
    (found,) = read_listings_csv(spark, str(tmp_path / "in.csv")).collect()
    assert tuple(found) == (
        7, 'Audi "A4" X', "Pune", 2015, None, "Petrol", "Manual", "First", "18.5 kmpl", "1197 CC", "null bhp", 5.0, None, 4.5
    )


def test_files_without_line_breaks_are_shared_by_tasks(spark, tmp_path):
    lines = [f'{k},"Brand ""{k % 7}"" X, long"' for k in range(20_000)]
    (tmp_path / "in.csv").write_text("\n".join(["n,t", *lines]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, shared = (read_csv(spark, str(tmp_path / "in.csv"), line_breaks=x) for x in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert shared.count() == len(lines) and whole.exceptAll(shared).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
