from tablefit.operators.columns import select_by_type


def test_columns_by_type(spark):
    df = spark.createDataFrame([(1, "a", 0.5, 7)], "s_no long, Name string, Seats double, Year int")
    assert select_by_type(df, "numeric").columns == ["Seats", "Year"]
    assert select_by_type(df, "text").columns == ["Name"]
