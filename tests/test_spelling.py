from tablefit.operators.spelling import nearest_spellings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_spellings_equal_brute_force(spark):
    # words made up for the test
    words = ["maruti", "Marutti", "aMruti", "land", "Ambassador", "Orvane", "", "a", "Å", "Škoda", "Hundai", "x" * 5000, "BMV", "adui"]
    known = [("Maruti", "Maruti"), ("Land", "Land Rover"), ("Ambassdor", "Ambassdor"), ("Skoda", "Skoda"), ("Hyundai", "Hyundai"),
             ("BMW", "BMW"), ("Audi", "Audi"), ("Opel", "Opel"), ("Fiat", "Fiat"), ("MG", "MG")]
    found = nearest_spellings(
        spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame(known, "spelling string, meaning string")
    )
    want = {}
    for w in words:
        best = min((edits(w.lower(), s.lower()), m) for s, m in known if len(w) < 100 or s == "MG")
        if best[0] <= 2:
            want[w] = (best[1], best[0])
    assert {r["word"]: (r["meaning"], r["distance"]) for r in found.collect()} == want
    assert want["land"] == ("Land Rover", 0) and "Orvane" not in want


def test_nothing_known_suggests_nothing(spark):
    words = spark.createDataFrame([("",), ("Audi",)], "word string")
    assert nearest_spellings(words, spark.createDataFrame([], "spelling string, meaning string")).count() == 0
